"""Runnable jobs over a folder of landing tables.

Each job takes a session and the folder holding the landing tables
(those of ``rollbook.sources.tables``, one Parquet dataset each), runs one
plan over the whole of its tables and returns the result as a DataFrame.
Jobs that publish (the three ingest routes, the streams) write under the
shared scratch folder of the session and return what they wrote, read back
from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.quality import quality_report
from rollbook.plans import catalog, models
from rollbook.plans.load import SnapshotRefused, build_models, publish_snapshots, refresh
from rollbook.plans.raw import current_listings, stored_listings
from rollbook.plans.snapshots import current_snapshot as pick_current
from rollbook.plans.snapshots import late_manifests as find_late
from rollbook.plans.snapshots import snapshot_run_times
from rollbook.session import new_run_dir
from rollbook.sources import csv_drop, json_drop, pages
from rollbook.sources.tables import read_table, table_path
from rollbook.streaming import pages as page_stream
from rollbook.streaming import refresh as refresh_stream

PAGE_LISTING_COLUMNS = ("snapshot_id", "page_id", "record_pos", "name", "title", "office",
                        "address", "phone")
JSON_LISTING_COLUMNS = ("snapshot_id", "line_no", "item_pos", "name", "title", "office",
                        "address", "phone")
CSV_LISTING_COLUMNS = ("snapshot_id", "line_no", "name", "title", "office", "address", "phone")


def _snapshots(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """The snapshots an input covers, with their run time when announced."""
    runs = snapshot_run_times(read_table(spark, base_dir, "snapshot_manifests"))
    return rows.select("snapshot_id").distinct().join(runs, "snapshot_id", "left")


# ---- ingest routes -------------------------------------------------------

def ingest_directory_pages(spark: SparkSession, base_dir: str,
                           strict: bool = False) -> DataFrame:
    """Raw listing rows of every page's employees array, published.

    Pages that are not 'ok' are written to a quarantine table with their
    status; the rows are written as a new version partitioned by snapshot;
    snapshots without rows or with an all-null required column get no
    manifest. Returns the written rows.

    With ``strict``, any page that is not 'ok' stops the ingest before
    anything is published, naming up to five such pages.
    """
    landed = read_table(spark, base_dir, "directory_pages")
    # Parsing the html is the costly step; it runs once, and the rows and the
    # quarantine both read the stored parse.
    parsed_dir = new_run_dir(spark, "page-parse")
    pages.parse_pages(landed).drop("url").write.parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    if strict:
        bad = (parsed.where(F.col("status") != "ok").select("page_id", "status")
               .limit(5).collect())
        if bad:
            listed = ", ".join(f"{r['page_id']} ({r['status']})" for r in bad)
            raise ValueError(f"pages that cannot be extracted: {listed}")
    rows = pages.page_listings(parsed)
    quarantine = (parsed.where(F.col("status") != "ok")
                  .select("page_id", "snapshot_id", "status"))
    done = publish_snapshots(rows, _snapshots(spark, base_dir, landed), "pages",
                             {"page_quarantine": quarantine})
    return done.rows.select(*PAGE_LISTING_COLUMNS)


def ingest_json_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing rows of every person record of the JSON drops, published
    with the unreadable lines as quarantine.

    Lines are classified once; the written classification feeds both the rows and the quarantine.
    """
    lines = read_table(spark, base_dir, "record_json")
    classified_dir = new_run_dir(spark, "json-classify")
    json_drop.classify_lines(lines).write.parquet(classified_dir)
    classified = spark.read.parquet(classified_dir)
    done = publish_snapshots(json_drop.json_listings(classified),
                             _snapshots(spark, base_dir, lines), "json",
                             {"json_quarantine": json_drop.json_errors(classified)})
    return done.rows.select(*JSON_LISTING_COLUMNS)


def ingest_csv_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing rows of every good CSV record, published with the
    malformed records as quarantine.

    Records are parsed once; the written parse feeds both the rows and the
    quarantine, so the line-state scan is not run twice.
    """
    lines = read_table(spark, base_dir, "csv_lines")
    parsed_dir = new_run_dir(spark, "csv-parse")
    csv_drop.parse_csv_lines(lines).write.parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    done = publish_snapshots(csv_drop.csv_listings(parsed), _snapshots(spark, base_dir, lines),
                             "csv", {"csv_quarantine": csv_drop.csv_errors(parsed)})
    return done.rows.select(*CSV_LISTING_COLUMNS)


# ---- page inspection -----------------------------------------------------

def extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: whether its employees array can be extracted, and how many
    records it holds."""
    return pages.extraction_status(read_table(spark, base_dir, "directory_pages"))


def extract_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every office listed in each page's offices array."""
    return pages.extract_offices(read_table(spark, base_dir, "directory_pages"))


def embedded_value_elements(spark: SparkSession, base_dir: str,
                            value_name: str = "employees") -> DataFrame:
    """Every element of a named embedded array, as JSON text."""
    return pages.embedded_value_elements(read_table(spark, base_dir, "directory_pages"),
                                         value_name)


# ---- quarantines and schema ----------------------------------------------

def json_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON drop lines that hold no readable person record."""
    return json_drop.json_parse_errors(read_table(spark, base_dir, "record_json"))


def csv_line_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed CSV records with their first line and the reason."""
    return csv_drop.csv_line_errors(read_table(spark, base_dir, "csv_lines"))


def json_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field paths and merged types of the JSON drop records."""
    return json_drop.infer_json_schema(read_table(spark, base_dir, "record_json"))


# ---- manifests -----------------------------------------------------------

def late_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest rows a refresh must ignore: replays and stale arrivals."""
    return find_late(read_table(spark, base_dir, "snapshot_manifests"))


def current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot the public tables should show now."""
    return pick_current(read_table(spark, base_dir, "snapshot_manifests"))


# ---- streams -------------------------------------------------------------

def stream_ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the directory pages as a stream, then return the raw history.

    The stream runs until every landed page is processed
    (``availableNow``); its checkpoint and output live in a fresh folder
    under the shared scratch folder.
    """
    run = new_run_dir(spark, "stream-pages")
    source = page_stream.read_pages_stream(spark, table_path(base_dir, "directory_pages"))
    page_stream.start_page_ingest(source, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return page_stream.read_raw_history(spark, f"{run}/out")


def stream_extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the per-page status table with a stream, then return it."""
    run = new_run_dir(spark, "stream-status")
    source = page_stream.read_pages_stream(spark, table_path(base_dir, "directory_pages"))
    page_stream.start_status_table(source, f"{run}/status", f"{run}/checkpoint"
                                   ).awaitTermination()
    return page_stream.read_status_table(spark, f"{run}/status")


# ---- employee models, per snapshot ---------------------------------------

def _snapshot_models(spark: SparkSession, base_dir: str,
                     phone_mode: str = "digits") -> dict[str, DataFrame]:
    """The employee models of every snapshot of every route.

    Each snapshot is stamped with its run time, so the dimension keeps one
    row per (snapshot, name, phone) and the marts carry one row per snapshot
    and group: the history the public tables would have shown.
    """
    listings = stored_listings(spark, base_dir)
    runs = snapshot_run_times(read_table(spark, base_dir, "snapshot_manifests"))
    stamped = listings.join(runs, "snapshot_id", "left")
    return build_models(stamped, F.col("run_ts"), phone_mode, by=("snapshot_id",))


def stg_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings of every snapshot."""
    return _snapshot_models(spark, base_dir)["stg_employees"]


def dim_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid row per snapshot, employee name and phone."""
    return _snapshot_models(spark, base_dir)["dim_employees"]


def mart_headcount_by_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and distinct titles per snapshot and office."""
    return _snapshot_models(spark, base_dir)["mart_headcount_by_office"]


def mart_headcount_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and distinct offices per snapshot and job title."""
    return _snapshot_models(spark, base_dir)["mart_headcount_by_title"]


def mart_dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One KPI row per snapshot."""
    return _snapshot_models(spark, base_dir)["mart_dashboard_kpis"]


def top_offices(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` largest offices of each snapshot."""
    return models.top_offices(_snapshot_models(spark, base_dir)["mart_headcount_by_office"],
                              k, by=("snapshot_id",))


def top_titles(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` commonest job titles of each snapshot."""
    return models.top_titles(_snapshot_models(spark, base_dir)["mart_headcount_by_title"],
                             k, by=("snapshot_id",))


def model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data-quality checks of the models, one row per check.

    The dimension is written once and every check and mart reads the stored
    copy: without the write each would parse every landing table and redo the
    dedupe shuffle. The keys of the marts, all that their checks ask for, are
    written too, so the dimension is not grouped again for every check.
    """
    def stored(df: DataFrame, label: str) -> DataFrame:
        path = new_run_dir(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    dim = stored(_snapshot_models(spark, base_dir)["dim_employees"], "quality-dim")
    by_office = models.headcount_by_office(dim, ("snapshot_id",)).select("snapshot_id", "office")
    by_title = models.headcount_by_title(dim, ("snapshot_id",)).select("snapshot_id", "job_title")
    tables = {
        "dim_employees": dim,
        "employees_deduped": dim,
        "mart_headcount_by_office": stored(by_office, "quality-offices"),
        "mart_headcount_by_title": stored(by_title, "quality-titles"),
    }
    return quality_report(tables, by=("snapshot_id",))


def headcount_by_office_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offices and employees per snapshot and catalog office kind; offices
    missing from the catalog count under a null kind."""
    offices = catalog.current_catalog(read_table(spark, base_dir, "offices"))
    by_office = _snapshot_models(spark, base_dir)["mart_headcount_by_office"]
    return catalog.headcount_by_office_kind(by_office, offices, by=("snapshot_id",))


def unmatched_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot, the listing offices the catalog does not name, with
    their employee counts: the spellings a catalog update should cover."""
    offices = catalog.current_catalog(read_table(spark, base_dir, "offices"))
    by_office = _snapshot_models(spark, base_dir)["mart_headcount_by_office"]
    return catalog.unmatched_offices(by_office, offices, by=("snapshot_id",))


# ---- the phone rule as the models were first written ---------------------
# Removing only the first non-digit of a phone (a regex replace without the
# global flag) changes which listings are valid and how they dedupe; these
# jobs build the models that way so tables built under that rule can be
# compared with the documented one.

def stg_employees_first_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings of every snapshot, removing only the first non-digit."""
    return _snapshot_models(spark, base_dir, "first_only")["stg_employees"]


def dim_employees_first_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension of every snapshot under the first-non-digit phone rule."""
    return _snapshot_models(spark, base_dir, "first_only")["dim_employees"]


def mart_dashboard_kpis_first_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI row of every snapshot under the first-non-digit phone rule."""
    return _snapshot_models(spark, base_dir, "first_only")["mart_dashboard_kpis"]


# ---- what the dashboard shows now -----------------------------------------

def _current_models(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The models of the current snapshot alone, stamped with its run time."""
    current, raw = current_listings(spark, base_dir)
    run_ts = current["run_ts"] if current is not None else None
    return build_models(raw, F.lit(run_ts).cast("timestamp"))


def employee_sample(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    """A preview of ``n`` employees of the current snapshot, in key order."""
    return models.employee_sample(_current_models(spark, base_dir)["dim_employees"], n)


def offices_by_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current snapshot's office mart, largest office first."""
    return models.by_headcount(_current_models(spark, base_dir)["mart_headcount_by_office"], "office")


def titles_by_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current snapshot's job title mart, commonest title first."""
    return models.by_headcount(_current_models(spark, base_dir)["mart_headcount_by_title"], "job_title")


def kpi_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current snapshot's KPI row as display text."""
    return models.kpi_header(_current_models(spark, base_dir)["mart_dashboard_kpis"])


def refresh_current_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every model of the current snapshot, then list what was written.

    One row per published model: its name, version, path and row count,
    counted while it was written. All views switch together. A snapshot that would empty the marts publishes nothing, and the
    result has no rows.
    """
    current, raw = current_listings(spark, base_dir)
    run_ts = current["run_ts"] if current is not None else None
    try:
        done = refresh(raw, F.lit(run_ts).cast("timestamp"))
        rows = [(name, done.version, path, done.measured[name]["rows"]) for name, path in sorted(done.paths.items())]
    except SnapshotRefused:
        rows = []
    return spark.createDataFrame(rows, "model string, version string, path string, rows bigint")


def refresh_on_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the manifest stream over every landed manifest, then return the
    refreshes it published (one row per refresh, with where the models are).

    Each micro-batch rebuilds and publishes the models only when the current
    snapshot moved forward, so replayed or late manifests publish nothing.
    """
    run = new_run_dir(spark, "refresh")
    manifests = refresh_stream.read_manifest_stream(
        spark, refresh_stream.manifests_path(base_dir))
    refresh_stream.start_refresh_on_arrival(manifests, base_dir, f"{run}/state",
                                            f"{run}/checkpoint").awaitTermination()
    return refresh_stream.read_published(spark, f"{run}/state")
