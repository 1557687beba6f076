"""The employee models of every snapshot against a row-by-row statement of
the rules, and the quality checks and serving queries on made-up tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.operators.quality import null_report, null_violations, quality_report
from rollbook.plans import models
from rollbook.plans.publish import new_version, write_measured
from rollbook.sources.tables import LISTINGS_TABLE
from tests import brute

TABLES = (LISTINGS_TABLE, "directory_pages", "record_json", "csv_lines", "snapshot_manifests")


def norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    return v


def key(row):
    return tuple((v is None, norm(v) if v is not None else 0) for v in row)


def same(got, want):
    return sorted(map(key, got)) == sorted(map(key, want))


@pytest.fixture(scope="module")
def expected(table_dir):
    tables = {t: pq.read_table(os.path.join(table_dir, f"{t}.parquet")).to_pylist()
              for t in TABLES}
    runs = brute.run_times(tables["snapshot_manifests"])
    listings = brute.all_listings(tables)
    stg = brute.staged(listings, runs)
    dim = brute.dimension(stg)
    first_only = brute.dimension(brute.staged(listings, runs, "first_only"))
    return {"stg": stg, "dim": dim, "office": brute.by_office(dim),
            "title": brute.by_title(dim), "kpis": brute.kpis(dim),
            "dim_first_only": first_only, "kpis_first_only": brute.kpis(first_only)}


def test_stg_employees(spark, table_dir, expected):
    got = jobs.stg_employees(spark, table_dir)
    assert got.columns == ["snapshot_id", *models.STG_COLUMNS]
    assert same(got.collect(), [r[:7] for r in expected["stg"]])


def test_dim_employees(spark, table_dir, expected):
    got = jobs.dim_employees(spark, table_dir)
    assert got.columns == ["snapshot_id", *models.STG_COLUMNS]
    assert same(got.collect(), expected["dim"])


def test_marts(spark, table_dir, expected):
    office = jobs.mart_headcount_by_office(spark, table_dir)
    assert office.columns == ["snapshot_id", "office", "employee_count", "distinct_job_titles",
                              "first_seen_at", "last_refreshed_at"]
    assert same(office.collect(), expected["office"])
    title = jobs.mart_headcount_by_title(spark, table_dir)
    assert title.columns == ["snapshot_id", "job_title", "employee_count", "office_count",
                             "first_seen_at", "last_refreshed_at"]
    assert same(title.collect(), expected["title"])
    kpis = jobs.mart_dashboard_kpis(spark, table_dir)
    assert same(kpis.collect(), expected["kpis"])


def test_first_only_phone_rule(spark, table_dir, expected):
    got = jobs.dim_employees_first_only(spark, table_dir)
    assert same(got.collect(), expected["dim_first_only"])
    kpis = jobs.mart_dashboard_kpis_first_only(spark, table_dir)
    assert same(kpis.collect(), expected["kpis_first_only"])


def test_top_k(spark, table_dir, expected):
    got = jobs.top_offices(spark, table_dir)
    assert got.columns == ["snapshot_id", "rank", "office", "employee_count"]
    assert same(got.collect(), brute.top(expected["office"], 25))
    assert same(jobs.top_titles(spark, table_dir).collect(), brute.top(expected["title"], 15))


def test_model_quality_passes(spark, table_dir):
    report = jobs.model_quality(spark, table_dir).collect()
    assert len(report) == 10
    assert all(r["passed"] and r["failures"] == 0 for r in report)


def test_current_snapshot_serving(spark, table_dir, expected):
    manifests = pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet")).to_pylist()
    runs = brute.run_times(manifests)
    current = max(runs, key=lambda s: (runs[s], s))
    dim = sorted((r for r in expected["dim"] if r[0] == current), key=lambda r: (r[1], r[5]))
    sample = jobs.employee_sample(spark, table_dir)
    assert sample.columns == ["employee_name", "job_title", "office", "phone_digits"]
    assert [tuple(r) for r in sample.collect()] == [(r[1], r[2], r[3], r[5]) for r in dim[:200]]
    header = jobs.kpi_header(spark, table_dir).collect()
    assert len(header) == 1
    want = [k for k in expected["kpis"] if k[0] == current][0]
    assert header[0]["employees"] == f"{want[1]:,}"
    assert header[0]["offices"] == f"{want[2]:,}"


def test_refresh_on_arrival_publishes_current(spark, table_dir, expected):
    published = sorted(jobs.refresh_on_arrival(spark, table_dir).collect(),
                       key=lambda r: r["batch_id"])
    assert published, "the first batch always publishes"
    stamps = [(r["run_ts"], r["snapshot_id"]) for r in published]
    assert stamps == sorted(set(stamps))
    manifests = pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet")).to_pylist()
    runs = brute.run_times(manifests)
    current = max(runs, key=lambda s: (runs[s], s))
    last = published[-1]
    assert last["snapshot_id"] == current
    dim = spark.read.parquet(last["dim_path"])
    assert same(dim.collect(), [r[1:7] for r in expected["dim"] if r[0] == current])


def test_refresh_current_models_publishes_every_model(spark, table_dir, expected):
    manifests = pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet")).to_pylist()
    runs = brute.run_times(manifests)
    current = max(runs, key=lambda s: (runs[s], s))
    written = {r["model"]: r for r in jobs.refresh_current_models(spark, table_dir).collect()}
    assert set(written) == {"stg_employees", "dim_employees", "employees_deduped", "mart_headcount_by_office",
                            "mart_headcount_by_title", "mart_dashboard_kpis"}
    dim = [r[1:7] for r in expected["dim"] if r[0] == current]
    assert written["dim_employees"]["rows"] == len(dim)
    assert same(spark.table("mart.dim_employees").collect(), dim)
    offices = [r[1:] for r in expected["office"] if r[0] == current]
    assert same(spark.table("mart.mart_headcount_by_office").collect(), offices)
    assert spark.table("mart.mart_dashboard_kpis").count() == 1
    staged = spark.table("staging.stg_employees")
    assert same(staged.collect(), [r[1:7] for r in expected["stg"] if r[0] == current])
    assert written["stg_employees"]["rows"] == staged.count()
    kpis = [tuple(map(norm, r[1:])) for r in expected["kpis"] if r[0] == current]
    assert [tuple(map(norm, r)) for r in spark.table("mart.mart_dashboard_kpis").collect()] == kpis


def test_marts_are_served_largest_first(spark, table_dir, expected):
    manifests = pq.read_table(os.path.join(table_dir, "snapshot_manifests.parquet")).to_pylist()
    runs = brute.run_times(manifests)
    current = max(runs, key=lambda s: (runs[s], s))
    for job, mart in ((jobs.offices_by_headcount, "office"), (jobs.titles_by_headcount, "title")):
        want = sorted((r[1:] for r in expected[mart] if r[0] == current), key=lambda r: (-r[1], r[0]))
        assert [tuple(r)[:3] for r in job(spark, table_dir).collect()] == [tuple(r)[:3] for r in want]


def test_nulls_are_counted_while_writing(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("A", None), (None, None), ("B", "x")], "office string, job_title string")
    path, measured = write_measured(df, "mart", "null_probe", new_version())
    assert measured == {"rows": 3, "null office": 1, "null job_title": 2}
    assert null_violations(spark.read.parquet(path), "office").count() == 1
    report = null_report(spark, {"m": measured}, {"m": (("office", "job_title"), (), ())}).collect()
    assert [tuple(r) for r in report] == [("m", "not_null", "office", 1, False), ("m", "not_null", "job_title", 2, False)]


def test_quality_report_finds_violations(spark):
    # Made-up model rows for the test: a null name, a repeated grain (with a
    # null phone colliding with another null phone) and a repeated office.
    dim = spark.createDataFrame(
        [("A", "T", "O", "1234567890"), ("A", "T", "O", "1234567890"),
         (None, "T", "O", "2234567890"), ("B", "T", None, None), ("C", "T", "O", None),
         ("C", "T", "O", None)],
        "employee_name string, job_title string, office string, phone_digits string")
    office = spark.createDataFrame([("O", 1), ("O", 2), (None, 3), (None, 4)],
                                   "office string, employee_count long")
    title = spark.createDataFrame([("T", 1)], "job_title string, employee_count long")
    report = {(r["relation"], r["check_name"], r["key_columns"]): r["failures"]
              for r in quality_report({"dim_employees": dim, "employees_deduped": dim,
                                       "mart_headcount_by_office": office,
                                       "mart_headcount_by_title": title}).collect()}
    assert report[("dim_employees", "not_null", "employee_name")] == 1
    assert report[("dim_employees", "not_null", "office")] == 1
    assert report[("dim_employees", "not_null", "phone_digits")] == 3
    assert report[("dim_employees", "unique_grain", "employee_name,phone_digits")] == 2
    assert report[("mart_headcount_by_office", "unique", "office")] == 1
    assert report[("mart_headcount_by_office", "not_null", "office")] == 2
    assert report[("mart_headcount_by_title", "unique", "job_title")] == 0


def test_hot_key_and_hot_office(spark):
    # Made-up listings for the test: a third of all rows are copies of one
    # employee in one office, the rest spread over other names and offices.
    hot = [(1, "Hot Name", "T", "Big Office", None, "2025550100", None)] * 300
    rest = [(1, f"N{i}", f"T{i % 7}", "Big Office" if i % 3 == 0 else f"O{i % 11}",
             f"{i} St", f"20255{i:05d}", None) for i in range(600)]
    listings = hot + rest
    raw = spark.createDataFrame(
        listings, "snapshot_id long, name string, title string, office string, address string, "
                  "phone string, listed_at timestamp")
    run = dt.datetime(2025, 1, 1)
    built = models.dim_employees(
        models.stage_employees(raw, run, carry=("snapshot_id", "listed_at")),
        newest_first=(F.col("listed_at").desc_nulls_last(),), by=("snapshot_id",))
    want = brute.dimension(brute.staged(listings, {1: run}))
    assert same(built.collect(), want)
    assert same(models.headcount_by_office(built, ("snapshot_id",)).collect(),
                brute.by_office(want))


def test_marts_read_in_headcount_order(spark):
    # Made-up mart rows for the test, with ties and a null office.
    mart = spark.createDataFrame([("B", 2), ("A", 2), (None, 2), ("C", 5), ("D", 1)],
                                 "office string, employee_count long")
    got = [tuple(r) for r in models.by_headcount(mart, "office").collect()]
    assert got == [("C", 5), ("A", 2), ("B", 2), (None, 2), ("D", 1)]
    top = [tuple(r) for r in models.top_offices(mart, 3).collect()]
    assert top == [("C", 5), ("A", 2), ("B", 2)]


def test_office_catalog_reports(spark, table_dir, expected):
    names = brute.catalog(pq.read_table(os.path.join(table_dir, "offices.parquet")).to_pylist())
    kinds = jobs.headcount_by_office_kind(spark, table_dir)
    assert kinds.columns == ["snapshot_id", "kind", "offices", "employee_count"]
    assert same(kinds.collect(), brute.by_office_kind(expected["office"], names))
    unmatched = jobs.unmatched_offices(spark, table_dir)
    assert unmatched.columns == ["snapshot_id", "office", "employee_count"]
    assert same(unmatched.collect(),
                [(s, o, n) for s, o, n, *_ in expected["office"] if o not in names])
