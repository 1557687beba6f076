"""CSV drop files stored one physical line per row: records and quarantine.

The lines of one ``snapshot_id``, by ``line_no``, form one file whose first
line is the header ``name,title,office,address,phone``. A field that starts
with a double quote is quoted: it may hold commas, doubled quotes and line
breaks, and ends at a lone quote. Because a quoted line break carries a
record onto the next line, whether a line starts a record depends on every
line before it; ``rollbook.operators.scan`` works that out in parallel from
two per-line regular expressions, without sorting a file in one task.

Records on a single line, nearly all of them, are parsed where they are.
A record that spans lines is judged line by line: with a quote added where it
enters or leaves the line inside a quoted field, each line must be well formed
by itself, and the separators of all lines add up. The text of such a record is
joined only when it is good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.scan import DEFAULT_BLOCK, scan_records
from rollbook.session import new_run_dir

HEADER = "name,title,office,address,phone"
COLUMNS = ("name", "title", "office", "address", "phone")
REASONS = ("unclosed_quote", "bad_quote", "field_count")

# Body of a quoted field after its opening quote: non-quotes and doubled
# quotes. Possessive, so a long line is matched without backtracking.
_QBODY = r'(?:[^"]|"")*+'
# One field as the reader sees it, bad quotes included: a closed quoted field
# and any text after its closing quote, or an unquoted field.
_FIELD = rf'(?:"{_QBODY}"[^,]*+|[^,"][^,]*+|)'
# The line ends inside a quoted field, when it starts at a record or field
# start ...
_OPEN_FROM_START = rf'^(?:{_FIELD},)*+"{_QBODY}\z'
# ... or when it starts inside a quoted field carried over from the line before.
_OPEN_FROM_INSIDE = rf'^{_QBODY}(?:\z|"[^,]*+,(?:{_FIELD},)*+"{_QBODY}\z)'
# A well-formed field: quoted and closed right before a comma or the end, or
# unquoted with no quote in it.
_CLEAN = rf'(?:"{_QBODY}"|[^,"]*+)'
_WELL_FORMED = rf'^{_CLEAN}(?:,{_CLEAN})*+\z'
_QUOTED = rf'"{_QBODY}"'

RECORD_SCHEMA = "name string, title string, office string, address string, phone string"
# Doubled quotes escape a quote; spaces around fields are data.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "maxCharsPerColumn": "-1"}


def _line_text(lines: DataFrame, keep_cr: Column) -> Column:
    """The line without a final CR (unless kept), and without a leading BOM on line 1."""
    text = F.when(keep_cr, F.col("line")).otherwise(F.regexp_replace(F.col("line"), r"\r\z", ""))
    return F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def parse_csv_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK,
                    quoted_cr: bool = False) -> DataFrame:
    """Every record of every file with its first line, reason and fields.

    Columns: ``snapshot_id``, ``line_no`` (the record's first line), ``line``
    (that line's text as stored), ``reason`` (null for a good record, else
    'unclosed_quote', 'bad_quote' or 'field_count') and the five fields,
    null unless the record is good. Empty lines and header lines between
    records are skipped; an empty field is null. ``quoted_cr`` keeps the CR of a
    line break inside a quoted field.
    """
    text = F.col("_t")
    staged = lines.select("snapshot_id", "line_no", "line").withColumn("_t", _line_text(lines, F.lit(False)))
    scanned = scan_records(
        staged, "snapshot_id", "line_no",
        exit_closed=text.rlike(_OPEN_FROM_START),
        exit_open=text.rlike(_OPEN_FROM_INSIDE),
        skip=(text == "") | (text == HEADER),
        block_size=block_size)
    unclosed = F.col("end_open") & (F.col("rec_start") == F.col("last_start"))
    # The scanned lines feed three kinds of record below; they are written
    # once under the shared scratch folder so the scan is not rerun for each,
    # and a lost executor re-reads them instead of rescanning the files.
    spark = lines.sparkSession
    scanned_dir = new_run_dir(spark, "csv-scan")
    (scanned.where(F.col("entry_open") | ~F.col("_skip"))
     .select("snapshot_id", "line_no", "line", "entry_open", "exit_open",
             "rec_start", "end_open", "last_start")
     .write.parquet(scanned_dir))
    stored = spark.read.parquet(scanned_dir)
    kept = stored.withColumn("_t", _line_text(stored, F.col("exit_open") & quoted_cr))

    closed = F.concat(F.when(F.col("entry_open"), '"').otherwise(""), F.col("_t"),
                      F.when(F.col("exit_open"), '"').otherwise(""))
    judged = kept.select(
        "*", closed.rlike(_WELL_FORMED).alias("_clean"),
        F.length(F.regexp_replace(F.regexp_replace(closed, _QUOTED, ""), "[^,]", "")).alias("_commas"))

    def reason(clean: Column, commas: Column) -> Column:
        return F.when(~clean, "bad_quote").when(commas != len(COLUMNS) - 1, "field_count")

    single = (judged.where(~F.col("entry_open") & ~F.col("exit_open"))
              .select("snapshot_id", "line_no", "line", F.col("_t").alias("_rec"),
                      reason(F.col("_clean"), F.col("_commas")).alias("reason")))
    open_start = (kept.where(unclosed & (F.col("line_no") == F.col("rec_start")))
                  .select("snapshot_id", "line_no", "line", F.lit(None).cast("string").alias("_rec"),
                          F.lit("unclosed_quote").alias("reason")))
    # A lost quote can join millions of lines into one bad record, so records
    # are judged by sums over their lines; only good ones have their text joined.
    record = ["snapshot_id", "rec_start"]
    parts = judged.where((F.col("entry_open") | F.col("exit_open")) & ~unclosed)
    spanning = (parts.groupBy(*record)
                .agg(F.max(F.when(F.col("line_no") == F.col("rec_start"), F.col("line"))).alias("line"),
                     reason(F.min("_clean"), F.sum("_commas")).alias("reason")))
    texts = (parts.join(spanning.where(F.col("reason").isNull()).select(*record), record)
             .groupBy(*record)
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "_t"))).alias("_ls"))
             .select(*record, F.array_join("_ls._t", "\n").alias("_rec")))
    spanning = (spanning.join(texts, record, "left")
                .select("snapshot_id", F.col("rec_start").alias("line_no"), "line", "_rec", "reason"))
    parsed = single.unionByName(open_start).unionByName(spanning)

    # A good record is split by Spark's own CSV record reader, one pass per
    # record; the checks above already rejected everything it would read
    # leniently.
    # The reason passes through an explode of one element: a later filter on it
    # stays behind that, so Spark judges every record once and not twice.
    fields = F.from_csv(F.when(F.col("reason").isNull(), F.col("_rec")), RECORD_SCHEMA, CSV_OPTIONS)
    return (parsed.select("snapshot_id", "line_no", "line", "_rec", F.explode_outer(F.array("reason")).alias("reason"))
            .withColumn("_f", fields)
            .select("snapshot_id", "line_no", "line", "reason",
                    *[F.nullif(F.col("_f")[c], F.lit("")).alias(c) for c in COLUMNS]))


def csv_listings(parsed: DataFrame) -> DataFrame:
    """Good records of ``parse_csv_lines`` as raw listing rows."""
    return (parsed.where(F.col("reason").isNull())
            .select("snapshot_id", "line_no", *COLUMNS))


def csv_errors(parsed: DataFrame) -> DataFrame:
    """Malformed records of ``parse_csv_lines`` with their first line and reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("snapshot_id", "line_no", "line", "reason"))


def ingest_csv_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    return csv_listings(parse_csv_lines(lines, block_size))


def csv_line_errors(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    return csv_errors(parse_csv_lines(lines, block_size))
