"""WARC archives: writing with payload deduplication, and reading by offset chains.

Pages are written as WARC 1.1 records. Of pages with equal payloads the one
with the smallest id is stored as ``response``; the others are ``revisit``
records that refer to it and carry no payload.

Archives are read in splits by many tasks, which find records by the version
line that starts each one. A payload can hold that line too, so every find is
only a candidate. Each candidate names its successor (its own offset plus the
length its header declares), and only candidates reachable from the start of
the file are records. Candidates that simply follow one another are one run;
what remains are the jumps between runs, followed by pointer jumping, which
doubles the distance in each round.

Everything is built from DataFrame functions, on paths that Spark can read.

Defined results: a null payload counts as empty; pages without an id yield to
those with one and are all responses if none has; equal rows get equal records.
Payloads are text and stored in UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.store import read_corpus, stored
from rollbook.session import new_run_dir

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
RECORDS_PER_FILE = 50_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# How the WARC standard names a revisit whose payload is known by its digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text in base 32, as WARC writes it: 8 digits per 40 bits."""
    sha = F.sha1(payload.cast("binary"))
    return F.concat(*[
        F.translate(F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0"),
                    "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32) for at in (1, 11, 21, 31)])


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files under ``path``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", payload_digest(F.col("html")))
    keys = pages.select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    revisits = stored(
        keys.join(firsts.where("n > 1").drop("n"), "digest")
        .where("first is not null and not page_id <=> first")
        .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "first")
        .distinct(), "revisits")
    first = F.col("first")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(BLANK))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    block = F.when(first.isNull(), F.concat(http, "html")).otherwise(http)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(first.isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")),
        F.when(first.isNull(), "").otherwise(
            F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), urn(first))),
        F.lit("\r\nWARC-Date: "), now,
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit(BLANK), F.col("block"))
    same = (F.col("page_id").eqNullSafe(F.col("copy_id"))) & (F.col("digest") == F.col("copy_digest"))
    (pages.join(revisits, same, "left").withColumn("block", block)
     .select(record.alias("value"))
     .write.option("lineSep", BLANK).option("maxRecordsPerFile", records_per_file).text(path))


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text between version lines, with the file, the split and the order in it."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("chunk")))


def _payload(value: Column, head: Column) -> Column:
    """The payload of a whole record's text: what follows the HTTP header."""
    block = F.substring(value, F.length(head) + len(BLANK) + 1, F.length(value))
    http = F.substring_index(block, BLANK, 1)
    start = F.length(http) + len(BLANK) + 1
    return F.substring(block, start, F.length(block) - start + 1 - len(BLANK))


def _candidates(chunks: DataFrame) -> DataFrame:
    """Every possible record: its offset, the next record's offset and its header."""
    head = F.substring_index("value", BLANK, 1)
    field = lambda name: F.regexp_extract(
        F.concat(F.lit("\r\n"), F.col("head")), rf"\r\n{name}: ([^\r]*)", 1)
    read = (
        chunks.withColumn("head", F.when(F.octet_length("value") > 0, head))
        .withColumn("size", F.octet_length("value").cast("long"))
        .withColumn("length", F.octet_length("head") + 2 * len(BLANK)
                    + F.expr("try_cast(regexp_extract(head, '\\r\\nContent-Length: ([0-9]+)', 1) as long)"))
        .withColumn("whole", F.coalesce(F.col("size") == F.col("length"), F.lit(False)))
        .withColumn("payload", F.when(F.col("whole"), _payload(F.col("value"), F.col("head"))))
        .select("file", "split", "chunk", "size", "length", "whole",
                field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("id"),
                field("WARC-Refers-To").alias("refers"),
                field("WARC-Payload-Digest").alias("declared"),
                F.regexp_extract("value", r"\r\n\r\nHTTP/[^\r]*(?:\r\n[^\r]+)*?\r\nContent-Length: ([0-9]+)", 1)
                .alias("http_length"),
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                payload_digest(F.col("payload")).alias("payload_digest")))
    sized = F.col("size") + len(MAGIC)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    splits = (read.groupBy("file", "split").agg(F.sum(sized).alias("total"))
              .select("file", "split", F.coalesce(F.sum("total").over(
                  before("file").orderBy("split")), F.lit(0)).alias("start")))
    offset = F.col("start") + F.coalesce(
        F.sum(sized).over(before("file", "split").orderBy("chunk")), F.lit(0)) - len(MAGIC)
    return (read.join(splits, ["file", "split"]).withColumn("offset", offset)
            .where("offset >= 0")  # the text before the first version line
            .withColumn("next", F.col("offset") + len(MAGIC) + F.col("length"))
            .drop("start", "size", "length", "split"))


def _reached(nodes: DataFrame) -> DataFrame:
    """The ``(file, offset)`` among ``nodes`` reachable from offset 0 by pointer jumping."""
    reached = stored(nodes.where("offset = 0").select("file", "offset"), "reached")
    size = reached.count()
    while True:
        step = reached.join(nodes, ["file", "offset"]).where("next is not null")
        reached = stored(reached.union(step.select("file", "next")).distinct(), "reached")
        grown = reached.count()
        if grown == size:
            return reached
        size = grown
        further = nodes.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        nodes = stored(nodes.join(further, ["file", "next"]).select(
            "file", "offset", F.col("after").alias("next")), "jumps")


def real_records(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` that the chain from the start of their file reaches."""
    order = Window.partitionBy("file").orderBy("offset")
    follows = F.coalesce(F.lag("next").over(order) == F.col("offset"), F.lit(False))
    runs = stored(candidates.withColumn("breaks", F.when(follows, 0).otherwise(1))
                  .withColumn("run", F.sum("breaks").over(order)).drop("breaks"), "runs")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "offset").alias("exit"))
    # Chains enter a run at a file's start or where another run's end points.
    entries = ends.select("file", F.col("exit").alias("offset")).union(
        runs.select("file").distinct().withColumn("offset", F.lit(0).cast("long"))).distinct()
    nodes = stored(runs.select("file", "run", "offset").join(entries, ["file", "offset"])
                   .join(ends, ["file", "run"]), "entries")
    reached = _reached(nodes.select("file", "offset", F.col("exit").alias("next")))
    first = (nodes.join(reached, ["file", "offset"]).groupBy("file", "run")
             .agg(F.min("offset").alias("entry")))
    return runs.join(first, ["file", "run"]).where("offset >= entry").drop("entry", "run")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, payload length and digest, type and referred page of every record."""
    chunks = _chunks(spark, path)
    records = stored(real_records(_candidates(chunks)), "records")
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(.*)>', 1) as long)")
    is_revisit = F.col("record_type") == "revisit"
    whole = records.where(F.col("whole"))
    split_up = records.where(~F.col("whole"))
    if not split_up.isEmpty():
        # Payloads with version lines inside were read in pieces; put them together.
        parts = (chunks.join(_candidates(chunks).select("chunk", "file", F.col("offset").alias("at")),
                             ["chunk", "file"]).select("file", "at", "value"))
        joined = (split_up.drop("payload_bytes", "payload_digest")
                  .join(parts, "file").where("at >= offset and at < next")
                  .groupBy("file", "offset", "next", "record_type", "id", "refers", "declared", "http_length")
                  .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "value")))["value"], MAGIC)
                       .alias("value")))
        payload = _payload(F.col("value"), F.substring_index("value", BLANK, 1))
        whole = whole.unionByName(
            joined.withColumn("payload_bytes", F.octet_length(payload).cast("long"))
            .withColumn("payload_digest", payload_digest(payload)).drop("value"), allowMissingColumns=True)
    return whole.select(
        page("id").alias("page_id"),
        F.when(is_revisit, F.col("http_length").cast("long")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.regexp_replace("declared", "^sha1:", "")).otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type", F.when(is_revisit, page("refers")).alias("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and return what the archives say."""
    path = new_run_dir(spark, "warc")
    write_archives(read_corpus(spark, sf_dir, "pages"), path)
    return read_archives(spark, path)
