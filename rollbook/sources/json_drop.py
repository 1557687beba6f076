"""JSON drop files, one row per line: person records, quarantine, schema.

Each line holds one JSON value. An object is one person record; an array
holds several, and only its object elements are records. Blank lines carry
nothing; any other line that is not exactly one JSON object or array is
quarantined. Every line is handled on its own in the JVM, so parsing is a
narrow plan without a shuffle. A line number occurs once per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.embedded import JSON_OPTIONS, PERSON, TEXT_ARRAY, listing_fields, parse_array, parse_record, typed
from rollbook.session import scratch_root

# from_json reads the first JSON value of its input and ignores the rest, so a
# line is wrapped as "[<line>\n,<end mark>]": only a line holding exactly one
# value parses to a two-element array that ends with the end mark. The line
# break before the comma keeps an unterminated string from reaching it.
END_MARK = "\u0001rollbook:end-of-line\u0001"
_END_MARK_JSON = '"\\u0001rollbook:end-of-line\\u0001"'

LINE_KINDS = ("blank", "invalid", "scalar", "object", "array")

# The same two results stated in DuckDB SQL over a ``record_json`` view, as an
# independent statement of the rules: blank lines give nothing, a line that is
# one JSON object is record 0, the object elements of an array line are
# records numbered by position, and every other line is quarantined.
JSON_LISTINGS_SQL = r"""
WITH lines AS (
  SELECT snapshot_id, line_no, body FROM record_json
  WHERE NOT regexp_matches(body, '^[\s\p{Z}]*$') AND json_valid(body)
), items AS (
  SELECT snapshot_id, line_no, 0 AS item_pos, body::JSON AS item
  FROM lines WHERE json_type(body::JSON) = 'OBJECT'
  UNION ALL
  SELECT snapshot_id, line_no, i AS item_pos, json_extract(body, '$[' || i || ']') AS item
  FROM (SELECT snapshot_id, line_no, body,
               unnest(range(json_array_length(body::JSON)::BIGINT)) AS i
        FROM lines WHERE json_type(body::JSON) = 'ARRAY')
)
SELECT snapshot_id, line_no, CAST(item_pos AS INTEGER) AS item_pos,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.jobTitle') AS title,
       json_extract_string(item, '$.worksFor.name') AS office,
       json_extract_string(item, '$.address.streetAddress') AS address,
       json_extract_string(item, '$.telephone') AS phone
FROM items WHERE json_type(item) = 'OBJECT'
"""

JSON_ERRORS_SQL = r"""
WITH lines AS (
  SELECT snapshot_id, line_no, body FROM record_json
  WHERE NOT regexp_matches(body, '^[\s\p{Z}]*$')
)
SELECT snapshot_id, line_no, body FROM lines
WHERE NOT json_valid(body) OR json_type(body::JSON) NOT IN ('OBJECT', 'ARRAY')
"""


def line_kind(body: Column) -> Column:
    """'blank', 'invalid', 'scalar', 'object' or 'array' for one line."""
    wrapped = F.concat(F.lit("["), body, F.lit("\n," + _END_MARK_JSON + "]"))
    check = F.from_json(wrapped, TEXT_ARRAY, JSON_OPTIONS)
    whole = F.slice(check, 2, 2) == F.array(F.lit(END_MARK))  # names the parse once, so it runs once
    first = F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)
    return (F.when(body.isNull() | body.rlike(r"(?U)^\s*\z"), "blank")
            .when(~F.coalesce(whole, F.lit(False)), "invalid")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .otherwise("scalar"))


def _items(text: Column, kind: Column) -> Column:
    """array<struct<pos int, person PERSON>> of the ``typed`` line's person records."""
    single = F.array(F.struct(F.lit(0).alias("pos"), parse_record(text, PERSON).alias("person")))
    listed = F.transform(parse_array(text, PERSON),
                         lambda p, i: F.struct(i.alias("pos"), p.alias("person")))
    return (F.when(kind == "object", single)
            .when(kind == "array", F.filter(listed, lambda x: x["person"].isNotNull())))


def classify_lines(lines: DataFrame) -> DataFrame:
    """The lines with their ``kind`` (see ``line_kind``)."""
    return lines.withColumn("kind", line_kind(F.col("body")))


def json_listings(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows of the object and array lines of ``classify_lines``.
    ``carry`` names line columns to keep on every row.

    Other lines have no items. They are dropped after the explode, because Spark
    would run a filter on the kind, or on the number of items, before it and
    parse every line once more for that."""
    text = F.when(F.col("kind").isin("object", "array"), typed(F.col("body")))
    return (classified
            .select("snapshot_id", "line_no", "kind", *carry, text.alias("_text"))
            .select("snapshot_id", "line_no", *carry,
                    F.explode_outer(_items(F.col("_text"), F.col("kind"))).alias("_i"))
            .where(F.col("_i").isNotNull())
            .select("snapshot_id", "line_no", F.col("_i.pos").cast("int").alias("item_pos"),
                    *listing_fields(F.col("_i.person")), *carry))


def ingest_json_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every person record of the JSON drop lines as a raw listing row."""
    return json_listings(classify_lines(lines), carry)


def json_errors(classified: DataFrame) -> DataFrame:
    """The invalid and scalar lines of ``classify_lines``, unchanged."""
    return (classified.where(F.col("kind").isin("invalid", "scalar"))
            .select("snapshot_id", "line_no", "body"))


def json_parse_errors(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object or array, unchanged."""
    return json_errors(classify_lines(lines))


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Variants parsed meanwhile keep the last value of a repeated key; else they refuse the line."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """The nested schema of the person records, inferred from the data.

    One row per field path (``worksFor.name``) with the merged type of its
    values, how many records carry it, and how many of those are JSON null.
    Records are the objects of object lines and of array lines; of a key that
    an object repeats, the last value counts. Each level of nesting is one
    distributed pass: objects are exploded into their fields and
    ``schema_of_variant_agg`` merges the types of each path, so no record and
    no path list passes through the driver.
    """
    scratch_root(lines.sparkSession)
    classified = classify_lines(lines).where(F.col("kind").isin("object", "array"))
    values = classified.select(F.from_json("body", "variant", JSON_OPTIONS).alias("v"), "kind")
    records = (values.select(F.explode(F.when(F.col("kind") == "array",
                                              F.variant_get("v", "$", "array<variant>"))
                                       .otherwise(F.array("v"))).alias("v"))
               .where(F.schema_of_variant("v").startswith("OBJECT")))
    frontier = records.select(F.lit("").alias("parent"), "v")
    levels = []
    while True:
        fields = (frontier.select("parent", F.explode(
                      F.variant_get("v", "$", "map<string,variant>")).alias("key", "value"))
                  .select(F.when(F.col("parent") == "", F.col("key"))
                          .otherwise(F.concat_ws(".", "parent", "key")).alias("path"),
                          F.col("value").alias("v")))
        with _repeated_keys_allowed(lines.sparkSession):
            fields = fields.checkpoint()  # the lines are parsed here
        levels.append(fields)
        frontier = (fields.where(F.schema_of_variant("v").startswith("OBJECT"))
                    .select(F.col("path").alias("parent"), "v"))
        if frontier.isEmpty():
            break
    every = levels[0]
    for extra in levels[1:]:
        every = every.unionByName(extra)
    return (every.groupBy("path")
            .agg(F.schema_of_variant_agg("v").alias("json_type"),
                 F.count("*").alias("records"),
                 F.count_if(F.is_variant_null("v")).alias("null_values"))
            .orderBy("path"))
