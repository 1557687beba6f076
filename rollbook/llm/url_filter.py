"""Verdicts on URLs by host rules and by a list of known bad addresses.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Where none fits, a URL is blocked
if the list has its canonical address, whatever its scheme, prefix or tracking
parameters.

Rules and addresses may be many, so URLs are not joined with them outright. A
blocked Bloom filter holds the keys of both: one 512-bit block per key, found by a
hash, with one bit set in each of its eight words. Each URL tests the few keys that
could fit it, and only possible hits go on to an exact hash join, which removes
the false ones. The filter stops growing at ``MAX_BLOCKS`` (4 MB); beyond about
three million keys it lets more false hits through, and the result stays the same.

Everything is built from DataFrame functions.

Defined results: a null URL, or one without ``://``, has an empty host and path,
fits no rule and is allowed; repeated URLs are judged row by row; of equal rules
with different verdicts the blocking one counts; rules without a host are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.store import stored

BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 16
WORDS = 8  # of 64 bits, in a block
HOT_SHARE = 1000  # keys with more than one in so many hits are joined apart

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST, PATH = r"(?s)^.*?://([^/?#]*)", r"(?s)^.*?://[^/?#]*([^?#]*)"
# Host names under which sites repeat their pages, and parameters that only say where a reader came from.
MIRRORS = r"^(?:www|m)\."
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|\z)"


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def canonical(url: Column) -> Column:
    """A URL without scheme, mirror prefix, fragment, tracking parameters and closing slash."""
    query = F.rtrim(F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), TRACKING, ""), F.lit("&"))
    return F.concat(F.regexp_replace(host(url), MIRRORS, ""), F.rtrim(path(url), F.lit("/")),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _bits(key: Column) -> list[Column]:
    """The key's bit in each word of its block, from six bits of a second hash each."""
    second = F.xxhash64(key, F.lit("bits"))
    return [F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(second, 6 * word).bitwiseAND(F.lit(63)).cast("int"))
        for word in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of ``key``: a row for every block in use, with its words."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(_bits(F.col("key")))])


def possible_hits(keys: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``keys`` whose ``key`` the filter does not rule out."""
    passes = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        passes = passes & (F.col(f"word{i}").bitwiseAND(bit) != 0)
    return (keys.join(F.broadcast(bloom), _block(F.col("key"), blocks) == F.col("block"))
            .where(passes).select(keys.columns))


def _exact(hits: DataFrame, listed: DataFrame) -> DataFrame:
    """``hits`` joined with ``listed`` on ``key``.

    One rule may fit a third of all URLs. Keys that frequent are at most
    ``HOT_SHARE``, so their part of the list is broadcast.
    """
    frequent = hits.groupBy("key").count().where(F.col("count") * HOT_SHARE > hits.count()).select("key")
    hot = stored(listed.join(F.broadcast(frequent), "key"), "url-frequent")
    rest = listed.join(F.broadcast(frequent), "key", "left_anti")
    return (hits.join(F.broadcast(hot), "key")
            .unionByName(hits.join(F.broadcast(frequent), "key", "left_anti").join(rest, "key")))


def judged_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` and
    ``verdict`` (allow or block), and ``blocked`` has ``url``. ``rule`` is the
    deciding rule's host and path, or null.
    """
    rule_host = F.translate(F.col("host"), UPPER, LOWER)
    rule_path = F.coalesce("path", F.lit(""))
    rules = rules.where("host <> ''").select(
        F.concat(rule_host, rule_path).alias("rule"), "verdict", F.size(F.split(rule_host, r"\.")).alias("labels"),
        F.length(rule_path).alias("path_length"))
    # How many labels and path characters a rule can have is bounded by what a URL is, not by the number of rules.
    shapes = [tuple(r) for r in rules.select("labels", "path_length").distinct().collect()]
    # A space marks an address; no host begins with one.
    listed = stored(
        rules.groupBy(F.col("rule").alias("key")).agg(F.max("verdict").alias("verdict"))
        .select("key", F.col("key").alias("rule"), "verdict")
        .unionByName(blocked.where(host(F.col("url")) != "").select(F.concat(F.lit(" "), canonical(F.col("url"))).alias("key"))
                     .distinct().select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))),
        "url-list")
    blocks = max(1, min(MAX_BLOCKS, listed.count() * BITS_PER_KEY // (64 * WORDS) + 1))
    bloom = stored(bloom_filter(listed, blocks), "url-filter")

    def key(labels: int, path_length: int) -> Column:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= path_length)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(path_length))))

    keys = F.array_distinct(F.array_compact(F.array(
        F.when(F.col("host") != "", F.concat(F.lit(" "), F.col("address"))), *[key(*shape) for shape in shapes])))
    # Rows are numbered once, in storage, so that verdicts find their way back.
    urls = stored(pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"), canonical(F.col("url")).alias("address")), "url-parts")
    hits = stored(possible_hits(urls.select("row", F.explode(keys).alias("key")), bloom, blocks), "url-hits")
    decided = (_exact(hits, listed).groupBy("row")
               .agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(0)), "rule", "verdict")).alias("best")))
    return urls.join(decided, "row", "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
