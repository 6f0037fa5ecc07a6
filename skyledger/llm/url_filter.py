"""URL rules by host and path: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the start of a path. It fits a URL if the host is the rule's or a subdomain
of it and the path starts with the rule's. Each URL has a few keys under which a fitting rule could be
listed: every ending of its host with the start of its path. A Bloom filter of the listed keys discards
nearly all of them; the rest meet the list in a hash join, which removes the filter's false positives.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; null or no ``://``: empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; null or no ``://``: empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit(" "), path)


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, from the upper parts of the key's hash."""
    h = F.xxhash64(F.lit("bits"), key)
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row holding the filter, an array of ``blocks`` 64-bit blocks. All bits of a key lie in the
    block that its hash names."""
    key = _key(F.col("host"), F.col("path"))
    filled = rules.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("id")).agg(F.bit_or(_bits(key)).alias("bits"))
    every = rules.sparkSession.range(blocks).join(filled, "id", "left")
    block = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(block)).alias("rows")).select(F.col("rows.bits").alias("filter"))


def match_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",),
    default: str = "allow", bits_per_rule: int = 16, max_blocks: int = 1 << 20,
) -> DataFrame:
    """The ``keep`` columns of every page with ``host``, ``path``, the longest fitting ``rule`` (host and
    path as one text, else null) and its ``verdict``, or ``default`` where none fits.

    ``rules`` has the columns host, path and verdict; of rules with one host and path, the verdict that
    sorts last holds, so block beats allow. Rules of one length: the longer host wins. The filter has
    ``bits_per_rule`` bits for each rule and at most ``max_blocks`` blocks (8 MB); with more rules than
    suit that size it lets more keys through, and the join stays exact. A null URL has an empty host and
    path. Repeated pages stay; with no rules every page gets ``default``."""
    listed = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    blocks = max(16, min(max_blocks, listed.count() * bits_per_rule // 64 + 1))
    bloom = bloom_filter(listed, blocks).scalar()
    lengths = listed.agg(F.collect_set(F.length("path"))).scalar()
    judged = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    labels = F.split("host", r"\.", -1)
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.transform(
        F.filter(F.col("lengths"), lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n)
    )
    keys = F.flatten(F.transform(endings, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))

    def possible(key: Column) -> Column:
        text = _key(key["host"], key["path"])
        block = F.get(F.col("bloom"), F.pmod(F.xxhash64(text), F.lit(blocks)).cast("int"))
        return block.bitwiseAND(_bits(text)) == _bits(text)

    hits = (
        judged.select("host", "path").distinct()
        .select("host", "path", bloom.alias("bloom"), lengths.alias("lengths"))
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.explode(F.filter(keys, possible)).alias("key"))
        .select("_host", "_path", "key.*")
    )
    fits = hits.join(listed, ["host", "path"])
    longest = fits.groupBy("_host", "_path").agg(
        F.max(F.struct(F.length(F.concat("host", "path")).alias("n"), F.length("host").alias("h"), "host", "path", "verdict")).alias("best")
    )
    same = (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))
    return judged.join(longest, same, "left").select(
        *keep, "host", "path", F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
