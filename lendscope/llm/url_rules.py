"""URL filtering by a list of host and path rules: a blocked Bloom filter, then an exact join.

A URL can match a rule under any ending of its host and any beginning of its path,
so it has several keys to look up. All of them are tested against a Bloom filter of
the listed keys whose bits for one key lie in a single 64-bit block. Only possible
hits go on to the join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 4  # set for each key
_KEYS_PER_BLOCK = 4
_MAX_BLOCKS = 1 << 21  # 16 megabytes for 8 million keys; still longer lists only send more URLs to the join


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; '' if there is no ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its block."""
    h = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(_BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def possibly_listed(listed: DataFrame) -> Callable[[Column], Column]:
    """A test of keys that is true for every ``key`` in ``listed`` and for few others: the blocked Bloom filter."""
    blocks = min(_MAX_BLOCKS, max(1, -(-listed.count() // _KEYS_PER_BLOCK)))
    filled = {r["b"]: r["bits"] for r in listed.groupBy(_block(F.col("key"), blocks).alias("b")).agg(F.bit_or(_mask(F.col("key"))).alias("bits")).collect()}
    bloom = F.split(F.lit(",".join(str(filled.get(b, 0)) for b in range(blocks))), ",").cast("array<bigint>")
    return lambda key: F.element_at(bloom, _block(key, blocks) + 1).bitwiseAND(_mask(key)) == _mask(key)


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The id, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; of the rules that
    fit, the longest wins, and among equally long ones that with the longer host.
    A URL that no rule fits, a null one included, has a null rule and the verdict
    ``default``. Repeated rows are judged alike and all returned. Of rules listed
    twice with different verdicts, the last in alphabetical order counts.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("key"), "host").agg(F.max("verdict").alias("verdict")).select(F.concat_ws(" ", "host", "key").alias("key"), "host", "verdict", F.col("key").alias("rule"))
    # Path lengths that occur in the list, so that only beginnings of those lengths are looked up.
    lengths = sorted(r["n"] for r in rules.select(F.length("path").alias("n")).distinct().collect())

    urls = pages.groupBy(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url")).agg(F.count(F.lit(1)).alias("copies"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ends = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(ends, lambda h: F.transform(starts, lambda n: F.concat(h, F.lit(" "), h, F.substring(F.col("path"), F.lit(1), n)))))
    possible = F.filter(keys, possibly_listed(listed))

    tried = urls.withColumn("possible", possible)
    hits = tried.where(F.size("possible") > 0).withColumn("key", F.explode("possible")).join(listed.withColumnRenamed("host", "rule_host"), "key", "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("m"), "rule", "verdict")))
    judged = hits.groupBy("id", "url", "host", "path", "copies").agg(best.alias("best"))
    misses = tried.where(F.size("possible") == 0).select("id", "url", "host", "path", "copies", F.lit(None).cast(judged.schema["best"].dataType).alias("best"))
    judged = judged.unionByName(misses)
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
