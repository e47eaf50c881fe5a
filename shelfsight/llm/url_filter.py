"""URL lists applied without joins: cascades of Bloom filters.

A cascade answers "is this key on the list?" exactly for every key of a known
universe. Its first filter holds the listed keys; the second holds the other
keys that the first lets through by mistake; the third the listed keys that the
second lets through, and so on until nothing is mistaken. The first filter that
lacks a key decides. The universe is built from all URLs of the corpus, so no
URL is judged wrongly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.decontamination import LOWER, UPPER
from shelfsight.llm.keys import without
from shelfsight.session import cut_lineage


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns of these names are replaced).

    ``rules`` are ("allow" or "block", host + path) pairs such as ("block",
    "example.org/ads/"). One fits its host and all subdomains where the URL's path
    starts with the rule's; the longest wins, and of two as long the one with the
    longer host. A URL that no rule fits is on no list: rule null, verdict allow.
    Null URLs and those without "://" have an empty host and path.
    """
    pages = without(pages, "host", "path", "rule", "verdict")
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    split = pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    listed = pages.sparkSession.createDataFrame([*verdicts.items()], "key string, verdict string")
    keys = _candidates({len(rule) - rule.index("/") for rule in verdicts})
    universe = split.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    on_list = cascade(listed.select("key"), universe)
    blocked = cascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    judged = split.withColumn("rule", F.try_element_at(F.filter(keys, on_list), F.lit(1)))
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked(F.col("rule")), "block").otherwise("allow"))


def _candidates(lengths: set[int]) -> Column:
    """All keys under which a rule can fit the URL, the longest first: each domain above the host with each path start that rules have."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.substring("path", 1, n) for n in sorted(lengths)]), lambda p: p != "")
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(
        (-F.length(d) - F.length(p)).alias("size"), (-F.length(d)).alias("host_size"), F.concat(d, p).alias("key")))))
    return F.array_distinct(F.transform(F.array_sort(pairs), lambda x: x.key))


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """A test for keys of ``universe`` (or of the list) that holds exactly for those in ``listed``.

    Both are frames of one column, key. Listed keys are told from others once,
    here; the filters take about 1.5 log2(universe / listed) bits per listed key.
    """
    inside = cut_lineage(listed.distinct())
    outside = cut_lineage(universe.join(inside, "key", "left_anti"))
    n, others = inside.count(), outside.count()
    levels: list[tuple[bytes, int, int]] = []
    while n:
        probes = max(1, round(math.log2(others / n))) if not levels and others > n else 1
        bits = 64 * math.ceil(n * probes / math.log(2) / 64)
        levels.append((_filter(inside, len(levels), probes, bits), probes, bits))
        mistaken = cut_lineage(outside.where(_has(F.col("key"), len(levels) - 1, *levels[-1])))
        inside, outside, n = mistaken, inside, mistaken.count()

    def test(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)  # a key that every filter has belongs to the last one's side
        for i in reversed(range(len(levels))):
            answer = F.when(_has(key, i, *levels[i]), answer).otherwise(F.lit(i % 2 == 1))
        return answer

    return test


def _bits(key: Column, level: int, probes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(probes)]


def _filter(keys: DataFrame, level: int, probes: int, bits: int) -> bytes:
    """The Bloom filter of the keys; only its own bytes come to the driver."""
    bit = keys.select(F.explode(F.array(*_bits(F.col("key"), level, probes, bits))).alias("bit"))
    held = bit.groupBy(F.expr("bit div 8").alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("value"))
    out = bytearray(bits // 8)
    for row in held.toLocalIterator():
        out[row.byte] = row.value
    return bytes(out)


def _has(key: Column, level: int, held: bytes, probes: int, bits: int) -> Column:
    found = F.lit(True)
    for bit in _bits(key, level, probes, bits):
        byte = F.conv(F.hex(F.substring(F.lit(held), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = found & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found


RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by a small list of hosts and path starts: page_id, host, path, rule, verdict."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), RULES)\
        .select("page_id", "host", "path", "rule", "verdict")
