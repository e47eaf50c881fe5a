"""Groups of near-equal texts by SimHash, joined in a binary trie.

A fingerprint's bits are the majority votes of the hashes of all word n-grams.
Fingerprints that differ in at most k of 64 bits are linked:

1. Each distinct fingerprint counts once, however many texts have it.
2. The 64 bits are cut into k + 2 blocks. Two fingerprints with k unlike bits or
   fewer agree in at least two blocks, so for every pair of blocks the fingerprints
   are dealt by these bits, which then lead in their trie.
3. In each trie, pairs of nodes are followed down together. A pair carries the
   number of bits that differ so far and is dropped when they exceed k.
4. The links found are joined into groups.

Volume: (k + 2)(k + 1) / 2 rows of 16 bytes for each distinct fingerprint. Where
very many fingerprints agree in the same two blocks, they are cut into parts, and
every two parts meet in a task of their own.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.llm.keys import bucket_count, extended, without, words
from shelfsight.operators.graph import connected_components
from shelfsight.operators.intervals import small_enough
from shelfsight.session import cut_lineage

SEED = 42
HASHES = 1 << 16  # n-grams that vote at a time
DEALT = 100_000  # fingerprints of a bucket, on average at most
PART = 500_000  # fingerprints of a bucket that a task takes from one part
PAIRS = 1 << 16  # pairs of nodes that are followed at a time
BROADCAST = 1_000_000  # buckets of more than PART up to which every task gets their list
FEW = 16  # a pair of nodes with no more pairs of fingerprints below is settled at once


def fingerprint(text: str | None, n: int = 4) -> int:
    """64 bits, each 1 if set in over half of the hashes (XXH64) of the text's n-grams, repeats counted.

    A text of fewer words is one n-gram; without words all bits are 0. A-Z are lower-cased.
    """
    found = words(text, fold=True)
    if not found:
        return 0
    width = min(n, len(found))
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(found) - width + 1]
    ends = ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES):
        spans = zip(starts[at : at + HASHES].tolist(), ends[at : at + HASHES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def add_simhash(docs: DataFrame, n: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with simhash, the text's fingerprint as a signed 64-bit number (a column of that name is replaced)."""
    docs = without(docs, "simhash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), n) for x in batch.column(text)), np.uint64, batch.num_rows)
            yield extended(batch, simhash=pa.array(prints.view(np.int64)))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("simhash", T.LongType())]))


def similar_groups(docs: DataFrame, n: int = 4, differing: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, simhash, component_id), one row per row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``differing`` bits;
    component_id is the smallest key that links lead to. Texts without words, null
    included, have the fingerprint 0 and are linked like any other. A row whose key
    is null can't name a group; component_id is null if no row of its group has a key.
    """
    marked = cut_lineage(add_simhash(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), n).drop("text"))
    prints = cut_lineage(marked.groupBy("simhash").agg(F.min("key").alias("own")))
    groups = connected_components(near_links(prints.select("simhash"), differing), "a", "b").withColumnRenamed("node", "simhash")
    joined = prints.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    named = joined.groupBy("component").agg(F.min("own").alias("component_id"))
    return marked.join(joined.join(named, "component").select("simhash", "component_id"), "simhash").select(F.col("key").alias(key), "simhash", "component_id")


def near_links(prints: DataFrame, differing: int) -> DataFrame:
    """(a, b): links that connect all fingerprints of ``prints`` (distinct, column simhash) that differ in few enough bits."""
    layout = _blocks(differing + 2)
    pairs = list(itertools.combinations(range(len(layout)), 2))
    buckets = max(bucket_count(prints.sparkSession), prints.count() // DEALT + 1)
    bits = [F.shiftrightunsigned("simhash", shift).bitwiseAND(F.lit((1 << width) - 1)) for shift, width in layout]
    dealt = F.explode(F.array(*[F.struct(F.lit(k).alias("pair"), F.pmod(F.xxhash64(F.lit(k), bits[i], bits[j]), F.lit(buckets)).cast("int").alias("bucket")) for k, (i, j) in enumerate(pairs)]))
    rows = prints.select("simhash", dealt.alias("to")).select("simhash", "to.*")
    large = cut_lineage(rows.groupBy("pair", "bucket").count().where(F.col("count") > PART).select("pair", "bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    parted = (rows.join(F.broadcast(large) if small_enough(large, BROADCAST) else large, ["pair", "bucket"], "left").fillna(1, ["parts"]).withColumn("part", F.expr("pmod(xxhash64(simhash), parts)").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("parts = 1 or part != other"))
    meeting = parted.select("simhash", "pair", "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def meet(table: pa.Table) -> pa.Table:
        values = table["simhash"].to_numpy().view(np.uint64)
        first, second = pairs[table["pair"][0].as_py()]
        order = [layout[first], layout[second], *(b for k, b in enumerate(layout) if k not in (first, second))]
        turned = functools.reduce(lambda out, b: out << np.uint64(b[1]) | values >> np.uint64(b[0]) & np.uint64((1 << b[1]) - 1), order, np.zeros(len(values), np.uint64))
        place = np.argsort(turned)
        group = trie_groups(turned[place], order[0][1] + order[1][1], differing)
        other = group != np.arange(len(group))
        values = values[place].view(np.int64)
        return pa.table({"a": values[other], "b": values[group[other]]})

    return meeting.groupBy("pair", "bucket", "i", "j").applyInArrow(meet, "a long, b long")


def _blocks(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` blocks that make up 64 bits."""
    ends = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:], strict=False)]


def trie_groups(prints: np.ndarray, alike: int, differing: int) -> np.ndarray:
    """For each of the sorted, distinct ``prints``, the position of the first one that links lead to.

    Links join prints that agree in the first ``alike`` bits and differ in at most
    ``differing`` others. A node of the trie is the range of prints below it.
    """
    group = np.arange(len(prints))
    head = prints >> np.uint64(64 - alike)
    first = np.flatnonzero(np.append(True, head[1:] != head[:-1])[: len(prints)])
    last = np.append(first[1:], len(prints))
    several = last - first > 1
    first, last = first[several], last[several]
    todo = [(alike, first[k : k + PAIRS], last[k : k + PAIRS], first[k : k + PAIRS], last[k : k + PAIRS], np.zeros(len(first[k : k + PAIRS]), np.int64)) for k in range(0, len(first), PAIRS)]
    ones = {}
    while todo:
        depth, a, a_end, b, b_end, unlike = todo.pop()
        few = (a_end - a) * (b_end - b) <= FEW
        _settle(prints, group, a[few], a_end[few], b[few], b_end[few], differing)
        a, a_end, b, b_end, unlike = (x[~few] for x in (a, a_end, b, b_end, unlike))
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum(prints >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int32))
        a_mid, b_mid = (end - (ones[depth][end] - ones[depth][start]) for start, end in ((a, a_end), (b, b_end)))
        twin = a == b  # a node with itself: its two children meet once
        children = [(a, a_mid, b, b_mid, unlike, True), (a_mid, a_end, b_mid, b_end, unlike, True), (a, a_mid, b_mid, b_end, unlike + 1, True), (a_mid, a_end, b, b_mid, unlike + 1, ~twin)]
        below = [np.concatenate(x) for x in zip(*([x[(c[1] > c[0]) & (c[3] > c[2]) & (c[4] <= differing) & c[5]] for x in c[:5]] for c in children), strict=True)]
        todo += [(depth + 1, *(x[k : k + PAIRS] for x in below)) for k in range(0, len(below[0]), PAIRS)]
    return group


def _settle(prints: np.ndarray, group: np.ndarray, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, differing: int) -> None:
    """Compares all prints below each pair of small nodes and joins the groups of those that are near."""
    width = b_end - b
    size = (a_end - a) * width
    pair = np.repeat(np.arange(len(size)), size)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    i, j = a[pair] + k // width[pair], b[pair] + k % width[pair]
    near = np.bitwise_count(prints[i] ^ prints[j]) <= differing
    i, j = group[i[near]], group[j[near]]
    while len(i):
        np.minimum.at(group, np.maximum(i, j), np.minimum(i, j))
        while (up := group[group]).tobytes() != group.tobytes():
            group[:] = up
        i, j = group[i], group[j]
        i, j = i[i != j], j[i != j]


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word SimHashes differ in at most 4 bits: doc_id, fingerprint in hexadecimal, component_id."""
    groups = similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
