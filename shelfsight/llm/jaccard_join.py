"""Exact join of texts on the Jaccard similarity of their word n-grams.

1. Every text becomes a set of n-gram keys; equal sets are one from here on.
2. The n-gram universe is cut into more parts than two similar sets can differ
   in n-grams, so they agree in some number k of parts or more. Of its parts, each
   set drops the k - 1 that most sets share; similar sets still have one in common.
   It ties them together; connected ties form families that hold every similar
   pair. Passages that many texts share are among the dropped parts.
3. Within a family, sets are stored in a prefix tree in one global order,
   rarest n-grams first. All sets walk down the tree together, share the
   overlap counted so far, and leave a subtree as soon as what remains in it
   cannot lift them to the wanted similarity.
4. The links found are joined into groups.

No pair is assumed or skipped. Only sets of alike sizes can be similar, so a family
is cut by size, each set meeting its own class and the next; a class too large for
one task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.keys import bucket_count, pack, scramble, unpack, window_keys, word_keys, words
from shelfsight.operators.graph import connected_components
from shelfsight.session import cut_lineage

BLOCK = 1_000_000  # n-grams of a family that a task takes from one block
RUN = 64  # n-grams that a tree node holds at most
EMITTED = 1_000_000  # part keys that a task gathers before it ships them


def similar_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id), one row per row of ``docs``.

    Texts are linked when their sets of ``n`` consecutive words, A-Z lower-cased,
    reach ``similarity``; component_id is the smallest key that links lead to. A
    text of fewer words is one n-gram as a whole. Null texts and texts without
    words have no n-grams and stand alone. A key has one text, on however many rows;
    a row whose key is null can't name a group, but joins that of an equal set.
    """
    ratio = Fraction(similarity).limit_denominator(1000)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = cut_lineage(docs.mapInArrow(functools.partial(_summaries, n=n, ratio=ratio), f"key {dict(docs.dtypes)['key']}, set_key long, n_shingles long, size_class int"))
    families = connected_components(_ties(docs, n, ratio), "a", "b")
    owners = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("size_class").alias("size_class"))
    members = owners.join(families.withColumnRenamed("node", "set_key"), "set_key")
    members = cut_lineage(members.withColumn("class", F.explode(F.array("size_class", F.col("size_class") - 1))))
    blocks = members.groupBy("component", "class").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    placed = (members.join(blocks, ["component", "class"]).withColumn("block", F.expr("pmod(xxhash64(set_key), blocks)").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or block != other"))
    meeting = placed.select("key", "component", "class", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = (docs.where("text is not null").join(meeting, "key").groupBy("component", "class", "i", "j")
             .applyInArrow(lambda family: _links(family, n, ratio), "a long, b long"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    named = groups.join(owners, "set_key").groupBy("component").agg(F.min("key").alias("component_id"))
    classes = owners.select("set_key", F.col("key").alias("own")).join(groups.join(named, "component"), "set_key", "left")
    found = sets.join(classes.select("set_key", F.coalesce("component_id", "own").alias("component_id")), "set_key", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def shingles(text: str | None, n: int) -> np.ndarray:
    """The text's distinct n-gram keys, sorted."""
    keys = word_keys(words(text, fold=True))
    return np.unique(window_keys(keys, min(n, len(keys)))) if len(keys) else keys


def _summaries(batches: Iterator[pa.RecordBatch], n: int, ratio: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(x.as_py(), n) for x in batch.column(1)]
        keys = np.fromiter(map(_set_key, sets), np.uint64, len(sets)).view(np.int64)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys), pa.array(sizes), pa.array(_size_class(sizes, ratio), pa.int32())], names=["key", "set_key", "n_shingles", "size_class"])


def _set_key(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) & ~1  # the last bit is free to tell a set's two size classes apart


@functools.lru_cache(maxsize=8)
def _size_classes(ratio: Fraction) -> np.ndarray:
    """Lower bounds of classes of set sizes, so that similar sets lie in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(int(bounds[-1] / ratio) + 1)
    return np.array(bounds)


def _size_class(sizes: np.ndarray | int, ratio: Fraction) -> np.ndarray:
    return np.searchsorted(_size_classes(ratio), sizes, "right") - 1


def part_keys(grams: np.ndarray, ratio: Fraction) -> list[tuple[np.ndarray, int]]:
    """Keys of the set's parts for each of its classes, and how many of them any similar set has too, at least.

    The smaller set of a pair fixes the class and with it the number of parts,
    so each set is cut for its own class and for the one below. In a class whose
    largest size is u, similar sets differ in at most u * (1 - ratio) / ratio
    n-grams. Empty parts count only for a set left with no more parts than that.
    """
    bounds, out = _size_classes(ratio), []
    own = int(_size_class(len(grams), ratio))
    for c in sorted({own, max(own - 1, 0)}):
        differ = int((bounds[c + 1] - 1) * (1 - ratio) / ratio)
        parts = differ + 1 + (differ + 5) // 6
        part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # grams are sorted, and so are their parts
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums, part = np.add.reduceat(scramble(grams + np.uint64(c)), first), part[first]
        common = max(1, len(part) - differ)
        if len(part) <= differ:
            part = np.append(part, np.setdiff1d(np.arange(parts, dtype=np.uint64), part))
            sums = np.append(sums, np.zeros(len(part) - len(sums), np.uint64))
        out.append((scramble(sums + part * np.uint64(0x2545F4914F6CDD1D) + np.uint64(c + 1)), common))
    return out


def _ties(docs: DataFrame, n: int, ratio: Fraction) -> DataFrame:
    """(a, b): keys of sets that have one of their rarer parts in common, each tied to the smallest that has it."""
    buckets = bucket_count(docs.sparkSession)
    shipped = {"bucket": pa.int32(), "parts": pa.binary(), "owners": pa.binary(), "common": pa.binary(), "index": pa.binary()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, seen, total = [], {}, 0  # of a set's two classes, the second has an odd key
        for batch in batches:
            for value in batch.column(0):
                grams = shingles(value.as_py(), n)
                if len(grams) and (key := _set_key(grams)) not in seen:
                    for second, (found, common) in enumerate(part_keys(grams, ratio)):
                        parts.append(found)
                        seen[key + second] = common
                        total += len(found)
                if total >= EMITTED:
                    yield ship(parts, seen)
                    parts, seen, total = [], {}, 0
        if parts:
            yield ship(parts, seen)

    def ship(parts: list[np.ndarray], owners: dict[int, int]) -> pa.RecordBatch:
        part, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [*map(len, parts)])
        order = np.argsort(part)
        part, owner = part[order], owner[order]
        keys, common = np.fromiter(owners, np.uint64, len(owners)), np.fromiter(owners.values(), np.int64, len(owners))
        bucket = ((part >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            here = slice(cuts[k], cuts[k + 1])
            own, index = np.unique(owner[here], return_inverse=True)
            rows.append((k, pack(np.diff(part[here], prepend=np.uint64(0))), pack(keys[own]), pack(common[own], 4), pack(index, 4)))
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), shipped.values(), strict=True)], names=[*shipped])

    def meet(table: pa.Table) -> pa.Table:
        found = []
        for row in table.to_pylist():
            index = unpack(row["index"], 4)
            found.append((np.cumsum(unpack(row["parts"]), dtype=np.uint64), unpack(row["owners"])[index], unpack(row["common"], 4)[index]))
        part, owner, common = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((owner, part))
        part, owner, common = part[order], owner[order], common[order]
        once = np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))
        part, owner, common = part[once], owner[once], common[once]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sets = np.repeat(np.diff(np.append(first, len(part))), np.diff(np.append(first, len(part))))
        shared = sets > 1
        return pa.table({"part": part[shared].view(np.int64), "owner": owner[shared].view(np.int64), "common": common[shared].view(np.int64), "sets": sets[shared]})

    shared = (docs.select("text").mapInArrow(spread, "bucket int, parts binary, owners binary, common binary, index binary")
              .groupBy("bucket").applyInArrow(meet, "part long, owner long, common long, sets long"))
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("sets"), "part"))
    rarer = cut_lineage(shared.withColumn("rank", rank).where("rank >= common").select("part", F.expr("owner & ~1L").alias("b")))
    return rarer.join(rarer.groupBy("part").agg(F.min("b").alias("a")), "part").where("a != b").select("a", "b").distinct()


def _links(table: pa.Table, n: int, ratio: Fraction) -> pa.Table:
    """Links that connect the similar sets of one or two blocks, each set to the first of its group."""
    sets = [shingles(x.as_py(), n) for x in table["text"]]
    names = np.fromiter(map(_set_key, sets), np.uint64, len(sets)).view(np.int64)
    group = similar_sets(sets, ratio)
    other = group != np.arange(len(sets))
    return pa.table({"a": names[other], "b": names[group[other]]})


def similar_sets(sets: list[np.ndarray], ratio: Fraction) -> np.ndarray:
    """For each set, the position of the first set that links lead to."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    grams, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(grams))
    alone = int((count == 1).sum())  # n-grams of one set only can't overlap: they are left out, but their number counts
    held = [np.sort(x[x >= alone]) - alone for x in np.split(rank[number], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: held[i].astype(">u4").tobytes())
    held, sizes = [held[i] for i in order], sizes[order]
    tree = _tree(held)
    need = float(ratio / (1 + ratio))
    slack = np.fromiter(map(len, held), np.int64, len(held)) - need * sizes  # most overlap less what the set itself asks for
    group = np.arange(len(sets))
    width = max(1, 32_000_000 // max(1, len(grams) - alone))
    for at in range(0, len(held), width):
        walkers = np.arange(at, min(at + width, len(held)))
        has = np.zeros((len(grams) - alone, len(walkers)), bool)
        for k, i in enumerate(walkers):
            has[held[i], k] = True
        _walk(tree, held, has, walkers, sizes, slack, need, ratio, group)
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, np.array(order))
    out = np.empty(len(sets), np.int64)
    out[order] = first[group]
    return out


def _tree(held: list[np.ndarray]) -> list[tuple[int, int, int, int, list[int]]]:
    """Prefix tree of the ordered sets as nodes (first set, end set, depth, end depth, children); node 0 is the root."""
    shared = [0] * (len(held) + 1)  # with the set before
    for i in range(1, len(held)):
        k = min(len(held[i - 1]), len(held[i]))
        unlike = held[i - 1][:k] != held[i][:k]
        shared[i] = int(unlike.argmax()) if unlike.any() else k
    nodes, todo = [(0, 0, 0, 0, [])], [(0, len(held), 0, 0)]
    while todo:
        lo, hi, depth, parent = todo.pop()
        cuts = [lo, *(i for i in range(lo + 1, hi) if shared[i] <= depth), hi]
        for a, b in zip(cuts, cuts[1:], strict=False):
            end = min([depth + RUN, len(held[a]), *shared[a + 1 : b]])
            nodes[parent][4].append(len(nodes))
            nodes.append((a, b, depth, end, []))
            if len(held[b - 1]) > end:
                todo.append((next(i for i in range(a, b) if len(held[i]) > end), b, end, len(nodes) - 1))
    return nodes


def _walk(tree: list, held: list, has: np.ndarray, walkers: np.ndarray, sizes: np.ndarray, slack: np.ndarray, need: float, ratio: Fraction, group: np.ndarray) -> None:
    """Takes all walkers down the tree and joins the groups of those that match a set which ends there."""
    todo = [(node, np.arange(len(walkers)), np.zeros(len(walkers), np.int64)) for node in tree[0][4]]
    while todo:
        node, who, overlap = todo.pop()
        a, b, depth, end, below = tree[node]
        if end > depth:
            overlap = overlap + has[np.ix_(held[a][depth:end], who)].sum(axis=0)
        near = overlap - end + slack[a:b].max() >= need * sizes[walkers[who]] - 1e-6
        who, overlap = who[near], overlap[near]
        if not len(who):
            continue
        for i in range(a, b):
            if len(held[i]) > end:
                break
            union = sizes[walkers[who]] + sizes[i] - overlap
            joined = np.unique(group[np.append(walkers[who[ratio.denominator * overlap >= ratio.numerator * union]], i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        todo += [(child, who, overlap) for child in below]


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % or more common 3-word shingles: doc_id, n_shingles, component_id."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, similarity=0.9)
