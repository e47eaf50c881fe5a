"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Rows are packed into R-trees by sort-tile-recursive: sorted by one coordinate,
cut into slabs, each slab sorted by the next coordinate, and so on. Every node
keeps the smallest box around its rows, which bounds each coordinate's share of an
inner product and so the score of every row below. A search takes the boxes with
the highest bound first and skips those outside the wanted scores and those that
can't reach the worst of the best rows found. All anchors of a task search together, so a
leaf is scored by one matrix product. Scores are exact.

The table is dealt into ranges of rows, one tree each. Anchors go to every tree in
blocks, and the best rows of all trees are ranked once more. The trees are searched
in two waves: the second looks only for rows that are no worse than the last of the
best that the first found, so that few rows of many trees have to be ranked. Vectors without any
order leave little to skip; then the work is that of all anchors times all rows.
"""

from __future__ import annotations

import heapq
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.llm.keys import bucket_count
from shelfsight.session import cut_lineage

TREE = 100_000  # rows of a tree, on average at most
SMALL = 2_000  # rows that are worth a tree of their own
ANCHORS = 50_000  # anchors that visit a tree in one task, on average at most
TOGETHER = 2_000  # anchors that search together
LEAF, FANOUT = 256, 16
ANY = np.iinfo(np.int64)  # bounds of a window of scores that lets all pass


class Tree:
    """R-trees over rows of integer vectors, one for each label, in shared arrays."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, spans = [], []
        axes = np.argsort(-vectors.std(axis=0), kind="stable") if len(vectors) else np.empty(0, np.int64)
        self.roots: dict[int, int] = {}
        low, high, below = [], [], []
        for label in np.unique(labels).tolist():
            rows = _tiled(vectors, np.flatnonzero(labels == label), axes)
            start = sum(map(len, order))
            order.append(rows)
            level = []
            for at in range(0, len(rows), LEAF):
                part = vectors[rows[at : at + LEAF]]
                level.append(len(low))
                low.append(part.min(axis=0))
                high.append(part.max(axis=0))
                below.append([])
                spans.append((start + at, start + at + len(part)))
            while len(level) > 1:
                above = []
                for at in range(0, len(level), FANOUT):
                    part = level[at : at + FANOUT]
                    above.append(len(low))
                    low.append(np.min([low[i] for i in part], axis=0))
                    high.append(np.max([high[i] for i in part], axis=0))
                    below.append(part)
                    spans.append((spans[part[0]][0], spans[part[-1]][1]))
                level = above
            self.roots[label] = level[0]
        rows = np.concatenate(order) if order else np.empty(0, np.int64)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.low, self.high = (np.stack(x) if x else vectors[:0] for x in (low, high))
        self.below, self.spans = below, spans

    def search(self, anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(anchor, window, score, id) of the ``k`` best rows for every window of scores of every anchor.

        ``least`` and ``most`` hold the windows, one row per anchor. Candidates have
        the anchor's label if ``same``, else any other; rows with the id ``own`` don't
        count. Equal scores rank by smaller id.
        """
        kind = _exact_kind(anchors, self.vectors)
        up, down, vectors = np.maximum(anchors, 0).astype(kind), np.minimum(anchors, 0).astype(kind), anchors.astype(kind)
        windows = least.shape[1]
        worst = least.copy()  # a row below can't be among the best
        best = tuple(np.empty(0, np.int64) for _ in range(3))  # window of an anchor, score, id
        found, waiting = [], 0  # rows not yet compared with the best
        queue, turn = [], itertools.count()

        def visit(nodes: list[int], who: np.ndarray) -> None:
            low, high = self.low[nodes].astype(kind), self.high[nodes].astype(kind)
            top, bottom = up[who] @ high.T + down[who] @ low.T, up[who] @ low.T + down[who] @ high.T
            for node, t, b in zip(nodes, top.T, bottom.T, strict=True):
                wanted = _meets(t, b, worst[who], most[who])
                if wanted.any():
                    heapq.heappush(queue, (-t[wanted].max(), next(turn), node, who[wanted], t[wanted], b[wanted]))

        for label, root in self.roots.items():
            who = np.flatnonzero((labels == label) == same)
            if len(who):
                visit([root], who)
        while queue:
            *_, node, who, top, bottom = heapq.heappop(queue)
            who = who[_meets(top, bottom, worst[who], most[who])]  # better rows may have turned up since
            if not len(who):
                continue
            if self.below[node]:
                visit(self.below[node], who)
                continue
            start, end = self.spans[node]
            scores = (vectors[who] @ self.vectors[start:end].T.astype(kind)).astype(np.int64)
            for w in range(windows):
                i, j = np.nonzero((scores >= worst[who, w][:, None]) & (scores <= most[who, w][:, None]))
                fresh = self.ids[start + j] != own[who[i]]
                i, j = i[fresh], j[fresh]
                found.append((who[i] * windows + w, scores[i, j], self.ids[start + j]))
                waiting += len(i)
            if waiting > len(best[0]) // 2:
                best = _first(*map(np.concatenate, zip(best, *found, strict=True)), k)
                found, waiting = [], 0
                last = np.flatnonzero(np.append(best[0][1:] != best[0][:-1], True)[: len(best[0])])
                full = last[np.append(np.full(min(k - 1, len(best[0])), -1), best[0])[last] == best[0][last]]
                worst.reshape(-1)[best[0][full]] = best[1][full]
        best = _first(*map(np.concatenate, zip(best, *found, strict=True)), k)
        return best[0] // windows, best[0] % windows, best[1], best[2]


def _tiled(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The rows in the order of their leaves."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not len(axes):
        return rows
    slab = -(-leaves // math.ceil(leaves ** (1 / len(axes)))) * LEAF
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    return np.concatenate([_tiled(vectors, rows[at : at + slab], axes[1:]) for at in range(0, len(rows), slab)])


def _meets(top: np.ndarray, bottom: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Anchors for which a box with these bounds may hold a row of any of their windows."""
    return ((top[:, None] >= least) & (bottom[:, None] <= most) & (least <= most)).any(axis=1)


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of every group, in order."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    kept = np.append(np.full(min(k, len(group)), True), group[k:] != group[:-k])
    return group[kept], score[order[kept]], ids[order[kept]]


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of whole numbers come out exact."""
    top = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(1, a.shape[1])
    return np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has id, label and vector, an array of whole numbers; ``anchors`` has the
    ids to search for. An anchor's positives are the rows of its label that have the
    highest inner product with it, its negatives for each positive the best of all
    other rows whose score is ``least`` to ``most`` percent of the positive's. Equal
    scores rank by smaller id. Rows with a null in id, label or vector take no part. Of rows
    that share an id, the one with the smallest label and vector counts. A shorter vector is
    filled up with zeros. Scores must fit 64 bits.
    """
    sound = rows.select("id", "label", F.col("vector").cast("array<long>").alias("vector")).where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    sound = cut_lineage(sound.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    held = sound.count()
    trees = max(min(bucket_count(rows.sparkSession), held // SMALL + 1), held // TREE + 1)
    ranged = cut_lineage(sound.repartitionByRange(trees, F.try_element_at("vector", F.lit(1)), "id").withColumn("tree", F.spark_partition_id()))
    wanted = cut_lineage(sound.join(anchors.select("id").distinct(), "id", "left_semi"))
    blocks = wanted.count() // ANCHORS + 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    same = wanted.withColumn("windows", F.array(F.struct(F.lit(ANY.min).alias("least"), F.lit(ANY.max).alias("most"))))
    found = _best(ranged, same, trees, blocks, True, positives).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "other"))).alias("positives"))
    found = cut_lineage(wanted.join(found, "id"))
    floor = "({0} - pmod({0}, 100)) div 100"  # of a number of hundredths, exact for any size
    bounds = f"transform(positives, p -> struct(-({floor.format(f'(-{least} * p.score)')}) as least, {floor.format(f'({most} * p.score)')} as most))"
    scored = _best(ranged, found.withColumn("windows", F.expr(bounds)), trees, blocks, False, negatives)
    positive = found.select("id", F.posexplode("positives").alias("place", "positive"))
    return scored.join(positive, ["id", "place"]).select(F.col("id").alias("anchor_id"), F.col("positive.other").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"),
                                                         F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))


def _best(ranged: DataFrame, anchors: DataFrame, trees: int, blocks: int, same: bool, k: int) -> DataFrame:
    """(id, place, score, other, rank): the best ``k`` rows for the window at each place of an anchor."""
    step = math.isqrt(trees)  # every so many trees belong to the first wave
    first = cut_lineage(_ranked(_search(ranged, anchors, trees, f"tree % {step} = 0", blocks, same, k), k))
    if step == 1:
        return first
    last = first.where(F.col("rank") == k).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("last"))
    raised = F.transform("windows", lambda w, i: F.struct(F.greatest(w["least"], F.try_element_at("last", i.cast("long"))).alias("least"), w["most"].alias("most")))
    rest = _search(ranged, anchors.join(last, "id", "left").withColumn("windows", raised), trees, f"tree % {step} != 0", blocks, same, k)
    return _ranked(first.drop("rank").unionByName(rest), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = Window.partitionBy("id", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def _search(ranged: DataFrame, anchors: DataFrame, trees: int, wave: str, blocks: int, same: bool, k: int) -> DataFrame:
    """(id, place, score, other): for the window at each place of an anchor, the best ``k`` rows of each tree of the wave."""

    def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        width = max([1, *(len(v) for t in (rows, wanted) for v in t["vector"])])
        out = [tuple(np.empty(0, np.int64) for _ in range(4))]
        tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)) if len(rows) and len(wanted) else None
        for at in range(0, len(wanted) if tree else 0, TOGETHER):
            part = wanted.slice(at, TOGETHER)
            ids, windows = part["id"].to_numpy(), part["windows"].to_pylist()
            least, most = np.full((2, len(windows), max(map(len, windows))), 1)
            most[:] = 0  # an empty window where an anchor has fewer
            for i, held in enumerate(windows):
                least[i, : len(held)], most[i, : len(held)] = [w["least"] for w in held], [w["most"] for w in held]
            who, place, score, other = tree.search(_matrix(part["vector"], width), ids, part["label"].to_numpy(), same, least, most, k)
            out.append((ids[who], place, score, other))
        return pa.table(dict(zip(("id", "place", "score", "other"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    spread = ranged.where(wave).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visiting = anchors.select(*(F.col(c).alias(c) for c in ("id", "label", "vector", "block", "windows"))).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).where(wave)
    return spread.groupBy("tree", "block").cogroup(visiting.groupBy("tree", "block")).applyInArrow(run, "id long, place long, score long, other long")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, filled up with zeros."""
    vectors = vectors.combine_chunks()
    flat, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for its five best positives each.

    Labels are noisy on purpose: every seventh row takes the next label. Components
    count in steps of 1/256. Vectors with a component that is no finite number take no part.
    """
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    sound = table.where("label is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    rows = sound.select(F.col("vec_id").alias("id"), label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(rows, rows.where("id % 100 = 0"))
