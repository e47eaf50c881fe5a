"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table of scores by bin, and so have a few
pairs of features. Shallow trees, boosted one feature after the other in many
small rounds, fill the tables. A text's score is the sum of its bins' entries, so
each decision can be read off the tables.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.llm.keys import extended, without, words

FEATURES = ("words", "bytes_per_word", "capitals", "digits", "punctuation", "symbols", "other_scripts", "distinct_words", "repeated_neighbours",
            "words_ending_in_symbols", "words_per_line", "distinct_lines", "short_words", "symbol_words")
SPACE, CAPITAL, SMALL, DIGIT, POINT, SYMBOL, OTHER = range(7)
KIND = np.full(256, SYMBOL, np.uint8)
KIND[128:], KIND[:33], KIND[65:91], KIND[97:123], KIND[48:58], KIND[[*b".,;:'\"()?-"]] = OTHER, SPACE, CAPITAL, SMALL, DIGIT, POINT


def features(text: str | None) -> list[float]:
    """The text's FEATURES; all 0 for null, empty and blank texts."""
    held = words(text)
    if not held:
        return [0.0] * len(FEATURES)
    data, n = text.encode(), len(held)
    kind = KIND[np.frombuffer(data, np.uint8)]
    count = np.bincount(kind, minlength=7)
    letters, solid = max(1, count[CAPITAL] + count[SMALL] + count[OTHER]), len(data) - count[SPACE]
    lines = [line for line in data.split(b"\n") if line.strip()]
    ends = np.append(kind[1:] == SPACE, True) & (kind == SYMBOL)
    alone = ends & np.append(True, kind[:-1] == SPACE)
    return [np.log1p(n), solid / n, count[CAPITAL] / letters, count[DIGIT] / solid, count[POINT] / solid, count[SYMBOL] / solid, count[OTHER] / solid,
            len(set(held)) / n ** 0.9, sum(map(operator.eq, held, held[1:])) / n, ends.sum() / n, np.log1p(n / len(lines)), len(set(lines)) / len(lines),
            sum(len(w) < 3 for w in held) / n, alone.sum() / n]


@dataclass
class AdditiveModel:
    """Bin edges and score tables per feature, score tables per pair of features, and the score that all texts start from."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row of features."""
        bins = _bins(rows, self.edges)
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (i, j), table in self.pairs.items():
            total = total + table[_coarse(bins[i], self.edges[i]), _coarse(bins[j], self.edges[j])]
        return 1 / (1 + np.exp(-total))


PAIR_BINS = 8


def _bins(rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(edges)]


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (len(edges) + 1)


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 10) -> AdditiveModel:
    """Boosts one shallow tree per feature and round, then likewise the ``pairs`` that explain most of what is left.

    With no rows, or labels all alike, the model scores every text by the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.empty(0) for column in rows.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], {}, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    held, total = _bins(rows, edges), np.full(len(rows), model.start)
    coarse = [_coarse(b, e) for b, e in zip(held, edges, strict=True)]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in itertools.combinations(range(len(edges)), 2)}

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - chance, size), np.bincount(cell, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, b in zip(model.tables, held, strict=True):
            step = rate * _tree(*sums(b, len(table)), depth=2)[0]
            table += step
            total += step[b]
    size = PAIR_BINS * PAIR_BINS
    gains = {pair: _pair_tree(*sums(cell, size))[1] for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            step = rate * _pair_tree(*sums(cells[pair], size))[0]
            model.pairs[pair] += step.reshape(PAIR_BINS, PAIR_BINS)
            total += step[cells[pair]]
    return model


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Leaf values by bin of the best tree of this depth, and its gain; a leaf of little weight stays near 0."""
    whole = slope.sum() / (weight.sum() + 1)
    flat, gain = np.full(len(slope), whole), whole * slope.sum()
    if depth == 0 or len(slope) < 2:
        return flat, gain
    left, held = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    both = left**2 / (held + 1) + (slope.sum() - left) ** 2 / (weight.sum() - held + 1)
    at = int(both.argmax()) + 1
    if both[at - 1] <= gain:
        return flat, gain
    (a, x), (b, y) = _tree(slope[:at], weight[:at], depth - 1), _tree(slope[at:], weight[at:], depth - 1)
    return np.concatenate([a, b]), x + y


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values by cell of the best tree that splits the first feature once and the second once on each side."""
    slope, weight = slope.reshape(PAIR_BINS, -1), weight.reshape(PAIR_BINS, -1)
    best, out = -1.0, None
    for at in range(1, PAIR_BINS):
        (a, x), (b, y) = (_tree(slope[part].sum(axis=0), weight[part].sum(axis=0), 1) for part in (slice(at), slice(at, None)))
        if x + y > best:
            best, out = x + y, np.concatenate([np.tile(a, at), np.tile(b, PAIR_BINS - at)])
    return out, best


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", sample: int = 30_000) -> AdditiveModel:
    """Fits the model on at most ``sample`` labelled documents, chosen by a hash of their key.

    Only their features come to the driver. Rows without a key or label are left out.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("key"), "label").limit(sample))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(x.as_py()) for x in batch.column(0)], pa.list_(pa.float64())), batch.column(1)], names=["features", "label"])

    rows = texts.mapInArrow(run, "features array<double>, label double").toArrow()
    matrix = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*matrix.T, rows["label"].to_numpy()))  # the same model whatever order the rows arrive in
    return fit(matrix[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with score, the chance from 0 to 1 that a text is good (a column of that name is replaced).

    Null, empty and blank texts share one score, that of a text with all features 0.
    """
    docs = without(docs, "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(x.as_py()) for x in batch.column(text)], float).reshape(-1, len(FEATURES))
            yield extended(batch, score=pa.array(model.score(rows), pa.float64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


GOOD = 0.7  # the least score of a text worth keeping


def held_out(key: str = "doc_id"):
    """A quarter of all documents, by a checksum of their id, whose labels no model sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document: doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
