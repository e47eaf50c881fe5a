"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every sample, gamma
distributed numbers that depend on the word alone give each weighted word a
rank; the word that ranks first is the sample. Two texts agree in a sample with
a chance equal to their generalised Jaccard similarity, the sum of the smaller
counts over the sum of the larger ones.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.llm.keys import bucket_count, extended, scramble, without, word_keys, words

SAMPLES = 128
ROWS = 4096  # rows of each table of random numbers; a word takes its three numbers from three rows, one of each table
PART = 4096  # words that are ranked at a time


@functools.lru_cache(maxsize=2)
def _random_tables(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same gamma(2, 1), log gamma(2, 1) and uniform numbers in every task."""
    draw = np.random.Generator(np.random.PCG64(20_240_601))
    rate, cost, shift = draw.gamma(2, size=(ROWS, samples)), np.log(draw.gamma(2, size=(ROWS, samples))), draw.random((ROWS, samples))
    return tuple(x.astype(np.float32) for x in (rate, cost, shift))


def signature(text: str | None, samples: int = SAMPLES) -> np.ndarray:
    """The text's samples as 16-bit numbers; all 0 for texts without words."""
    keys, count = np.unique(word_keys(words(text)), return_counts=True)
    rate, cost, shift = _random_tables(samples)
    best, out = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for at in range(0, len(keys), PART):
        key, weight = keys[at : at + PART], np.log(count[at : at + PART]).astype(np.float32)[:, None]
        rows = [(key >> np.uint64(s) & np.uint64(ROWS - 1)).astype(np.int64) for s in (0, 12, 24)]
        r, c, b = (table[row] for table, row in zip((rate, cost, shift), rows, strict=True))
        step = np.floor(weight / r + b)
        rank = c - r * (step - b + 1)
        first = rank.argmin(axis=0)
        each = np.arange(samples)
        better = rank[first, each] < best
        best = np.where(better, rank[first, each], best)
        out = np.where(better, scramble(key[first] + step[first, each].astype(np.uint64)), out)
    return (out >> np.uint64(48)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of samples that agree: an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def add_fingerprint(docs: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``docs`` with fingerprint, the signature in hexadecimal (a column of that name is replaced).

    Equal texts have equal fingerprints; all texts without words, null included, share one.
    """
    docs = without(docs, "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield extended(batch, fingerprint=pa.array((signature(x.as_py(), samples).tobytes().hex() for x in batch.column(text)), pa.string()))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("fingerprint", T.StringType())]))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next_text): every document beside the one that follows by key, the first after the last.

    Texts are shuffled once, into ranges of keys; the first document of each range
    goes to the range before as well. Only the ranges' limits come to the driver.
    Null keys are left out.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    ranges = bucket_count(docs.sparkSession)
    limits = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [1.0], 10_000)).first()[0] or []
    limits = sorted(set(limits))

    def placed(batches: Iterator[pa.RecordBatch], heads: dict[int, int]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            place = [bisect.bisect_left(limits, k) for k in keys]
            again = [i for i, k in enumerate(keys) if k in heads]
            both = pa.concat_batches([batch, batch.take(pa.array(again, pa.int64()))])
            yield extended(both, place=pa.array(place + [heads[keys[i]] for i in again], pa.int32()), follows=pa.array([False] * len(keys) + [True] * len(again)))

    kind = docs.schema["key"].dataType.simpleString()
    places = docs.select("key").mapInArrow(lambda batches: placed(batches, {}), f"key {kind}, place int, follows boolean")
    first = {row.place: row.key for row in places.groupBy("place").agg(F.min("key").alias("key")).collect()}
    used = sorted(first)
    heads = {first[p]: before for before, p in zip([*used[-1:], *used], used, strict=False)}
    ordered = (docs.mapInArrow(lambda batches: placed(batches, heads), f"key {kind}, text string, place int, follows boolean")
               .repartitionById(len(limits) + 1, "place").sortWithinPartitions("follows", "key"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [*([held] if held else []), *zip(*(batch.column(c).to_pylist() for c in ("key", "text", "follows")), strict=True)]
            if rows:
                held = rows[-1]
                done = [(k, t, after[1]) for (k, t, follows), after in zip(rows, rows[1:], strict=False) if not follows]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], batch.schema.field("key").type), *(pa.array([r[i] for r in done], pa.string()) for i in (1, 2))], names=[key, "text", "next_text"])

    return ordered.mapInArrow(pair, f"`{key}` {kind}, text string, next_text string")


def edited(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the other's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, and how much they and the next document's are alike.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    names = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (None, None)  # the next document is mostly the next row
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, following = text or "", following or ""
                own = known[1] if known[0] == text else signature(text)
                known = following, signature(following)
                new = edited(text, following)
                changed = signature(new)
                rows.append((doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(), likeness(own, changed), likeness(own, known[1])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(names.values())], names=[*names])

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(spark.read.parquet(f"{data_dir}/documents.parquet")).mapInArrow(run, schema)
