"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp key. The keys are
counted in Spark; windows seen twice or more, in one text or in several, merge
into maximal intervals of words, which are cut out of every text.

Volume: about nine bytes per word are shuffled once for the counting. A block
of texts looks at each distinct text once, settles windows that repeat inside it before the
shuffle and passes on one of each, so that a passage or text shared by a third of
the corpus adds one entry per block, not one per copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.llm.keys import bucket_count, extended, free_name, pack, unpack, window_keys, without, word_keys, words

BLOCK = 1_500_000  # windows that a task handles at a time
PLACES = {"bucket": pa.int32(), "keys": pa.binary(), "texts": pa.binary(), "sizes": pa.binary(), "starts": pa.binary(), "ends": pa.binary()}
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def remove_repeats(docs: DataFrame, width: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text (columns of these names are replaced).

    A word goes if any window of ``width`` words around it also starts at any
    other place of the corpus; windows are judged on the input. White space of
    the kept parts stays as it was, so a text without repeats is unchanged.
    Null texts stay null with 0 words; texts shorter than a window are kept;
    equal texts lose all words if they hold a window.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    key, begins, ends = (free_name(docs, c) for c in ("text_key", "begins", "ends"))
    keyed = docs.withColumn(key, F.when(F.col(text).isNotNull(), F.xxhash64(text)))
    spans = repeated_spans(keyed.select(F.col(key).alias("text_key"), F.col(text).alias("text")), width).toDF(key, begins, ends)
    joined = keyed.join(spans, key, "left").drop(key)
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string("n_words long, n_removed long, kept_text string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(*row) for row in zip(*(batch.column(c).to_pylist() for c in (text, begins, ends)), strict=True)]
            counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield extended(batch, (begins, ends), n_words=pa.array(counts, pa.int64()), n_removed=pa.array(removed, pa.int64()), kept_text=pa.array(kept, pa.string()))

    return joined.mapInArrow(cut, schema)


def repeated_spans(keyed: DataFrame, width: int) -> DataFrame:
    """(text_key, begins, ends): the intervals of words, counted from 0, that repeated windows cover; ``keyed`` has text_key and text."""
    buckets = bucket_count(keyed.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, total = [], {}, 0  # for each text, whether the block holds it again
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key in texts:
                    texts[key] = True
                    continue
                found = window_keys(word_keys(words(value.as_py())), width)
                if len(found):
                    keys.append(found)
                    texts[key] = False
                    total += len(found)
                if total >= BLOCK:
                    yield _block(keys, texts, buckets)
                    keys, texts, total = [], {}, 0
        if total:
            yield _block(keys, texts, buckets)

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shipped = [r for r in rows if r["keys"] is not None]
        out = [r for r in rows if r["keys"] is None]
        if shipped:
            keys = np.concatenate([np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in shipped])
            texts, starts = (np.concatenate(x) for x in zip(*((_owners(r), unpack(r["starts"], 4)) for r in shipped), strict=True))
            again = _repeated(keys)
            out += _by_text(texts[again], starts[again], starts[again] + np.uint64(1), buckets)
        return pa.Table.from_pylist(out, schema=table.schema)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts, starts, ends = (np.concatenate(x) for x in zip(*((_owners(r), unpack(r["starts"], 4), unpack(r["ends"], 4)) for r in rows), strict=True))
        texts, begins, ends = _merged(texts, starts, ends + np.uint64(width - 1))
        first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
        lists = (pa.ListArray.from_arrays(pa.array(np.append(first, len(texts)), pa.int32()), pa.array(x, pa.int32())) for x in (begins, ends))
        return pa.table([pa.array(texts[first].view(np.int64)), *lists], names=["text_key", "begins", "ends"])

    schema = ", ".join(f"{c} {'int' if c == 'bucket' else 'binary'}" for c in PLACES)
    places = keyed.mapInArrow(spread, schema).groupBy("bucket").applyInArrow(count, schema)
    return places.groupBy("bucket").applyInArrow(merge, "text_key long, begins array<int>, ends array<int>")


def _block(keys: list[np.ndarray], texts: dict[int, bool], buckets: int) -> pa.RecordBatch:
    """One row per bucket of keys, each key once, and rows without keys for the places already known to repeat."""
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    names, copied = np.fromiter(texts, np.int64, len(texts)).view(np.uint64), np.fromiter(texts.values(), bool, len(texts))
    owner = np.repeat(names, sizes)
    start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat = np.concatenate(keys)
    order = np.argsort(flat)
    again = order[_repeated(flat[order], in_order=True)]
    rows = _by_text(np.append(owner[again], names[copied]), np.append(start[again], np.zeros(copied.sum(), np.int64)), np.append(start[again] + 1, sizes[copied]), buckets)
    flat = flat[order]
    first = np.append(True, flat[1:] != flat[:-1])
    flat, order = flat[first], order[first]
    bucket = ((flat >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[b], cuts[b + 1])
        own, begins = owner[order[part]], start[order[part]]
        table, index = np.unique(own, return_inverse=True)
        rows.append({"bucket": int(b), "keys": pack(np.diff(flat[part], prepend=np.uint64(0))), "texts": pack(table), "sizes": pack(index, 4), "starts": pack(begins, 4)})
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(PLACES))


def _repeated(keys: np.ndarray, in_order: bool = False) -> np.ndarray:
    """Positions of keys that occur more than once."""
    order = np.arange(len(keys)) if in_order else np.argsort(keys)
    keys = keys if in_order else keys[order]
    same = keys[1:] == keys[:-1]
    return order[np.append(same, False) | np.append(False, same)]


def _merged(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals in order, those of a text that overlap or touch made one."""
    order = np.lexsort((starts, texts))
    texts, starts, ends = texts[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    new = np.append(True, texts[1:] != texts[:-1])[: len(texts)]
    level = np.cumsum(new) << 32  # lifts each text's ends above those of the texts before
    reach = np.maximum.accumulate(ends + level) - level
    first = np.flatnonzero(new | np.append(True, starts[1:] > reach[:-1])[: len(texts)])
    return texts[first], starts[first], reach[np.append(first[1:], len(texts)) - 1] if len(texts) else reach


def _by_text(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> list[dict]:
    """Runs of windows that repeat, dealt out by text."""
    texts, starts, ends = _merged(texts, starts, ends)
    order = np.argsort(texts % np.uint64(buckets), kind="stable")
    texts, starts, ends = texts[order], starts[order], ends[order]
    cuts = np.searchsorted(texts % np.uint64(buckets), np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[b], cuts[b + 1])
        table, index = np.unique(texts[part], return_inverse=True)
        rows.append({"bucket": int(b), "keys": None, "texts": pack(table), "sizes": pack(index, 4), "starts": pack(starts[part], 4), "ends": pack(ends[part], 4)})
    return rows


def _owners(row: dict) -> np.ndarray:
    return unpack(row["texts"])[unpack(row["sizes"], 4)]


def _cut(text: str | None, begins: list[int] | None, ends: list[int] | None) -> tuple[int, int, str | None]:
    if not begins:
        return len(words(text)), 0, text
    data = text.encode()
    at = [m.start() for m in WORD.finditer(data)]
    n = len(at)
    at.append(len(data))
    kept = b"".join(data[a:b] for a, b in zip([0, *(at[e] for e in ends)], [*(at[b] for b in begins), len(data)], strict=True))
    return n, sum(ends) - sum(begins), kept.decode()


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 or more words that repeat anywhere are cut.

    Returns doc_id, n_words, n_removed and the SHA-256 of the kept words joined by one space.
    """
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    line = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(line, 256).alias("kept_sha256"))
