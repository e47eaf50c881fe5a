"""64-bit keys of words and of word windows, and compact columns to ship them in.

Words are runs of anything but ASCII white space. A window's key is its
Rabin-Karp polynomial over the word keys modulo 2**64, scrambled so that any
of its bits may choose a bucket. Two different windows get the same key with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64


def words(text: str | None, fold: bool = False) -> list[bytes]:
    """The text's words as UTF-8; ``fold`` lower-cases A-Z. Null and empty texts have none."""
    data = (text or "").encode()
    return (data.lower() if fold else data).split()


def word_keys(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return up, down


def window_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """The key of every window of ``width`` consecutive words, in order."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(12, len(keys).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys * up[: len(keys)])])
    return scramble((sums[width:] - sums[:-width]) * down[:n])


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """Whole numbers below 256**width, first all low bytes, then all next ones: small or alike numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpack(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session shuffles into, so that a bucket fits a task wherever a shuffle partition does."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add."""
    return df.drop(*[c for c in df.columns if c.lower() in names])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def extended(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns) -> pa.RecordBatch:
    """The batch less ``drop``, followed by new columns."""
    kept = [c for c in batch.schema.names if c not in drop]
    return pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns.values()], names=[*kept, *columns])
