"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash. The directory starts with
one shard for all; only shards above the byte limit split on their next bit,
until every shard fits. A new document finds its shard without touching others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.keys import free_name, without
from shelfsight.operators.intervals import small_enough
from shelfsight.session import cut_lineage, run_path

BROADCAST = 500_000  # shards up to which every task gets the whole directory, of some 50 bytes each
STEP = 6  # bits by which sizes are counted at a time
HASH_BITS = 60


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shard, a string of bits, and shard_bytes (columns of these names are replaced).

    No shard holds more than ``limit`` bytes of text unless it is a single
    document. Rows are dealt by a hash of key and text, null included. Where equal
    rows alone exceed the limit, all bits of the hash are used up: these rows are written to
    the shared folder with random bits, which then split them further.
    """
    docs = without(docs, "shard", "shard_bytes")
    bits = free_name(docs, "bits")
    dealt, crowded = _deal(docs.withColumn(bits, _bits(F.xxhash64(key, text))), bits, 0, limit, text)
    if crowded.isEmpty():
        return dealt.drop(bits)
    alike = F.broadcast(crowded) if small_enough(crowded, BROADCAST) else crowded
    path = run_path(docs.sparkSession, "equal-rows")
    more = F.concat(F.col("shard"), _bits(F.xxhash64(F.rand())))
    dealt.join(alike, "shard", "left_semi").withColumn(bits, more).drop("shard", "shard_bytes").write.parquet(path)
    again, _ = _deal(docs.sparkSession.read.parquet(path), bits, HASH_BITS, limit, text)
    return dealt.join(alike, "shard", "left_anti").select(again.columns).unionByName(again).drop(bits)


def _bits(hashed: Column) -> Column:
    return F.substring(F.lpad(F.bin(hashed), 64, "0"), 1, HASH_BITS)


def _deal(docs: DataFrame, bits: str, used: int, limit: int, text: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their shard and its size, and the shards that need more bits than there are."""
    directory = cut_lineage(_directory(docs.select(F.col(bits).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")), used, limit))
    crowded = directory.where("crowded").select("shard")
    depths = {row[0]: row[1] for row in directory.groupBy(F.length("shard")).count().collect()}
    if not depths:
        return docs.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("long")}), crowded
    directory = directory.drop("crowded")
    if sum(depths.values()) <= BROADCAST:
        directory = F.broadcast(directory)
    prefixes = F.explode(F.array(*[F.substring(bits, 1, n) for n in sorted(depths)]))  # exactly one of them is a shard
    return docs.withColumn("shard", prefixes).join(directory, "shard").select(*docs.columns, "shard", "shard_bytes"), crowded


def _directory(sizes: DataFrame, depth: int, limit: int) -> DataFrame:
    """(shard, shard_bytes, crowded) for HASH_BITS bits from ``depth`` on; a crowded shard needs more.

    Each round counts only rows of shards that are still too large, STEP bits deeper.
    """
    last, done, open_shards = depth + HASH_BITS, None, sizes
    while True:
        depth += STEP
        cells = cut_lineage(open_shards.groupBy(F.substring("bits", 1, depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("bytes").alias("rows")))
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(depth - STEP), F.lit(depth))).alias("n"))
        held = levels.groupBy(F.expr("substring(cell, 1, n)").alias("shard")).agg(F.sum("bytes").alias("shard_bytes"))
        # a shard is the first prefix that fits: its parent, one bit shorter, does not
        parent = held.select(F.col("shard").alias("parent"), F.col("shard_bytes").alias("parent_bytes"))
        first = F.length("shard") == depth - STEP
        fits = held.join(parent, F.expr("substring(shard, 1, length(shard) - 1)") == F.col("parent"), "left").where((F.col("shard_bytes") <= limit) & ((F.col("parent_bytes") > limit) | first))
        fits = fits.select("shard", "shard_bytes")
        large = cells.where((F.col("bytes") > limit) & (F.col("rows") > 1))
        single = cells.where((F.col("bytes") > limit) & (F.col("rows") == 1)).select(F.col("cell").alias("shard"), F.col("bytes").alias("shard_bytes"))
        found = fits.unionByName(single)
        found = found.withColumn("crowded", F.lit(False))
        done = found if done is None else done.unionByName(found)
        if depth == last:
            return done.unionByName(large.select(F.col("cell").alias("shard"), F.col("bytes").alias("shard_bytes"), F.lit(True).alias("crowded")))
        if large.isEmpty():
            return done
        open_shards = sizes.join(large.select("cell"), F.substring("bits", 1, depth) == F.col("cell"), "left_semi")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard, each by a single task as its size is bounded."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


SHARD_BYTES = 4_000_000


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its size, for shards of at most 4 MB of text: doc_id, shard, shard_bytes."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), SHARD_BYTES).select("doc_id", "shard", "shard_bytes")
