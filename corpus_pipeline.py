"""From raw documents to token ids for training, in five stages.

Low-quality texts go first, then near copies, passages that repeat across
documents, and documents that hold benchmark texts; what is left is tokenised.
Every stage reads what the one before wrote, so a lost run resumes from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import bpe, decontamination, jaccard_join, quality, substring_dedup
from shelfsight.llm.keys import free_name
from shelfsight.session import run_path


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and row, which holds all other columns, so that none of their names can clash with those that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model scores below 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out())
    scored = quality.score_quality(packed(docs), quality.train(docs, labels))
    return unpacked(scored.where(F.col("score") >= quality.GOOD), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % common 5-word shingles, keeps the one with the smallest id.

    Rows of equal id and text count as one document, of which one row stays. Documents
    without an id come last: one is kept if no other document of its group has an id.
    """
    named = packed(docs).withColumn("copy", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")))
    first = jaccard_join.similar_groups(named, key="copy").where("copy = component_id").select("copy")
    return unpacked(named.dropDuplicates(["copy"]).join(first, "copy", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 or more words that stand in several places; drops documents of which nothing is left."""
    kept = substring_dedup.remove_repeats(packed(docs)).where("n_removed = 0 or n_removed < n_words")
    return unpacked(kept.withColumn("text", F.col("kept_text")), docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with 5 % or more of their words in benchmark passages."""
    marked = decontamination.mark_contaminated(packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return unpacked(marked.where(~F.col("contaminated")), docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every text as ids, or ids_ if documents have a column ids of their own."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), out=free_name(docs, "ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = run_path(spark, f"corpus-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
