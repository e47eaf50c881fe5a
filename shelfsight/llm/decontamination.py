"""Finding benchmark passages in a corpus.

A document holds a benchmark window when the window's words all occur in it, in
order and side by side. Windows of each item are joined to the corpus on one
necessary word, the one that the corpus has least often; positions and lengths
then rule out most places, and the rest are compared word by word. A window with
a word that the corpus lacks is dropped at once.

The corpus is never shuffled: its words stream past a broadcast table of
windows. Benchmarks above ``BROADCAST`` bytes of text go through in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.keys import free_name, without
from shelfsight.session import cut_lineage

BROADCAST = 4_000_000  # bytes of benchmark text whose windows are held in memory at a time
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased; null for null.

    An empty string leads or ends the list where the text starts or ends with other characters.
    """
    return F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_count(text: Column) -> Column:
    """The size of ``word_list``, without building lower-case texts."""
    parts = F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.coalesce(F.size(parts) - F.when(parts[0] == "", 1).otherwise(0) - F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0), F.lit(0)).cast("long")


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, text: str = "text", item: str = "item_id", share: int = 20) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids and contaminated (columns of these names are replaced).

    Windows are ``width`` consecutive words of a benchmark text, or all of a
    shorter one. n_hit counts the document's words inside any window found in it,
    item_ids lists the items they come from, and contaminated holds when n_hit is
    at least one ``share``-th of the words. Null or wordless texts on either side
    match nothing; repeated items count once; an item without an id marks words only.
    """
    docs = without(docs, "n_words", "n_hit", "item_ids", "contaminated")
    key = free_name(docs, "text_key")
    items = benchmark.select(F.col(item).alias("item"), F.filter(word_list(F.col("text")), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BROADCAST) or 1
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    hits = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k)
        found = _places(texts, block, width)
        hits = found if hits is None else hits.unionByName(found)
    by_text = hits.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("done"), F.lit(0).alias("hit")),
        lambda s, x: F.struct(F.greatest(s.done, x.end).alias("done"), (s.hit + F.greatest(F.lit(0), x.end - F.greatest(s.done, x.start))).alias("hit")),
        lambda s: s.hit)
    by_text = by_text.select("text_key", covered.alias("n_hit"), "item_ids")
    counted = docs.withColumn("n_words", word_count(F.col(text))).withColumn(key, F.xxhash64(text))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast(f"array<{dict(benchmark.dtypes)[item]}>")
    return counted.join(by_text.withColumnRenamed("text_key", key), key, "left").select(
        *docs.columns, "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def _places(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(text_key, start, end, items) of every benchmark window in the texts; ``items`` fits a broadcast."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = (items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
               .groupBy("window").agg(F.collect_set("item").alias("items")))
    words = texts.select("text_key", word_list(F.col("text")).alias("words"))
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    # outer, as Spark otherwise splits every text twice: once to skip those without words
    counts = words.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    tokens = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    rarest = F.min(F.struct("count", "word", "offset"))
    anchored = (tokens.join(counts, "word", "left").groupBy("window").agg(F.first("items").alias("items"), rarest.alias("rarest"), F.count("count").alias("known"))
                .where(F.col("known") == F.size("window")).select("window", "items", "rarest.word", "rarest.offset"))
    anchored = F.broadcast(cut_lineage(anchored))
    start = F.col("at") - F.col("offset")
    end = start + F.size("window")
    same = F.slice("words", F.greatest(start + 1, F.lit(1)), F.size("window")) == F.col("window")
    return (words.select("text_key", "words", F.posexplode_outer("words").alias("at", "word")).join(anchored, "word")
            .where((start >= 0) & (end <= F.size("words")) & same).select("text_key", start.alias("start"), end.alias("end"), "items"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark texts, by windows of 13 words.

    Returns doc_id, n_words, n_hit, n_items, the SHA-256 of the items' ids (sorted
    as strings, joined by commas) and whether 5 % or more of the words are hit.
    """
    marked = mark_contaminated(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated")
