"""A text classifier: learns from labelled documents and scores all of them."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.intervals import small_enough
from shelfsight.plans.common import Tables
from shelfsight.session import cut_lineage, table_path

log = logging.getLogger(__name__)
FEATURES = 1 << 16
BROADCAST = 3_000_000  # training labels up to which every task gets all of them, some 50 MB


def with_part(labels: DataFrame) -> DataFrame:
    """(doc_id, label, part): a fifth of the labelled documents, the same in every run, is for testing."""
    part = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, "test").otherwise("train")
    return labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"), part.alias("part"))


def classify(docs: DataFrame, parted: DataFrame) -> DataFrame:
    """(doc_id, prob_good, label, part) of all documents that have a text, by a model of the training part.

    Words are hashed into a vector of fixed width, so no vocabulary is gathered. Texts are scored where they are read; labels
    join the scores, not the texts. Without training texts all documents score 0.5.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    known = parted.where("part = 'train'").select("doc_id", "label")
    train = texts.join(F.broadcast(known) if small_enough(known, BROADCAST) else known, "doc_id")
    if train.isEmpty():
        scored = texts.select("doc_id", F.lit(0.5).alias("prob_good"))
    else:
        words = SQLTransformer(statement=r"SELECT *, split(lower(text), '[^\\p{L}\\p{N}]+') AS words FROM __THIS__")
        model = Pipeline(stages=[words, HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES), Normalizer(inputCol="counts", outputCol="features"),
                                 LogisticRegression(maxIter=30, regParam=0.001)]).fit(train)
        scored = cut_lineage(model.transform(texts).select("doc_id", vector_to_array("probability")[1].alias("prob_good")))
    return scored.join(parted, "doc_id", "left").fillna("unlabelled", ["part"])


def area_under_curve(scored: DataFrame) -> float:
    """Area under the ROC curve of prob_good on the test part."""
    return BinaryClassificationEvaluator(rawPredictionCol="prob_good").evaluate(scored.where("part = 'test'"))


def text_label_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every document; the quality of the model on its test part is logged and appended to a report table."""
    t = Tables(spark, data_dir)
    scored = classify(t.documents, with_part(t.labels))
    auc = area_under_curve(scored)
    log.info("area under the ROC curve on the test part: %.3f", auc)
    report = spark.createDataFrame([(auc,)], "test_auc double").withColumn("trained_at", F.current_timestamp())
    report.coalesce(1).write.mode("append").parquet(table_path(spark, "text_label_report", out_dir, data_dir))
    return scored.select("doc_id", "part", "prob_good", (F.col("prob_good") > 0.5).cast("int").alias("predicted"))
