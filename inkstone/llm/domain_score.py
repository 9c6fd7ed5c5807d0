"""Domain scores by cross-entropy difference.

Two n-gram models of the same order are counted in one pass: a target model of trusted documents,
and a background model of the whole corpus. They share one vocabulary, all n-grams of the corpus. A
document's score is how many bits per byte the target model needs more than the background model.
Low scores are text that is typical of the target. The target model judges each document by the
trusted ones in the other half of the corpus, so being labelled as good does not lower a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.ngram_model import good_ids, losses
from inkstone.llm.tables import documents
from inkstone.sources.tables import table_path


def score_domain(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document against trusted ones and the whole corpus.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``lang``, ``n_bytes``,
    ``target_bits`` and ``background_bits`` per byte, ``score``. Null and empty texts have scores of
    0. Without labels, the target model knows nothing and all scores are high.
    """
    trusted = good_ids(labels).select(F.col("trusted_id").alias("doc_id"), F.lit(True).alias("target"))
    bits = losses(docs, trusted, whole=("background",))
    length = F.greatest("n_bytes", F.lit(1))
    return bits.select(
        "doc_id", "text_hash", "lang", "n_bytes", (F.col("target") / length).alias("target_bits"),
        (F.col("background") / length).alias("background_bits"), ((F.col("target") - F.col("background")) / length).alias("score"),
    )


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How typical each document is of trusted text, compared with the whole corpus."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score_domain(documents(spark, tables_dir), labels).drop("text_hash")
