"""Quality classification by perplexity under models of trusted text.

Documents fall into two halves by a hash of their id. Each half has a Kneser-Ney model of its
documents labelled as good, and every document is read by the model of the other half, so that no
model judges text it has learned. A second model of each half learns the documents labelled as
toxic as well. The bits it saves on a text are the text's likeness to toxic documents: near zero for
ordinary prose, high where a few insults stand in it.

Both figures are compared with what good documents of the same language have. A document above
their highest quarter percent in either is rejected. A short text says little, so every text counts
as followed by ``PRIOR_BYTES`` bytes of average text of its language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.ngram_model import good_ids, losses
from inkstone.llm.tables import documents, drop_rows, saved
from inkstone.sources.tables import table_path

PRIOR_BYTES = 1000
GOOD_SHARE = 0.9975


def judge_quality(docs: DataFrame, labels: DataFrame, good_share: float = GOOD_SHARE) -> DataFrame:
    """Perplexity per byte of each document, and whether it is good enough for its language.

    Models and thresholds come from all labelled documents. Returns one row per document row:
    ``doc_id``, ``text_hash``, ``lang``, ``n_bytes``, ``perplexity`` and its ``threshold``, ``likeness``
    to toxic documents (bits per byte) and its ``likeness_threshold``, ``kept``. Null and empty texts have the average perplexity and are kept. A
    null language is a language of its own. A language without labelled documents takes the thresholds
    of all; without any labels all documents are kept.
    """
    good, toxic = F.expr("quality = 1 and coalesce(toxic, 0) = 0"), F.col("toxic") == 1
    teachers = labels.where(F.col("doc_id").isNotNull() & (good | toxic)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    lessons = teachers.agg(F.bool_and(F.coalesce(good, F.lit(False))).alias("bits"), F.lit(True).alias("both_bits"))
    bits = losses(docs, lessons)
    scores = saved(bits.withColumn("saved_bits", F.col("bits") - F.col("both_bits")), "quality-bits")

    good = scores.join(good_ids(labels), F.col("doc_id") == F.col("trusted_id"), "left_semi")
    usual = good.where("n_bytes > 0").select("lang", (F.col("bits") / F.col("n_bytes")).alias("rate"))
    anywhere = usual.agg(F.percentile_approx("rate", 0.5)).first()[0] or 8.0
    usual = usual.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("rate", 0.5).alias("usual"))

    def rated(rows: DataFrame) -> DataFrame:
        prior, length = F.coalesce("usual", F.lit(anywhere)), F.col("n_bytes") + PRIOR_BYTES
        rows = rows.join(usual, rows["lang"].eqNullSafe(usual["of"]), "left").drop("of")
        perplexity = F.pow(F.lit(2.0), (F.col("bits") + PRIOR_BYTES * prior) / length)
        return rows.select(
            "doc_id", "text_hash", "lang", "n_bytes", perplexity.alias("perplexity"), (F.col("saved_bits") / length).alias("likeness")
        )

    limits = [
        F.percentile_approx(c, good_share, 100_000).alias(name)
        for c, name in (("perplexity", "threshold"), ("likeness", "likeness_threshold"))
    ]

    by_language = saved(rated(good).groupBy(F.col("lang").alias("of")).agg(*limits), "quality-limits")
    found = rated(scores)
    found = found.join(by_language, found["lang"].eqNullSafe(by_language["of"]), "left")
    overall = rated(good).agg(*limits).first().asDict()
    found = found.withColumns({c: F.coalesce(c, F.lit(value).cast("double")) for c, value in overall.items()})
    usual_text = (F.col("perplexity") <= F.col("threshold")) & (F.col("likeness") <= F.col("likeness_threshold"))
    return found.select(
        "doc_id", "text_hash", "lang", "n_bytes", "perplexity", "threshold", "likeness", "likeness_threshold",
        (F.coalesce(usual_text, F.lit(True)) | (F.col("n_bytes") == 0)).alias("kept"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without rejected documents."""
    return drop_rows(docs, saved(judge_quality(docs, labels).where("not kept").select("doc_id", "text_hash"), "quality-rejected"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judge_quality(documents(spark, tables_dir), labels).drop("text_hash")
