"""Approximate statistics: distinct counts with HyperLogLog++ and quantiles with Spark's
Greenwald-Khanna summaries. Both sketches merge map-side, so a busy index or day is folded
into a fixed-size summary before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.functions.text import distinct_tokens, token_count
from inkstone.operators import indexing, storage
from inkstone.operators.search import distinct_requests
from inkstone.operators.versions import published_versions, winners, with_validity
from inkstone.plans.common import load

# Relative standard deviation of the distinct-count sketch; the reported value stays within
# a few percent of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Share of documents that makes a term frequent.
FREQUENT_SHARE = 0.01


def _winners(spark: SparkSession, root: str):
    feed, commits, fields = load(spark, root, "doc_feed", "commit_log", "index_fields")
    return winners(with_validity(published_versions(feed, commits))), fields


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct terms per index over all indexed fields of its newest snapshot."""
    win, fields = _winners(spark, root)
    tok = indexing.tokenized_fields(win, fields)
    est = tok.select("index_id", F.explode_outer("tokens").alias("term")).groupBy("index_id").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("est_terms")
    )
    # Indexes with documents but no indexed field have an empty vocabulary.
    indexes = win.select("index_id").distinct()
    return indexes.join(est, "index_id", "left").select(
        "index_id", F.coalesce("est_terms", F.lit(0)).cast("long").alias("est_terms")
    )


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms held by at least 1% of all snapshot documents, with their document counts.

    Document counts come from one grouped count per term over distinct (document, term)
    pairs; partial aggregation folds each term map-side. The threshold needs the total
    document count, one scalar aggregate.
    """
    win, fields = _winners(spark, root)
    n_docs = win.agg(F.count(F.lit(1))).first()[0]
    pairs = indexing.document_terms(win, fields)
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("est_df"))
    return df.where(F.col("est_df") >= F.lit(FREQUENT_SHARE * n_docs)).select("term", "est_df")


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of body token counts per newest snapshot."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    # Body lengths are counted on the raw rows; only the counts are shuffled.
    counted = feed.select("index_id", "doc_id", "commit_id", token_count("body").alias("body_dl"))
    win = winners(with_validity(published_versions(counted, commits)))
    q = F.percentile_approx("body_dl", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return win.groupBy("index_id").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "index_id",
        "n_docs",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_daily_distinct_query_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct query words searched per day, and the exact request count."""
    reqs = distinct_requests(load(spark, root, "search_requests")).select(
        F.to_date("requested_at").alias("day"), "query_text"
    )
    n = reqs.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"))
    est = (
        reqs.select("day", F.explode(distinct_tokens("query_text")).alias("term"))
        .groupBy("day")
        .agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("est_terms"))
    )
    return n.join(est, "day", "left").select(
        "day", F.coalesce("est_terms", F.lit(0)).cast("long").alias("est_terms"), "n_requests"
    )


def approx_object_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 99th percentile of data file sizes per extension."""
    files = storage.index_files(load(spark, root, "object_listing"))
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return files.groupBy(storage.extension().alias("extension")).agg(
        F.count(F.lit(1)).alias("n_files"), q.alias("q")
    ).select(
        "extension",
        "n_files",
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )
