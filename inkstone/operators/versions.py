"""Document versions and the snapshots that make them visible.

A *version* is one distinct document-feed row whose commit has been published (has a
commit-log row for the same index). A *snapshot* of an index at time T holds the versions of
commits published at or before T; per document the version of the latest commit, ordered by
(committed_at, commit_id), wins.

Rather than materialising every snapshot, each version gets a validity interval
``[valid_from, valid_to)`` in commit time: it becomes the winner when its commit is published
and stops being one when a later version of the same document is. A version is visible at
``as_of`` when ``valid_from <= as_of < valid_to``; ``as_of`` null means the newest state.
The interval needs only a window over the versions of one document, a tiny group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_KEY = ["index_id", "commit_id", "doc_id"]
INDEX_PARTS = 64


def end_of_time() -> Column:
    """Stand-in for "no upper bound" when comparing commit times."""
    return F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")


def join_on_index(
    rows: DataFrame, table: DataFrame, how: str = "inner", spread: tuple[str, ...] = ("commit_id", "doc_id")
) -> DataFrame:
    """Join ``rows`` to a table with few rows per index. Each of these rows is copied
    ``INDEX_PARTS`` times, so that the rows of a busy index are dealt over as many tasks."""
    parts = F.sequence(F.lit(0).cast("long"), F.lit(INDEX_PARTS - 1).cast("long"))
    copies = table.withColumn("_part", F.explode(parts))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(INDEX_PARTS).cast("long")))
    return dealt.join(copies, ["index_id", "_part"], how).drop("_part")


def distinct_commits(commit_log: DataFrame) -> DataFrame:
    """One row per published (index_id, commit_id) with its earliest committed_at."""
    return commit_log.groupBy("index_id", "commit_id").agg(
        F.min("committed_at").alias("committed_at")
    )


def distinct_feed(doc_feed: DataFrame) -> DataFrame:
    """Document feed without exact repeats. Rows equal on the version key are copies."""
    return doc_feed.dropDuplicates(VERSION_KEY)


def published_versions(doc_feed: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Distinct feed rows of published commits, with the commit's ``committed_at``."""
    return distinct_feed(doc_feed).join(distinct_commits(commit_log), ["index_id", "commit_id"])


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_from`` (its commit time) and ``valid_to`` (the next version's commit time,
    null when none) to published versions."""
    nxt = Window.partitionBy("index_id", "doc_id").orderBy("committed_at", "commit_id")
    return versions.withColumn("valid_from", F.col("committed_at")).withColumn(
        "valid_to", F.lead("committed_at").over(nxt)
    )


def visible(as_of: Column | str | None = None) -> Column:
    """Condition on ``valid_from``/``valid_to`` for a version visible at ``as_of``.

    ``as_of`` may be a column (null meaning the newest state) or None for the newest state.
    """
    if as_of is None:
        return F.col("valid_to").isNull()
    t = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.when(t.isNull(), F.col("valid_to").isNull()).otherwise(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    )


def winners(versions_valid: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The winning version per document of each index at ``as_of`` (newest when None)."""
    return versions_valid.where(visible(as_of))


def distinct_fields(index_fields: DataFrame) -> DataFrame:
    """Declared fields, one row per (index_id, field_name)."""
    return index_fields.dropDuplicates(["index_id", "field_name"])


def field_flags(index_fields: DataFrame) -> DataFrame:
    """Per index: whether title/body are indexed and stored. One row per declaring index."""
    f = distinct_fields(index_fields)
    return f.groupBy("index_id").agg(
        F.max(F.when(F.col("field_name") == "title", F.col("indexed"))).alias("title_indexed"),
        F.max(F.when(F.col("field_name") == "body", F.col("indexed"))).alias("body_indexed"),
        F.max(F.when(F.col("field_name") == "title", F.col("stored"))).alias("title_stored"),
        F.max(F.when(F.col("field_name") == "body", F.col("stored"))).alias("body_stored"),
    )
