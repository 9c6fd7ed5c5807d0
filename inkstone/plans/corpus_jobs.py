"""Jobs over the document feed and the newest snapshot of every index.

The newest snapshot of an index holds, per document, the published version of its latest
commit (committed_at, then commit_id). All jobs here are grouped aggregations keyed by index,
commit, document or term; partial aggregation keeps a busy index from concentrating rows, and
the few ordered computations use bounded groups (the versions of one document) or the
blocked running aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.functions.scan import running_aggregate
from inkstone.functions.text import has_word, token_count
from inkstone.operators import indexing
from inkstone.operators.intervals import overlap_counts
from inkstone.operators.versions import (
    VERSION_KEY,
    distinct_commits,
    distinct_feed,
    distinct_fields,
    published_versions,
    winners,
    with_validity,
)
from inkstone.plans.common import load
from inkstone.session import new_run_folder, written
from inkstone.sources.tables import check_schema
from inkstone.plans.duck import VERSIONS_CTE, tok
from inkstone.plans.duck import has_word as duck_has_word

TOP_TERMS = 20


def _feed(spark: SparkSession, root: str):
    return load(spark, root, "doc_feed", "commit_log", "index_fields")


def _newest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(winners of the newest snapshot, all published versions, index_fields)."""
    feed, commits, fields = _feed(spark, root)
    versions = published_versions(feed, commits)
    return winners(with_validity(versions)), versions, fields


def ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each version split into one row per declared field, with raw text and flags."""
    feed, commits, fields = _feed(spark, root)
    return indexing.field_rows(published_versions(feed, commits), fields)


def tokenize_fields(spark: SparkSession, root: str) -> DataFrame:
    """Token list and token count of every indexed field of every version."""
    feed, commits, fields = _feed(spark, root)
    return indexing.tokenized_fields(published_versions(feed, commits), fields)


def field_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per index, commit and indexed field."""
    feed, commits, fields = _feed(spark, root)
    return indexing.field_totals(published_versions(feed, commits), fields)


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per index, field and term of the newest snapshot: documents holding it and occurrences."""
    win, _, fields = _newest(spark, root)
    post = indexing.postings(win, fields)
    return post.groupBy("index_id", "field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )


def top_terms_per_index(spark: SparkSession, root: str) -> DataFrame:
    """The 20 terms held by most documents of each index's newest snapshot."""
    win, _, fields = _newest(spark, root)
    df = indexing.document_terms(win, fields).groupBy("index_id", "term").agg(F.count(F.lit(1)).alias("df"))
    w = Window.partitionBy("index_id").orderBy(F.desc("df"), F.asc("term"))
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_TERMS)
        .select("index_id", F.col("rank").cast("int").alias("rank"), "term", "df")
    )


def vocabulary_size_per_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms per index and indexed field of the newest snapshot (0 when empty)."""
    win, _, fields = _newest(spark, root)
    tok = indexing.tokenized_fields(win, fields)
    return (
        tok.select("index_id", "field", F.explode_outer("tokens").alias("term"))
        .groupBy("index_id", "field")
        .agg(F.count_distinct("term").alias("n_terms"))
    )


def index_corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Documents, commits, token totals and average body length of each newest snapshot."""
    feed, commits, _ = _feed(spark, root)
    # Token counts are taken on the raw rows, so no text crosses the shuffles below.
    counted = feed.select(
        "index_id", "doc_id", "commit_id",
        token_count("title").cast("long").alias("title_dl"),
        token_count("body").cast("long").alias("body_dl"),
    )
    vv = with_validity(published_versions(counted, commits))
    is_win = F.col("valid_to").isNull()
    title_dl = F.col("title_dl")
    body_dl = F.col("body_dl")
    agg = vv.groupBy("index_id").agg(
        F.sum(F.when(is_win, 1).otherwise(0)).cast("long").alias("n_docs"),
        F.count_distinct("commit_id").alias("n_commits"),
        F.sum(F.when(is_win, title_dl).otherwise(0)).cast("long").alias("title_tokens"),
        F.sum(F.when(is_win, body_dl).otherwise(0)).cast("long").alias("body_tokens"),
        F.sum(F.when(is_win & (body_dl == 0), 1).otherwise(0)).cast("long").alias("n_empty_body"),
    )
    return agg.select(
        "index_id",
        "n_docs",
        "n_commits",
        "title_tokens",
        "body_tokens",
        (F.col("body_tokens") / F.col("n_docs")).alias("avg_body_tokens"),
        "n_empty_body",
    )


def schema_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of newest-snapshot documents in which each declared field has a token."""
    feed, commits, fields = _feed(spark, root)
    # Whether a field has a word is decided on the raw rows; only two flags are shuffled.
    flagged = feed.select(
        "index_id", "doc_id", "commit_id",
        has_word("title").alias("title_has"), has_word("body").alias("body_has"),
    )
    win = winners(with_validity(published_versions(flagged, commits)))
    per_index = win.groupBy("index_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.when(F.col("title_has"), 1).otherwise(0)).cast("long").alias("title_filled"),
        F.sum(F.when(F.col("body_has"), 1).otherwise(0)).cast("long").alias("body_filled"),
    )
    n_filled = (
        F.when(F.col("field_name") == "title", F.col("title_filled"))
        .when(F.col("field_name") == "body", F.col("body_filled"))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return (
        distinct_fields(fields)
        .join(per_index, "index_id")
        .select(
            "index_id",
            "field_name",
            "indexed",
            "stored",
            "n_docs",
            n_filled.alias("n_filled"),
        )
        .withColumn("coverage", F.col("n_filled") / F.col("n_docs"))
    )


DEFAULT_DIFF_FROM = "2026-04-01 00:00:00"
DEFAULT_DIFF_TO = "2026-04-15 00:00:00"


def snapshot_diff(
    spark: SparkSession, root: str, t1: str = DEFAULT_DIFF_FROM, t2: str = DEFAULT_DIFF_TO
) -> DataFrame:
    """Documents added or replaced between the snapshots at ``t1`` and ``t2``."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    vv = with_validity(published_versions(feed, commits)).select(
        "index_id", "doc_id", "commit_id", "valid_from", "valid_to"
    )
    at1 = winners(vv, F.lit(t1).cast("timestamp_ntz")).select(
        "index_id", "doc_id", F.col("commit_id").alias("old_commit_id")
    )
    at2 = winners(vv, F.lit(t2).cast("timestamp_ntz")).select(
        "index_id", "doc_id", F.col("commit_id").alias("new_commit_id")
    )
    d = at2.join(at1, ["index_id", "doc_id"], "left")
    return d.where(
        F.col("old_commit_id").isNull() | (F.col("old_commit_id") != F.col("new_commit_id"))
    ).select(
        "index_id",
        "doc_id",
        F.when(F.col("old_commit_id").isNull(), "added").otherwise("replaced").alias("change"),
        "old_commit_id",
        "new_commit_id",
    )


def compact_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings of the newest snapshot's winners only: one merged generation."""
    win, _, fields = _newest(spark, root)
    # Words are counted once, as the postings are read several times to sort them.
    counted = written(indexing.counted_fields(win, fields), new_run_folder(spark, "compacted-words"))
    return counted.select(*VERSION_KEY, "field", "dl", F.inline("words")).select(
        "index_id", "doc_id", "field", "term", "commit_id", "tf", "dl"
    )


def resent_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Document ids published in several commits of one index, and the winning commit."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    v = published_versions(feed, commits)
    g = v.groupBy("index_id", "doc_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct("committed_at", "commit_id")).alias("win"),
        F.count("body").alias("n_body"),
        F.max("body").alias("max_body"),
        F.min("body").alias("min_body"),
    )
    changed = (F.col("max_body") != F.col("min_body")) | (
        (F.col("n_body") > 0) & (F.col("n_body") < F.col("n_versions"))
    )
    return g.where(F.col("n_versions") > 1).select(
        "index_id",
        "doc_id",
        "n_versions",
        F.col("win.commit_id").alias("winning_commit_id"),
        F.coalesce(changed, F.lit(False)).alias("body_changed"),
    )


def unpublished_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits with documents in the feed but no commit-log row."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    pending = feed.join(distinct_commits(commits), ["index_id", "commit_id"], "left_anti")
    return pending.groupBy("index_id", "commit_id").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )


def _docs_per_commit(feed: DataFrame) -> DataFrame:
    return distinct_feed(feed).groupBy("index_id", "commit_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min("added_at").alias("first_added")
    )


def commit_publish_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per published commit: documents and seconds from its first document to publication."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    c = distinct_commits(commits).join(_docs_per_commit(feed), ["index_id", "commit_id"], "left")
    latency = F.expr("timestampdiff(MICROSECOND, first_added, committed_at)").cast("double") / F.lit(1e6)
    return c.select(
        "index_id",
        "commit_id",
        "committed_at",
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        latency.alias("latency_s"),
    )


def commit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per index and day: commits published and the documents they added."""
    feed, commits = load(spark, root, "doc_feed", "commit_log")
    c = distinct_commits(commits).join(_docs_per_commit(feed), ["index_id", "commit_id"], "left")
    return c.groupBy("index_id", F.to_date("committed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("n_docs"),
    )


def find_overlapping_writers(spark: SparkSession, root: str) -> DataFrame:
    """Commits that were open while another writer had a commit open on the same index.

    A commit is open from its first added document until it is published. An unknown writer counts
    as different from every other. Overlaps are counted for all commits of an index and for those of
    the same writer; the difference are the clashes.
    """
    feed, log = load(spark, root, "doc_feed", "commit_log")
    key = ["index_id", "commit_id"]
    started = feed.groupBy(*key).agg(F.min("added_at").alias("started_at"))
    log = log.groupBy(*key).agg(F.min("committed_at").alias("committed_at"), F.max("writer_id").alias("writer_id"))
    # Written once, as it is read for both counts and for the result.
    commits = written(
        log.join(started, key).where("started_at < committed_at"), new_run_folder(spark, "open_commits")
    )
    span = ("started_at", "committed_at")
    total = overlap_counts(commits, ["index_id"], key, *span)
    known = commits.where(F.col("writer_id").isNotNull())
    own = overlap_counts(known, ["index_id", "writer_id"], key, *span).withColumnRenamed("n_overlaps", "n_own")
    clashes = F.col("n_overlaps") - F.coalesce("n_own", F.lit(0))
    rows = commits.join(total, key).join(own, key, "left").withColumn("n_clashes", clashes)
    return rows.where("n_clashes > 0").select(*key, "writer_id", *span, "n_clashes")



def late_document_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late feed rows arrive against the newest event time seen before them."""
    feed = load(spark, root, "doc_feed", with_order=True)
    scanned = running_aggregate(
        feed.select("index_id", "added_at", "_file", "_row"),
        [],
        ["_file", "_row"],
        {"seen": ("max", F.col("added_at"))},
        include_current=False,
    )
    late_us = F.greatest(
        F.coalesce(F.expr("timestampdiff(MICROSECOND, added_at, seen)"), F.lit(0)), F.lit(0)
    )
    return (
        scanned.select("index_id", late_us.alias("late_us"))
        .groupBy("index_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(F.col("late_us") > 3_600_000_000, 1).otherwise(0)).cast("long").alias("n_late_1h"),
            F.floor(F.max("late_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_s"),
        )
    )


def dedupe_document_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct feed row with the number of copies."""
    feed = load(spark, root, "doc_feed")
    cols = ["index_id", "doc_id", "commit_id", "title", "body", "added_at"]
    return feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


FEED_REASONS = ("no_schema", "unpublished", "commit_index_mismatch", "duplicate", "empty")


def validated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with all its columns and the first reason it cannot be indexed (null
    when valid). Fails when a table's stored schema differs from its declaration."""
    for name in ("doc_feed", "commit_log", "index_fields"):
        check_schema(spark, root, name)
    commits, fields = load(spark, root, "commit_log", "index_fields")
    feed = load(spark, root, "doc_feed", with_order=True)
    declared = distinct_fields(fields).select("index_id").distinct().withColumn("has_schema", F.lit(True))
    published = distinct_commits(commits).select("index_id", "commit_id").withColumn("pub", F.lit(True))
    commit_ids = commits.select("commit_id").distinct().withColumn("anywhere", F.lit(True))
    copy = Window.partitionBy(
        "index_id", "doc_id", "commit_id", "title", "body", "added_at"
    ).orderBy("_file", "_row")
    rows = (
        feed.withColumn("copy_no", F.row_number().over(copy))
        .join(declared, "index_id", "left")
        .join(published, ["index_id", "commit_id"], "left")
        .join(commit_ids, "commit_id", "left")
    )
    reason = (
        F.when(F.col("has_schema").isNull(), "no_schema")
        .when(F.col("anywhere").isNull(), "unpublished")
        .when(F.col("pub").isNull(), "commit_index_mismatch")
        .when(F.col("copy_no") > 1, "duplicate")
        .when(~has_word("title") & ~has_word("body"), "empty")
    )
    cols = ["index_id", "doc_id", "commit_id", "title", "body", "added_at"]
    return rows.select(*cols, reason.alias("reason"))


def validate_document_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with the first reason it cannot be indexed, or null when valid.

    Fails when a table's stored schema differs from its declaration.
    """
    return validated_feed_rows(spark, root).select("index_id", "doc_id", "commit_id", "reason")


def verify_counts(expected: DataFrame, indexed: DataFrame, markers: DataFrame) -> DataFrame:
    """Compare expected documents per published commit with a written index.

    ``expected``: index_id, commit_id, expected_docs (published commits only);
    ``indexed``: index_id, commit_id, indexed_docs; ``markers``: index_id, commit_id.
    """
    m = markers.select("index_id", "commit_id").distinct().withColumn("marked", F.lit(True))
    keys = ["index_id", "commit_id"]
    j = (
        expected.withColumn("published", F.lit(True))
        .join(indexed, keys, "full_outer")
        .join(m, keys, "full_outer")
    )
    out = j.select(
        *keys,
        F.coalesce("expected_docs", F.lit(0)).cast("long").alias("expected_docs"),
        F.coalesce("indexed_docs", F.lit(0)).cast("long").alias("indexed_docs"),
        F.coalesce("marked", F.lit(False)).alias("marked"),
        F.coalesce("published", F.lit(False)).alias("published"),
    )
    return out.where(F.col("published") | (F.col("indexed_docs") > 0) | F.col("marked")).select(
        *keys,
        "expected_docs",
        "indexed_docs",
        "marked",
        ((F.col("expected_docs") == F.col("indexed_docs")) & (F.col("marked") == F.col("published"))).alias("ok"),
    )


def expected_commit_docs(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct documents per published commit, 0 for a commit without documents."""
    keys = ["index_id", "commit_id"]
    sent = feed.select(*keys, "doc_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("expected_docs"))
    counts = distinct_commits(commits).select(*keys).join(sent, keys, "left")
    return counts.select(*keys, F.coalesce("expected_docs", F.lit(0)).alias("expected_docs"))



# Plain-SQL restatements (DuckDB) used by the tests as independent checks.
DEDUPE_DOCUMENT_FEED_SQL = """
SELECT index_id, doc_id, commit_id, title, body, added_at, count(*) AS n_copies
FROM doc_feed GROUP BY ALL
"""

COMMIT_ACTIVITY_DAILY_SQL = """
WITH c AS (SELECT index_id, commit_id, min(committed_at) AS committed_at FROM commit_log GROUP BY ALL),
d AS (SELECT index_id, commit_id, count(DISTINCT doc_id) AS n FROM doc_feed GROUP BY ALL)
SELECT c.index_id, c.committed_at::DATE AS day, count(*) AS n_commits,
       coalesce(sum(d.n), 0)::BIGINT AS n_docs
FROM c LEFT JOIN d USING (index_id, commit_id) GROUP BY ALL
"""

LATE_DOCUMENT_ARRIVALS_SQL = """
WITH f AS (SELECT index_id, added_at, row_number() OVER () AS pos FROM doc_feed),
s AS (
  SELECT *, max(added_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM f
),
l AS (SELECT index_id, greatest(coalesce(epoch_us(seen) - epoch_us(added_at), 0), 0) AS late_us FROM s)
SELECT index_id, count(*) AS n_rows,
       sum(CASE WHEN late_us > 3600000000 THEN 1 ELSE 0 END)::BIGINT AS n_late_1h,
       (max(late_us) // 1000000)::BIGINT AS max_lateness_s
FROM l GROUP BY index_id
"""

# Field rows of published versions: one per version and declared field, with its tokens.
_FIELD_ROWS = f"""
WITH {VERSIONS_CTE},
frows AS (
  SELECT v.index_id, v.commit_id, v.doc_id, v.committed_at, v.valid_to, f.field_name AS field,
         CASE f.field_name WHEN 'title' THEN v.title WHEN 'body' THEN v.body END AS text,
         f.indexed, f.stored
  FROM valid v JOIN fields f ON f.index_id = v.index_id
),
toks AS (
  SELECT *, {tok('text')} AS tokens FROM frows WHERE indexed
),
post AS (
  SELECT index_id, commit_id, doc_id, field, term, count(*) AS tf, any_value(dl) AS dl,
         any_value(valid_to) AS valid_to
  FROM (SELECT *, len(tokens) AS dl, unnest(tokens) AS term FROM toks)
  GROUP BY index_id, commit_id, doc_id, field, term
)"""

INGEST_DOCUMENTS_SQL = _FIELD_ROWS + """
SELECT index_id, commit_id, doc_id, field, text, indexed, stored FROM frows
"""

TOKENIZE_FIELDS_SQL = _FIELD_ROWS + """
SELECT index_id, commit_id, doc_id, field, tokens, len(tokens)::INT AS dl FROM toks
"""

FIELD_STATISTICS_SQL = _FIELD_ROWS + """
SELECT index_id, commit_id, field, count(DISTINCT doc_id) AS n_docs,
       sum(len(tokens))::BIGINT AS n_tokens
FROM toks GROUP BY ALL
"""

BUILD_SEARCH_INDEX_SQL = _FIELD_ROWS + """
SELECT index_id, commit_id, doc_id, field, term, tf, dl::INT AS dl FROM post
"""

TERM_DOCUMENT_FREQUENCY_SQL = _FIELD_ROWS + """
SELECT index_id, field, term, count(*) AS df, sum(tf)::BIGINT AS cf FROM post
WHERE valid_to IS NULL GROUP BY ALL
"""

TOP_TERMS_PER_INDEX_SQL = _FIELD_ROWS + """,
d AS (SELECT index_id, term, count(DISTINCT doc_id) AS df FROM post WHERE valid_to IS NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY index_id ORDER BY df DESC, term) AS rank FROM d)
SELECT index_id, rank::INT AS rank, term, df FROM r WHERE rank <= 20
"""

VOCABULARY_SIZE_PER_INDEX_SQL = _FIELD_ROWS + """
SELECT t.index_id, t.field, count(DISTINCT p.term) AS n_terms
FROM toks t LEFT JOIN post p USING (index_id, commit_id, doc_id, field)
WHERE t.valid_to IS NULL GROUP BY t.index_id, t.field
"""

COMPACT_INDEX_SQL = _FIELD_ROWS + """
SELECT index_id, doc_id, field, term, commit_id, tf, dl::INT AS dl FROM post WHERE valid_to IS NULL
"""

INDEX_CORPUS_SUMMARY_SQL = f"""
WITH {VERSIONS_CTE},
w AS (SELECT *, len({tok('title')}) AS t, len({tok('body')}) AS b FROM valid)
SELECT index_id,
       count(*) FILTER (WHERE valid_to IS NULL) AS n_docs,
       count(DISTINCT commit_id) AS n_commits,
       coalesce(sum(t) FILTER (WHERE valid_to IS NULL), 0)::BIGINT AS title_tokens,
       coalesce(sum(b) FILTER (WHERE valid_to IS NULL), 0)::BIGINT AS body_tokens,
       coalesce(sum(b) FILTER (WHERE valid_to IS NULL), 0)
         / count(*) FILTER (WHERE valid_to IS NULL) AS avg_body_tokens,
       count(*) FILTER (WHERE valid_to IS NULL AND b = 0) AS n_empty_body
FROM w GROUP BY index_id
"""

SCHEMA_FIELD_COVERAGE_SQL = f"""
WITH {VERSIONS_CTE},
w AS (
  SELECT index_id, count(*) AS n_docs,
         count(*) FILTER (WHERE {duck_has_word('title')}) AS tf,
         count(*) FILTER (WHERE {duck_has_word('body')}) AS bf
  FROM valid WHERE valid_to IS NULL GROUP BY index_id
)
SELECT f.index_id, f.field_name, f.indexed, f.stored, w.n_docs,
       (CASE f.field_name WHEN 'title' THEN w.tf WHEN 'body' THEN w.bf ELSE 0 END)::BIGINT AS n_filled,
       (CASE f.field_name WHEN 'title' THEN w.tf WHEN 'body' THEN w.bf ELSE 0 END) / w.n_docs AS coverage
FROM fields f JOIN w USING (index_id)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {VERSIONS_CTE},
snaps AS (
  SELECT index_id, doc_id,
         arg_max(commit_id, (committed_at, commit_id))
           FILTER (WHERE committed_at <= TIMESTAMP '{DEFAULT_DIFF_FROM}') AS old_commit_id,
         arg_max(commit_id, (committed_at, commit_id))
           FILTER (WHERE committed_at <= TIMESTAMP '{DEFAULT_DIFF_TO}') AS new_commit_id
  FROM versions GROUP BY ALL
)
SELECT index_id, doc_id, CASE WHEN old_commit_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
       old_commit_id, new_commit_id
FROM snaps WHERE new_commit_id IS NOT NULL AND old_commit_id IS DISTINCT FROM new_commit_id
"""

RESENT_DOCUMENT_IDS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT index_id, doc_id, count(*) AS n_versions,
       arg_max(commit_id, (committed_at, commit_id)) AS winning_commit_id,
       count(DISTINCT coalesce('v' || body, 'null')) > 1 AS body_changed
FROM versions GROUP BY ALL HAVING count(*) > 1
"""

UNPUBLISHED_COMMITS_SQL = """
SELECT index_id, commit_id, count(DISTINCT doc_id) AS n_docs, min(added_at) AS first_added,
       max(added_at) AS last_added
FROM doc_feed f
WHERE NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.index_id = f.index_id AND c.commit_id = f.commit_id)
GROUP BY ALL
"""

COMMIT_PUBLISH_LATENCY_SQL = """
WITH c AS (SELECT index_id, commit_id, min(committed_at) AS committed_at FROM commit_log GROUP BY ALL),
d AS (SELECT index_id, commit_id, count(DISTINCT doc_id) AS n, min(added_at) AS first FROM doc_feed GROUP BY ALL)
SELECT c.index_id, c.commit_id, c.committed_at, coalesce(d.n, 0)::BIGINT AS n_docs,
       (epoch_us(c.committed_at) - epoch_us(d.first)) / 1e6 AS latency_s
FROM c LEFT JOIN d USING (index_id, commit_id)
"""

VALIDATE_DOCUMENT_FEED_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS pos FROM doc_feed),
g AS (
  SELECT *, row_number() OVER (
      PARTITION BY index_id, doc_id, commit_id, title, body, added_at ORDER BY pos) AS copy_no
  FROM f
)
SELECT index_id, doc_id, commit_id,
  CASE WHEN index_id NOT IN (SELECT index_id FROM index_fields) THEN 'no_schema'
       WHEN commit_id NOT IN (SELECT commit_id FROM commit_log) THEN 'unpublished'
       WHEN NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.commit_id = g.commit_id
                        AND c.index_id = g.index_id) THEN 'commit_index_mismatch'
       WHEN copy_no > 1 THEN 'duplicate'
       WHEN NOT {duck_has_word('title')} AND NOT {duck_has_word('body')} THEN 'empty'
  END AS reason
FROM g
"""

FIND_OVERLAPPING_WRITERS_SQL = """
WITH c AS (
  SELECT l.index_id, l.commit_id, l.writer_id, f.started_at, l.committed_at
  FROM (SELECT index_id, commit_id, min(committed_at) AS committed_at, max(writer_id) AS writer_id
        FROM commit_log GROUP BY ALL) l
  JOIN (SELECT index_id, commit_id, min(added_at) AS started_at FROM doc_feed GROUP BY ALL) f
  USING (index_id, commit_id) WHERE f.started_at < l.committed_at
)
SELECT a.index_id, a.commit_id, a.writer_id, a.started_at, a.committed_at, count(*) AS n_clashes
FROM c a JOIN c b ON a.index_id = b.index_id AND a.commit_id <> b.commit_id
  AND a.started_at < b.committed_at AND b.started_at < a.committed_at
  AND (a.writer_id IS NULL OR b.writer_id IS NULL OR a.writer_id <> b.writer_id)
GROUP BY ALL
"""
