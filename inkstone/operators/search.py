"""Keyword search: query terms, matching, BM25 scoring, top-k and stored fields.

Searches run over a :class:`SearchIndex`, a set of lazily defined DataFrames that either come
from a written index (``plans.index_store.read_index``) or are derived from the raw feed
(``index_from_feed``). Each request is answered against its own snapshot (``as_of``): a
posting matches only when its version is visible at that time, and the snapshot statistics
(N and the per-field token totals behind avgdl) are running sums over commit time, computed
with :func:`inkstone.functions.scan.running_aggregate` so that one busy index never lands in
a single task.

Document frequencies are running sums over commit time too. The matches of a busy index grow with its
requests times its documents, so they are scored where the postings are and never shuffled
(:mod:`inkstone.operators.scoring`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions import bm25
from inkstone.functions.scan import running_aggregate
from inkstone.functions.text import token_count, tokens
from inkstone.operators import indexing
from inkstone.operators.indexing import TEXT_FIELDS
from inkstone.operators.scoring import document_scores
from inkstone.operators.versions import (
    end_of_time,
    VERSION_KEY,
    distinct_commits,
    join_on_index,
    published_versions,
    with_validity,
)
from inkstone.session import new_run_folder, written

DEFAULT_TOP_K = 10
# The largest bound that Spark applies to a rank before the shuffle.
EARLY_CUT = 1000
RANK_GROUPS = 64


@dataclass
class SearchIndex:
    """The frames a search needs.

    postings: index_id, commit_id, doc_id, field, term, tf, dl (and valid_from, valid_to where known); copies
              of a feed row may repeat theirs
    versions: index_id, commit_id, doc_id, title_dl, body_dl (one row per version)
    commits:  index_id, commit_id, committed_at (published commits)
    stored:   index_id, commit_id, doc_id, title, body (null where not stored)
    fields:   index_id, field_name, position, indexed, stored (declared schema)

    ``tokenizer`` turns query text into terms exactly as the documents were tokenized;
    ``length_norm``, when set, maps a field length to the value scoring uses for it.

    A written index also has ``snapshots``, the totals after each commit time, and ``replaced``, the
    versions that a later commit replaced. Searches then read these instead of ``versions``.
    """

    postings: DataFrame
    versions: DataFrame
    commits: DataFrame
    stored: DataFrame
    fields: DataFrame
    tokenizer: Callable[[Column | str], Column] = tokens
    length_norm: Callable[[Column], Column] | None = None
    snapshots: DataFrame | None = None
    replaced: DataFrame | None = None


def index_from_feed(
    doc_feed: DataFrame,
    commit_log: DataFrame,
    index_fields: DataFrame,
    terms: DataFrame | None = None,
    tokenizer: Callable[[Column | str], Column] = tokens,
    length_norm: Callable[[Column], Column] | None = None,
) -> SearchIndex:
    """Derive the index frames straight from the feed. With ``terms`` (index_id, term),
    postings are limited to those terms. They are then found in the raw rows, before copies and unpublished
    versions are left out, so that only these postings are shuffled and never the texts."""
    versions = published_versions(doc_feed, commit_log)
    if terms is None:
        postings = indexing.postings(with_validity(versions), index_fields, None, tokenizer, ("valid_from", "valid_to"))
    else:
        postings = indexing.postings(doc_feed, index_fields, terms, tokenizer)

    def length(col: str) -> Column:
        if tokenizer is tokens:
            return token_count(col)
        return F.size(tokenizer(col)).cast("int")

    # Field lengths are computed on the raw rows, before deduplication, so that shuffle
    # carries two integers per row instead of the texts (copies have equal lengths).
    lengths = doc_feed.select(
        *VERSION_KEY, length("title").alias("title_dl"), length("body").alias("body_dl")
    )
    return SearchIndex(
        postings=postings,
        versions=published_versions(lengths, commit_log).select(*VERSION_KEY, "title_dl", "body_dl"),
        commits=distinct_commits(commit_log),
        stored=indexing.stored_fields(versions, index_fields),
        fields=index_fields.dropDuplicates(["index_id", "field_name"]),
        tokenizer=tokenizer,
        length_norm=length_norm,
    )


TERM_BUCKETS = 256


def term_bucket() -> Column:
    """The bucket that holds the postings of an index's word in a written index."""
    return F.pmod(F.xxhash64("index_id", "term"), F.lit(TERM_BUCKETS)).cast("int")


def query_terms_table(requests: DataFrame, tokenizer: Callable[[Column | str], Column] = tokens) -> DataFrame:
    """Distinct (index_id, term) pairs the requests ask for."""
    return request_terms(requests, tokenizer).select("index_id", "term").distinct()


def distinct_requests(search_requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated requests are exact copies."""
    return search_requests.dropDuplicates(["request_id"])


def effective_top_k(col: str = "top_k") -> F.Column:
    return F.coalesce(F.col(col), F.lit(DEFAULT_TOP_K))


def request_terms(requests: DataFrame, tokenizer: Callable[[Column | str], Column] = tokens) -> DataFrame:
    """One row per request and distinct query term. Nothing in the text is an operator."""
    return requests.select(
        "request_id",
        "index_id",
        "as_of",
        F.explode(F.array_distinct(tokenizer("query_text"))).alias("term"),
    )


def versions_valid(index: SearchIndex) -> DataFrame:
    """Versions with their commit time and validity interval."""
    v = index.versions.join(index.commits, ["index_id", "commit_id"])
    return with_validity(v)


def snapshot_changes(valid: DataFrame, commits: DataFrame) -> DataFrame:
    """Per index and commit time ``t``: how documents, tokens and commits change, and the last commit.

    ``valid`` are versions with field lengths and validity; ``commits`` are published commits.
    """
    starts = valid.select(
        "index_id",
        F.col("valid_from").alias("t"),
        F.lit(1).alias("d_docs"),
        F.col("title_dl").cast("long").alias("d_title"),
        F.col("body_dl").cast("long").alias("d_body"),
    )
    ends = valid.where(F.col("valid_to").isNotNull()).select(
        "index_id",
        F.col("valid_to").alias("t"),
        F.lit(-1).alias("d_docs"),
        (-F.col("title_dl").cast("long")).alias("d_title"),
        (-F.col("body_dl").cast("long")).alias("d_body"),
    )
    doc_events = starts.unionByName(ends).groupBy("index_id", "t").agg(
        F.sum("d_docs").cast("long").alias("d_docs"),
        F.sum("d_title").alias("d_title"),
        F.sum("d_body").alias("d_body"),
        F.lit(0).cast("long").alias("d_commits"),
        F.lit(None).cast("struct<t:timestamp_ntz,c:bigint>").alias("last_commit"),
    )
    commit_events = commits.groupBy("index_id", F.col("committed_at").alias("t")).agg(
        F.lit(0).cast("long").alias("d_docs"),
        F.lit(0).cast("long").alias("d_title"),
        F.lit(0).cast("long").alias("d_body"),
        F.count(F.lit(1)).alias("d_commits"),
        F.max(F.struct(F.col("committed_at").alias("t"), F.col("commit_id").alias("c"))).alias(
            "last_commit"
        ),
    )
    return (
        doc_events.unionByName(commit_events)
        .groupBy("index_id", "t")
        .agg(
            F.sum("d_docs").alias("d_docs"),
            F.sum("d_title").alias("d_title"),
            F.sum("d_body").alias("d_body"),
            F.sum("d_commits").alias("d_commits"),
            F.max("last_commit").alias("last_commit"),
        )
    )


def _running_totals(events: DataFrame, order: list[str]) -> DataFrame:
    return running_aggregate(
        events,
        ["index_id"],
        order,
        {
            "n_docs": ("sum", F.col("d_docs")),
            "title_tokens": ("sum", F.col("d_title")),
            "body_tokens": ("sum", F.col("d_body")),
            "n_commits": ("sum", F.col("d_commits")),
            "last": ("max", F.col("last_commit")),
        },
    )


def snapshot_totals(valid: DataFrame, commits: DataFrame) -> DataFrame:
    """Totals of each index after each of its commit times (columns of the ``snapshots`` table)."""
    return _running_totals(snapshot_changes(valid, commits), ["t"]).select(
        "index_id",
        F.col("t").alias("committed_at"),
        F.col("last.c").alias("last_commit_id"),
        *[F.col(c).cast("long").alias(c) for c in ("n_commits", "n_docs", "title_tokens", "body_tokens")],
    )


def _request_events(requests: DataFrame) -> DataFrame:
    """Requests as events at their ``as_of``, after the commits of that time."""
    return requests.select("index_id", F.coalesce("as_of", end_of_time()).alias("t"), F.lit(1).alias("kind"), "request_id")


def _stored_totals(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The ``snapshots`` row that each request sees: the newest one up to its ``as_of``."""
    values = ["committed_at", "last_commit_id", "n_commits", "n_docs", "title_tokens", "body_tokens"]
    rows = snapshots.select(
        "index_id", F.col("committed_at").alias("t"), F.lit(0).alias("kind"), F.struct(*values).alias("totals")
    )
    scanned = running_aggregate(
        rows.unionByName(_request_events(requests), allowMissingColumns=True),
        ["index_id"],
        ["t", "kind", "request_id"],
        {"last": ("max", F.col("totals"))},
    )
    return scanned.where(F.col("kind") == 1).select(
        "request_id",
        *[F.coalesce(F.col(f"last.{c}"), F.lit(0)).cast("long").alias(c) for c in values[3:]],
        F.coalesce(F.col("last.n_commits"), F.lit(0)).cast("long").alias("n_commits"),
        "last.last_commit_id",
        F.col("last.committed_at").alias("last_commit_at"),
    )


def request_snapshots(requests: DataFrame, index: SearchIndex, with_tokens: bool = True) -> DataFrame:
    """Per request: the size and token totals of its snapshot and the commits it sees.

    Columns: request_id, index_id, as_of, n_docs, title_tokens, body_tokens, n_commits,
    last_commit_id, last_commit_at. A request for an unknown index gets zeros and a null
    commit. Two requests with the same last commit see the same snapshot. Without
    ``with_tokens`` the token totals may be 0 and no document text is tokenized.
    """
    keys = requests.select("request_id", "index_id", "as_of")
    if index.snapshots is not None:
        return keys.join(_stored_totals(requests, index.snapshots), "request_id")
    vv = versions_valid(index)
    if not with_tokens:
        vv = vv.withColumn("title_dl", F.lit(0)).withColumn("body_dl", F.lit(0))
    events = snapshot_changes(vv, index.commits).withColumn("kind", F.lit(0))
    scanned = _running_totals(
        events.unionByName(_request_events(requests), allowMissingColumns=True), ["t", "kind", "request_id"]
    )
    stats = scanned.where(F.col("kind") == 1).select(
        "request_id",
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce("title_tokens", F.lit(0)).cast("long").alias("title_tokens"),
        F.coalesce("body_tokens", F.lit(0)).cast("long").alias("body_tokens"),
        F.coalesce("n_commits", F.lit(0)).cast("long").alias("n_commits"),
        F.col("last.c").alias("last_commit_id"),
        F.col("last.t").alias("last_commit_at"),
    )
    return keys.join(stats, "request_id")


def with_intervals(rows: DataFrame, index: SearchIndex) -> DataFrame:
    """Add to rows with a version key from when (``valid_from``) and until when (``valid_to``) it is visible.

    A written index lists replaced versions, so no other version is read.
    """
    if "valid_to" in rows.columns:
        return rows
    if index.replaced is not None:
        since = index.commits.select("index_id", "commit_id", F.col("committed_at").alias("valid_from"))
        return rows.join(since, ["index_id", "commit_id"]).join(index.replaced, VERSION_KEY, "left")
    return rows.join(versions_valid(index).select(*VERSION_KEY, "valid_from", "valid_to"), VERSION_KEY)


def commits_between(requests: DataFrame, commit_log: DataFrame, lo: str, hi: str) -> DataFrame:
    """Per request: ``n_between``, the distinct commits of its index with
    ``lo < committed_at <= hi`` (0 when ``hi <= lo``), as two running counts over commit time.
    """
    events = distinct_commits(commit_log).select(
        "index_id",
        F.col("committed_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("request_id"),
        F.lit(0).alias("probe"),
        F.lit(1).alias("d"),
    )
    probes = [
        requests.select(
            "index_id",
            F.col(c).alias("t"),
            F.lit(1).alias("kind"),
            "request_id",
            F.lit(i).alias("probe"),
            F.lit(0).alias("d"),
        )
        for i, c in enumerate((lo, hi))
    ]
    scanned = running_aggregate(
        events.unionByName(probes[0]).unionByName(probes[1]),
        ["index_id"],
        ["t", "kind", "request_id", "probe"],
        {"n": ("sum", F.col("d"))},
    )
    per_req = scanned.where(F.col("kind") == 1).groupBy("request_id").agg(
        F.max(F.when(F.col("probe") == 0, F.coalesce("n", F.lit(0)))).alias("n_lo"),
        F.max(F.when(F.col("probe") == 1, F.coalesce("n", F.lit(0)))).alias("n_hi"),
    )
    return per_req.select(
        "request_id", F.greatest(F.col("n_hi") - F.col("n_lo"), F.lit(0)).cast("long").alias("n_between")
    )


def document_words(index: SearchIndex) -> DataFrame:
    """One row per version and word of ``index.postings``, with ``tf`` and ``dl`` of each field and the time
    in which the version is visible. Written once, as counts and scores both read it."""
    of = lambda field, c: F.coalesce(F.max(F.when(F.col("field") == field, F.col(c))), F.lit(0)).alias(f"{field}_{c}")
    rows = with_intervals(index.postings, index).groupBy(*VERSION_KEY, "term", "valid_from", "valid_to")
    rows = rows.agg(*[of(field, c) for field in TEXT_FIELDS for c in ("tf", "dl")])
    return written(rows, new_run_folder(rows.sparkSession, "document-words"))


def with_document_counts(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Query words (request_id, index_id, as_of, term) that documents of their snapshot hold.

    Adds ``df``, the number of these documents, and ``title_df`` and ``body_df``; ``t`` replaces ``as_of``.
    The counts are running sums over the commits that add or replace a document with the word, so no
    query meets any posting. A window holds the commits and requests of one word of one index.
    """
    counts = {"df": F.lit(1), **{f"{f}_df": (F.col(f"{f}_tf") > 0).cast("int") for f in TEXT_FIELDS}}
    step = lambda time, sign: F.struct(F.col(time).alias("t"), F.lit(sign).alias("sign"))
    steps = words.select("*", F.inline(F.array(step("valid_from", 1), step("valid_to", -1)))).where("t is not null")
    steps = steps.groupBy("index_id", "term", "t").agg(*[F.sum(c * F.col("sign")).alias(name) for name, c in counts.items()])
    asked = terms.select("index_id", "term", F.coalesce("as_of", end_of_time()).alias("t"), "request_id", F.lit(1).alias("kind"))
    upto = Window.partitionBy("index_id", "term").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = steps.withColumn("kind", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    both = both.withColumns({name: F.sum(name).over(upto) for name in counts})
    return both.where("kind = 1 and df > 0").drop("kind")


def known_words(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """The words of each request that its snapshot holds: request_id, term and ``df``, the documents with it."""
    counted = with_document_counts(request_terms(requests, index.tokenizer), document_words(index))
    return counted.select("request_id", "term", "df")


def top_hits(scored: DataFrame, requests: DataFrame, k_bound: int | None = None) -> DataFrame:
    """Keep ranks 1..top_k of each request, best score first, ties by doc_id.

    ``k_bound`` is an upper bound of every request's top_k. Given as a literal it lets Spark
    cut each request to k rows inside every map task before the shuffle, so a request that
    matches most of a corpus never brings all its matches to one task. Spark does so only for small
    bounds; beyond them, documents are first ranked within groups, and only each group's best compete.
    """
    best_first = (F.desc("score"), F.asc("doc_id"))
    w = Window.partitionBy("request_id").orderBy(*best_first)
    if k_bound is not None and k_bound > EARLY_CUT:
        group = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))
        inside = Window.partitionBy("request_id", "_group").orderBy(*best_first)
        scored = scored.withColumn("_group", group).withColumn("_rank", F.row_number().over(inside))
        scored = scored.where(F.col("_rank") <= k_bound).drop("_group", "_rank")
    k = requests.select("request_id", effective_top_k().alias("k"))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if k_bound is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k_bound))
    return ranked.join(k, "request_id").where(F.col("rank") <= F.col("k")).drop("k")


def max_top_k(requests: DataFrame) -> int:
    """The largest effective top_k, one scalar aggregate."""
    row = requests.agg(F.max(effective_top_k())).first()
    return int(row[0]) if row and row[0] is not None else DEFAULT_TOP_K


def with_titles(hits: DataFrame, index: SearchIndex) -> DataFrame:
    """Attach the stored title of each hit's version (null when title is not stored)."""
    stored = index.stored.select(*VERSION_KEY, "title")
    return hits.join(stored, VERSION_KEY, "left")


@dataclass
class QuerySearch:
    """A batch search done once per distinct query.

    members: request_id, query_id, index_id, own_k (the request's top_k)
    queries: query_id, k (the largest top_k of its requests)
    asked:   words of the queries that their snapshots hold, with what BM25 needs (request_id holds the
             query_id)
    words:   ``document_words``
    """

    members: DataFrame
    queries: DataFrame
    asked: DataFrame
    words: DataFrame


def search_queries(requests: DataFrame, index: SearchIndex, for_top_k: bool = True) -> QuerySearch:
    """Look up every distinct query of a batch of requests.

    Requests that ask the same words of the same snapshot (same index and last visible
    commit) are one query: search logs repeat popular queries. With ``for_top_k``, requests that want no
    rows (top_k below 1) are left out; without it, every request is a query of its own, so that
    its matches need not be joined to it.
    """
    reqs = distinct_requests(requests)
    snap = request_snapshots(reqs, index)
    words = F.array_sort(F.array_distinct(index.tokenizer("query_text")))
    per_request = (
        reqs.select("request_id", words.alias("words"), effective_top_k().alias("k"))
        .join(snap, "request_id")
        .where((F.size("words") > 0) & F.col("last_commit_at").isNotNull())
    )
    if for_top_k:
        per_request = per_request.where(F.col("k") >= 1)
    # Written once, as the queries, their words and the requests behind them are all made from it.
    per_request = written(per_request, new_run_folder(per_request.sparkSession, "requests"))
    signature = ["index_id", "last_commit_at", "words", *([] if for_top_k else ["request_id"])]
    totals = ["n_docs", *[f"{f}_tokens" for f in TEXT_FIELDS]]
    queries = per_request.groupBy(*signature).agg(
        F.min(per_request["request_id"]).alias("query_id"), F.max("k").alias("k"), *[F.first(c).alias(c) for c in totals]
    )
    members = per_request.join(queries.select(*signature, "query_id"), signature).select(
        "request_id", "query_id", "index_id", F.col("k").alias("own_k")
    )
    terms = queries.select(
        F.col("query_id").alias("request_id"), "index_id", F.col("last_commit_at").alias("as_of"), F.explode("words").alias("term")
    )
    document = document_words(index)
    # A field without any token has no postings; 1 stands for its average length.
    mean = lambda f: F.col(f"{f}_tokens").cast("double") / F.greatest("n_docs", F.lit(1)).cast("double")
    stats = queries.select(
        F.col("query_id").alias("request_id"), "k", "n_docs",
        *[F.when(F.col(f"{f}_tokens") > 0, mean(f)).otherwise(1.0).alias(f"{f}_avgdl") for f in TEXT_FIELDS],
    )
    return QuerySearch(
        members=members,
        queries=queries.select("query_id", "k"),
        asked=with_document_counts(terms, document).join(stats, "request_id"),
        words=document,
    )


def _query_scores(q: QuerySearch, index: SearchIndex, best_only: bool) -> DataFrame:
    words = q.words
    if index.length_norm is not None:
        words = words.withColumns({f"{f}_dl": index.length_norm(F.col(f"{f}_dl")) for f in TEXT_FIELDS})
    return document_scores(q.asked, words, best_only).withColumn("score", bm25.rounded(F.col("raw_score")))


def _query_top(q: QuerySearch, index: SearchIndex, k_bound: int) -> DataFrame:
    query_k = q.queries.select(F.col("query_id").alias("request_id"), F.col("k").alias("top_k"))
    return top_hits(_query_scores(q, index, True), query_k, k_bound).withColumnRenamed("request_id", "query_id")


def all_matches(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Every matching document of every distinct request: request_id, doc_id, commit_id, raw_score, score,
    matched_terms. No match is shuffled."""
    return _query_scores(search_queries(requests, index, for_top_k=False), index, False)


def score_matches(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """:func:`all_matches` with the ``index_id`` of each request."""
    return all_matches(requests, index).join(distinct_requests(requests).select("request_id", "index_id"), "request_id")


def ranked_hits(requests: DataFrame, index: SearchIndex, k_bound: int | None = None) -> DataFrame:
    """Top-k hits of every distinct request: request_id, index_id, rank, doc_id, commit_id,
    score. Each request takes its own first top_k rows of its query's answer."""
    if k_bound is None:
        # Copies of a request are identical, so the raw log gives the same bound in one pass.
        k_bound = max_top_k(requests)
    q = search_queries(requests, index)
    return (
        _query_top(q, index, k_bound)
        .join(q.members, "query_id")
        .where(F.col("rank") <= F.col("own_k"))
        .select("request_id", "index_id", "rank", "doc_id", "commit_id", "score")
    )


def hit_breakdown(requests: DataFrame, index: SearchIndex, k_bound: int | None = None) -> DataFrame:
    """Every matched (field, term) of every returned hit with its BM25 inputs and
    contribution, computed once per query and then given to each of its requests."""
    if k_bound is None:
        k_bound = max_top_k(requests)
    q = search_queries(requests, index)
    hits = _query_top(q, index, k_bound).select("query_id", "doc_id", "commit_id", "rank")
    asked = q.asked.withColumnRenamed("request_id", "query_id")
    found = hits.join(asked, "query_id").join(q.words, [*VERSION_KEY, "term"])
    part = lambda f: F.struct(
        F.lit(f).alias("field"), *[F.col(f"{f}_{c}").alias(c) for c in ("tf", "dl", "df", "avgdl")]
    )
    parts = found.select("query_id", "doc_id", "rank", "term", "n_docs", F.inline(F.array(*[part(f) for f in TEXT_FIELDS])))
    dl = F.col("dl") if index.length_norm is None else index.length_norm(F.col("dl"))
    share = bm25.contribution(F.col("tf"), dl, F.col("df"), F.col("n_docs"), F.col("avgdl"))
    parts = parts.where("tf > 0").withColumn("contribution", share)
    return parts.join(q.members, "query_id").where(F.col("rank") <= F.col("own_k")).select(
        "request_id", "doc_id", "field", "term", "tf", "dl", "df", "n_docs", "avgdl", "contribution"
    )


def batch_search(requests: DataFrame, index: SearchIndex, k_bound: int | None = None) -> DataFrame:
    """Top-k BM25 hits with stored titles for every request.

    Columns: request_id, index_id, rank, doc_id, score, title.
    """
    hits = ranked_hits(requests, index, k_bound)
    return with_titles(hits, index).select(
        "request_id", "index_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score", "title"
    )


def stored_field_values(hits: DataFrame, index: SearchIndex) -> DataFrame:
    """For each hit, one row per stored field of its index in position order: field, value."""
    fields = index.fields.where("stored").select(
        "index_id", F.col("field_name").alias("field"), "position"
    )
    stored = index.stored.select(*VERSION_KEY, "title", "body")
    # Texts are joined last, so that they are not shuffled once for each hit.
    rows = join_on_index(hits, fields, spread=("request_id", "doc_id")).join(stored, VERSION_KEY, "left")
    return rows.select(
        "request_id",
        "rank",
        "doc_id",
        "field",
        "position",
        indexing.field_text().alias("value"),
    )


__all__ = [
    "SearchIndex",
    "QuerySearch",
    "index_from_feed",
    "term_bucket",
    "query_terms_table",
    "distinct_requests",
    "effective_top_k",
    "request_terms",
    "versions_valid",
    "snapshot_totals",
    "request_snapshots",
    "with_intervals",
    "commits_between",
    "document_words",
    "with_document_counts",
    "known_words",
    "score_matches",
    "search_queries",
    "all_matches",
    "top_hits",
    "max_top_k",
    "ranked_hits",
    "hit_breakdown",
    "batch_search",
    "with_titles",
    "stored_field_values",
]
