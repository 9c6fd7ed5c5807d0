from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from inkstone.operators import search
from inkstone.sources.schemas import INPUT_SCHEMAS


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _one_document_store(spark):
    """A one-document store: title indexed and stored, body indexed only."""
    fields = spark.createDataFrame(
        [("ix", "title", 0, True, True), ("ix", "body", 1, True, False)], INPUT_SCHEMAS["index_fields"]
    )
    feed = spark.createDataFrame(
        [
            (
                "ix",
                1,
                7,
                "A Walk by the Sea",
                "The harbour was quiet, and three boats lay on the sand until the tide came back.",
                T0,
            )
        ],
        INPUT_SCHEMAS["doc_feed"],
    )
    commits = spark.createDataFrame([("ix", 7, T0 + dt.timedelta(hours=1), "w")], INPUT_SCHEMAS["commit_log"])
    return feed, commits, fields


def test_reload_makes_commit_visible(spark):
    feed, commits, fields = _one_document_store(spark)
    requests = spark.createDataFrame(
        [
            (1, "ix", "sea whale", 10, T0, T0),  # reader opened before the commit
            (2, "ix", "sea whale", 10, None, T0 + dt.timedelta(hours=2)),  # after reload
            (3, "other", "sea", 10, None, T0),  # unknown index
            (4, "ix", "?!", None, None, T0),  # no query words
        ],
        INPUT_SCHEMAS["search_requests"],
    )
    index = search.index_from_feed(feed, commits, fields)
    hits = search.batch_search(requests, index).collect()
    assert [(h.request_id, h.rank, h.doc_id, h.title) for h in hits] == [(2, 1, 1, "A Walk by the Sea")]
    assert hits[0].score == pytest.approx(round(math.log(4 / 3), 6))


def test_query_words_are_ored_and_case_free(spark):
    feed, commits, fields = _one_document_store(spark)
    requests = spark.createDataFrame(
        [(1, "ix", "WHALE sea sea", 5, None, T0), (2, "ix", "harbour", 5, None, T0)], INPUT_SCHEMAS["search_requests"]
    )
    index = search.index_from_feed(feed, commits, fields)
    m = {r.request_id: r for r in search.score_matches(requests, index).collect()}
    assert set(m) == {1, 2}
    assert m[1].matched_terms == 1
    # body is indexed but not stored: it matches, and the hit carries only the title
    fetched = search.stored_field_values(
        search.top_hits(search.score_matches(requests, index), requests, 5), index
    ).collect()
    assert {(r.request_id, r.field) for r in fetched} == {(1, "title"), (2, "title")}


def test_ties_break_on_doc_id_and_limit_is_upper_bound(spark):
    fields = spark.createDataFrame([("ix", "title", 0, True, True)], INPUT_SCHEMAS["index_fields"])
    feed = spark.createDataFrame(
        [("ix", d, 1, "alpha beta", None, T0) for d in (5, 3, 9)] + [("ix", 4, 1, "gamma", None, T0)],
        INPUT_SCHEMAS["doc_feed"],
    )
    commits = spark.createDataFrame([("ix", 1, T0, None)], INPUT_SCHEMAS["commit_log"])
    requests = spark.createDataFrame(
        [(1, "ix", "alpha", 2, None, T0), (2, "ix", "gamma", 10, None, T0)], INPUT_SCHEMAS["search_requests"]
    )
    hits = search.batch_search(requests, search.index_from_feed(feed, commits, fields))
    got = [(r.request_id, r.rank, r.doc_id) for r in hits.orderBy("request_id", "rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 5), (2, 1, 4)]


def test_old_snapshot_keeps_its_scores_after_a_new_commit(spark):
    fields = spark.createDataFrame([("ix", "body", 0, True, False)], INPUT_SCHEMAS["index_fields"])
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    feed = spark.createDataFrame(
        [
            ("ix", 1, 10, None, "red fox", T0),
            ("ix", 2, 10, None, "blue fox", T0),
            ("ix", 1, 11, None, "green owl", t2),  # doc 1 re-sent with another body
            ("ix", 3, 11, None, "fox fox fox", t2),
        ],
        INPUT_SCHEMAS["doc_feed"],
    )
    commits = spark.createDataFrame([("ix", 10, t1, None), ("ix", 11, t2, None)], INPUT_SCHEMAS["commit_log"])
    index = search.index_from_feed(feed, commits, fields)
    reqs = spark.createDataFrame(
        [(1, "ix", "fox", 10, t1, t2), (2, "ix", "fox", 10, None, t2)], INPUT_SCHEMAS["search_requests"]
    )
    got = {(r.request_id, r.doc_id) for r in search.score_matches(reqs, index).collect()}
    assert got == {(1, 1), (1, 2), (2, 2), (2, 3)}
    snap = {r.request_id: (r.n_docs, r.n_commits, r.last_commit_id) for r in search.request_snapshots(reqs, index).collect()}
    assert snap == {1: (2, 1, 10), 2: (3, 2, 11)}
    # the first snapshot's scores equal those of an index that never saw commit 11
    only_first = search.index_from_feed(feed.where(F.col("commit_id") == 10), commits.where("commit_id = 10"), fields)
    a = {r.doc_id: r.score for r in search.score_matches(reqs.where("request_id = 1"), index).collect()}
    b = {r.doc_id: r.score for r in search.score_matches(reqs.where("request_id = 1"), only_first).collect()}
    assert a == b


def test_requests_asking_the_same_words_share_one_answer(spark):
    fields = spark.createDataFrame([("ix", "title", 0, True, True)], INPUT_SCHEMAS["index_fields"])
    feed = spark.createDataFrame(
        [("ix", d, 1, "sea " * (d % 3 + 1) + "whale", None, T0) for d in range(1, 8)],
        INPUT_SCHEMAS["doc_feed"],
    )
    commits = spark.createDataFrame([("ix", 1, T0, None)], INPUT_SCHEMAS["commit_log"])
    later = T0 + dt.timedelta(days=1)
    requests = spark.createDataFrame(
        [
            (1, "ix", "sea whale", 1, None, later),
            (2, "ix", "WHALE  sea, sea", 3, later, later),  # same words, same snapshot
            (3, "ix", "whale sea", 0, None, later),  # asks for nothing
        ],
        INPUT_SCHEMAS["search_requests"],
    )
    index = search.index_from_feed(feed, commits, fields)
    got = {}
    for r in search.batch_search(requests, index).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.doc_id, r.score))
    assert set(got) == {1, 2}
    assert sorted(got[2])[:1] == sorted(got[1])
    assert len(got[2]) == 3


def test_searches_of_the_feed_never_shuffle_texts(spark):
    t = dt.datetime(2026, 3, 1)
    feed = spark.createDataFrame([("i", 1, 10, "Red", "red fox", t)] * 2, INPUT_SCHEMAS["doc_feed"])
    commits = spark.createDataFrame([("i", 10, t, "w")], INPUT_SCHEMAS["commit_log"])
    fields = spark.createDataFrame([("i", f, n, True, True) for n, f in enumerate(("title", "body"))], INPUT_SCHEMAS["index_fields"])
    index = search.index_from_feed(feed, commits, fields, spark.createDataFrame([("i", "red")], "index_id string, term string"))
    words = search.document_words(index).select("doc_id", "term", "title_tf", "body_tf", "valid_from", "valid_to")
    assert [tuple(r) for r in words.collect()] == [(1, "red", 1, 1, t, None)]
    plan = search.with_intervals(index.postings, index)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Aggregate [" in line or "Window [" in line]
    assert shuffled and not [line for line in shuffled if "body#" in line]
