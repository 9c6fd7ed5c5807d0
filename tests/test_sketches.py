"""Approximate jobs checked against exact counts computed the plain way."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from inkstone.functions.text import tokens
from inkstone.operators import indexing, storage
from inkstone.operators.versions import published_versions, winners, with_validity
from inkstone.plans import sketch_jobs
from inkstone.plans.common import load


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _winner_terms(spark, root):
    feed, commits, fields = load(spark, root, "doc_feed", "commit_log", "index_fields")
    win = winners(with_validity(published_versions(feed, commits)))
    return win, indexing.tokenized_fields(win, fields)


def _rank_ok(values, reported, q):
    """The reported value's rank range in the sorted list meets q*n +/- (0.01*n + 1)."""
    s = sorted(values)
    n = len(s)
    lo = sum(1 for v in s if v < reported) + 1
    hi = sum(1 for v in s if v <= reported)
    slack = 0.01 * n + 1
    return reported in s and lo - slack <= q * n <= hi + slack


def test_vocabulary_estimate_is_close(spark, root):
    _, tok = _winner_terms(spark, root)
    exact = {
        r.index_id: r.n
        for r in tok.select("index_id", F.explode("tokens").alias("t"))
        .groupBy("index_id")
        .agg(F.count_distinct("t").alias("n"))
        .collect()
    }
    for r in sketch_jobs.approx_vocabulary_size(spark, root).collect():
        want = exact.get(r.index_id, 0)
        assert abs(r.est_terms - want) <= max(0.05 * want, 2 if want < 40 else 0)


def test_frequent_terms_respect_the_bounds(spark, root):
    win, tok = _winner_terms(spark, root)
    docs = win.count()
    df = Counter()
    for r in tok.select("index_id", "doc_id", F.explode("tokens").alias("t")).distinct().collect():
        df[r.t] += 1
    got = {r.term: r.est_df for r in sketch_jobs.approx_frequent_terms(spark, root).collect()}
    for term, n in df.items():
        if n >= 0.012 * docs:
            assert term in got
        if n < 0.008 * docs:
            assert term not in got
    for term, est in got.items():
        assert abs(est - df[term]) <= 0.002 * docs


def test_body_length_quantiles_are_within_rank_bounds(spark, root):
    win, _ = _winner_terms(spark, root)
    lengths = defaultdict(list)
    for r in win.select("index_id", F.size(tokens("body")).alias("n")).collect():
        lengths[r.index_id].append(r.n)
    for r in sketch_jobs.approx_body_length_quantiles(spark, root).collect():
        vals = lengths[r.index_id]
        assert r.n_docs == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_daily_query_terms_estimate(spark, root):
    reqs = load(spark, root, "search_requests").dropDuplicates(["request_id"])
    per_day = defaultdict(set)
    n_req = Counter()
    for r in reqs.select(F.to_date("requested_at").alias("d"), tokens("query_text").alias("t")).collect():
        n_req[r.d] += 1
        per_day[r.d].update(r.t)
    got = sketch_jobs.approx_daily_distinct_query_terms(spark, root).collect()
    assert {r.day for r in got} == set(n_req)
    for r in got:
        want = len(per_day[r.day])
        assert r.n_requests == n_req[r.day]
        assert abs(r.est_terms - want) <= max(0.05 * want, 2 if want < 40 else 0)


def test_object_size_quantiles_are_within_rank_bounds(spark, root):
    files = storage.index_files(load(spark, root, "object_listing")).withColumn("ext", storage.extension())
    sizes = defaultdict(list)
    for r in files.select("ext", "length").collect():
        sizes[r.ext].append(r.length)
    for r in sketch_jobs.approx_object_size_quantiles(spark, root).collect():
        vals = sizes[r.extension]
        assert r.n_files == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
