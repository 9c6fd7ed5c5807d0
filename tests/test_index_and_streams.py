from __future__ import annotations

import dataclasses
import re
import uuid

import pytest
from pyspark.sql import functions as F

from inkstone.operators import indexing, search
from inkstone.operators.versions import published_versions
from inkstone.plans import corpus_jobs
from inkstone.plans.common import load
from inkstone.session import checkpoint_root


def _rows(df):
    return sorted((tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def _fresh(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def test_many_wanted_hits_are_ranked_in_groups(spark):
    scored = spark.range(5000).select(F.lit(1).alias("request_id"), F.col("id").alias("doc_id"), (F.col("id") * 7 % 97).alias("score"))
    requests = spark.createDataFrame([(1, 3000)], "request_id long, top_k int")
    got = [r.doc_id for r in search.top_hits(scored, requests, 3000).orderBy("rank").collect()]
    assert got == sorted(range(5000), key=lambda i: (-(i * 7 % 97), i))[:3000]


def test_feed_validation_counts_every_row(spark, root):
    v = corpus_jobs.validate_document_feed(spark, root)
    assert v.count() == load(spark, root, "doc_feed").count()
    dup = v.where(F.col("reason") == "duplicate").count()
    feed = load(spark, root, "doc_feed")
    assert dup == feed.count() - feed.distinct().count()


def test_text_of_a_busy_index_is_not_joined_in_one_task(spark, data_dir):
    feed, commits, fields = load(spark, f"{data_dir}/sf0.001", "doc_feed", "commit_log", "index_fields")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = indexing.postings(published_versions(feed, commits), fields)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    keys = re.findall(r"SortMergeJoin \[([^\]]*)\]", plan)
    assert keys and all("," in k for k in keys)


def test_more_postings_are_sorted_by_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(indexing, "SORTED_POSTINGS", 500)
    rows = spark.range(6000).select(F.lit("a").alias("index_id"), (F.col("id") % 7).cast("string").alias("term"), F.col("id").alias("doc_id"))
    keys = ["index_id", "term", "doc_id"]
    parts = indexing.sorted_postings(rows, keys).rdd.glom().map(lambda part: [tuple(r) for r in part]).collect()
    assert max(map(len, parts)) < 1000
    assert [r for part in parts for r in part] == sorted(map(tuple, rows.collect()))
