"""Jobs that write their result return the same rows as the computation alone."""

from __future__ import annotations

import pytest

from inkstone.plans import corpus_jobs


def test_published_commit_without_documents_is_expected(spark):
    feed = spark.createDataFrame([], "index_id string, commit_id long, doc_id long")
    commits = spark.createDataFrame([("a", 1, None)], "index_id string, commit_id long, committed_at timestamp_ntz")
    assert [tuple(r) for r in corpus_jobs.expected_commit_docs(feed, commits).collect()] == [("a", 1, 0)]
