from __future__ import annotations

import datetime as dt
import uuid

from inkstone.operators import indexing, keyed, search
from inkstone.operators.versions import published_versions
from inkstone.sources.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _store(spark, docs, commits, fields=None):
    fields = fields or [("007", "title", 0, True, True), ("007", "body", 1, True, False)]
    return (
        spark.createDataFrame(docs, INPUT_SCHEMAS["doc_feed"]),
        spark.createDataFrame(commits, INPUT_SCHEMAS["commit_log"]),
        spark.createDataFrame(fields, INPUT_SCHEMAS["index_fields"]),
    )


def test_odd_texts_give_empty_fields_not_errors(spark):
    feed, commits, fields = _store(
        spark,
        [
            ("007", 1, 1, None, None, T0),
            ("007", 2, 1, "", "   ", T0),
            ("007", 3, 1, "?!.", "--", T0),
            ("007", 4, 1, "Café-Crème", "naïve", T0),
        ],
        [("007", 1, T0, None), ("007", 1, T0, None)],  # a retried publish
    )
    v = published_versions(feed, commits)
    tok = {(r.doc_id, r.field): (r.tokens, r.dl) for r in indexing.tokenized_fields(v, fields).collect()}
    assert tok[(1, "title")] == ([], 0) and tok[(3, "body")] == ([], 0)
    assert tok[(4, "title")] == (["café", "crème"], 2)
    totals = {r.field: (r.n_docs, r.n_tokens) for r in indexing.field_totals(v, fields).collect()}
    assert totals == {"title": (4, 2), "body": (4, 1)}


def test_body_only_match_unknown_words_and_shared_words(spark):
    feed, commits, fields = _store(
        spark,
        [("007", 1, 1, "alpha", "deep ocean", T0), ("007", 2, 1, "beta", "ocean floor", T0)],
        [("007", 1, T0, None)],
    )
    reqs = spark.createDataFrame(
        [
            (1, "007", "OCEAN", 10, None, T0),
            (2, "007", "zzz unknown", 10, None, T0),
            (3, "007", "floor", 10, None, T0),
            (4, "7", "ocean", 10, None, T0),  # the id is a string: "7" is another index
        ],
        INPUT_SCHEMAS["search_requests"],
    )
    hits = search.batch_search(reqs, search.index_from_feed(feed, commits, fields)).collect()
    got = sorted((h.request_id, h.doc_id, h.title) for h in hits)
    assert got == [(1, 1, "alpha"), (1, 2, "beta"), (3, 2, "beta")]


def test_lookup_tells_empty_content_from_a_miss(spark):
    table = spark.createDataFrame([("a", "meta.json", bytearray(b""))], "index_id string, path string, content binary")
    reqs = spark.createDataFrame([("a", "meta.json"), ("a", "Meta.json")], "index_id string, path string")
    got = {r.path: (r.found, None if r.content is None else bytes(r.content)) for r in keyed.lookup(reqs, table, ["index_id", "path"], "content").collect()}
    assert got == {"meta.json": (True, b""), "Meta.json": (False, None)}


def test_constraint_violations_cover_every_kind(spark):
    files = spark.createDataFrame(
        [
            ("a", "x", False),
            ("a", "x", False),  # exact repeat
            ("a", None, False),  # null path
            ("ghost", "y", True),  # unregistered index
        ],
        INPUT_SCHEMAS["catalog_files"],
    )
    parents = spark.createDataFrame([("a",)], "index_id string")
    got = sorted(
        (r.violation, r.index_id, r.path, r.n_rows)
        for r in keyed.constraint_violations(
            "catalog_files", files, ["index_id", "path"], ["index_id", "path", "deleted"], parents, "path"
        ).collect()
    )
    assert got == [("foreign_key", "ghost", "y", 1), ("not_null", "a", None, 1), ("primary_key", "a", "x", 2)]
