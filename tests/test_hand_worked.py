"""Jobs on a few rows whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from inkstone.operators.intervals import newly_covered, overlap_counts
from inkstone.plans import corpus_jobs
from inkstone.sources.schemas import INPUT_SCHEMAS

A, B, C = (f"{x * 8}-0000-4000-8000-000000000000" for x in "abc")


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 4, 1) + dt.timedelta(hours=hour, minutes=minute)


# Index A has a tenant, B has none, and C is not registered.
TABLES = {
    "search_indexes": [(A, "t", at(0)), (B, None, at(0))],
    "index_fields": [(A, "title", 0, True, True), (A, "body", 1, True, False)],
    "doc_feed": [
        (A, 1, 10, "red", "fox", at(1)), (A, 2, 10, "red red", None, at(2)), (A, 1, 11, "blue", "fox", at(3)),
        (A, 1, 11, "blue", "fox", at(3)), (A, 3, 12, "red", "hen", at(1, 30)), (C, 1, 5, "x", "y", at(1)),
    ],
    "commit_log": [(A, 10, at(4), "w1"), (A, 11, at(8), None), (A, 12, at(10), "w1"), (A, 10, at(4), "w1")],
    "search_requests": [
        (1, A, "red", 10, at(5), at(6)), (1, A, "red", 10, at(5), at(6)), (2, A, "fox", 10, at(11), at(12)), (3, B, "red", 5, None, at(6)),
    ],
    "metadata_writes": [
        (1, A, "meta.json", b"one", at(1)), (2, A, "meta.json", b"three", at(3)), (3, A, "meta.json", b"two", at(2)),
        (4, B, "other.json", b"", at(1)),
    ],
    "catalog_metadata": [(A, "meta.json", b"old", at(0)), (B, "meta.json", b"b", at(0)), (C, "meta.json", b"c", at(0)), ("ghost", "m", b"g", at(0))],
    "catalog_files": [(A, "1.seg", False), (A, "2.seg", True), (A, "2.seg", False), (C, "9.seg", False), (B, None, False), ("ghost", "x", False)],
    "object_listing": [
        (f"idx-{A}/1.seg", 10, at(1), None), (f"idx-{A}/1.seg", 12, at(2), None), (f"idx-{A}/2.seg", 5, at(1), None),
        (f"idx-{A}/new.lock", 0, at(1), None), (f"idx-{C}/9.seg", 7, at(1), None), (f"idx-{A}/dir/", 0, at(1), None),
    ],
    "blob_chunks": [
        (1, A, "1.seg", 0, b"12345", at(3)), (2, A, "b.seg", 1, b"DEF", at(3)), (2, A, "b.seg", 0, b"ABC", at(3)),
        (2, A, "b.seg", 1, b"DEF", at(4)), (3, A, "2.seg", 1, b"no start", at(3)), (4, B, "p", 0, b"x", at(3)),
        (4, B, "q", 0, b"x", at(3)), (5, B, "q", 0, b"y", at(3)),
    ],
    "range_reads": [
        (1, A, "b.seg", 0, 4, at(1)), (2, A, "b.seg", 2, 6, at(1)), (3, A, "b.seg", 3, 3, at(2)), (4, A, "b.seg", 5, 7, at(30)),
        (5, A, "gone", 0, 1, at(1)), (6, A, "meta.json", 0, 1, at(1)), (7, C, "9.seg", 0, 7, at(1)), (8, A, "b.seg", None, 2, at(1)),
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("store")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=repr)


def test_snapshot_diff(spark, root):
    got = corpus_jobs.snapshot_diff(spark, root, at(5), at(9))
    assert found(got) == [(A, 1, "replaced", 10, 11)]


def test_intervals_against_plain_loops(spark):
    spans = [(1, 5), (1, 5), (2, 3), (5, 9), (8, 9), (20, 30), (21, 22), (22, 23), (29, 40)] * 3
    rows = [(i, "ab"[i % 2], s, e) for i, (s, e) in enumerate(spans)]
    table = spark.createDataFrame(rows, "id long, g string, s long, e long")
    plain = {i: sum(j != i and h == g and t < e and s < u for j, h, t, u in rows) for i, g, s, e in rows}
    assert {r.id: r.n_overlaps for r in overlap_counts(table, ["g"], ["id"], "s", "e").collect()} == plain
    covered = {g: len({x for _, h, s, e in rows if h == g for x in range(s, e)}) for g in "ab"}
    empty = table.limit(1).selectExpr("-1L AS id", "'a' AS g", "15L AS s", "15L AS e")
    got = newly_covered(table.union(empty), ["g"], ["id"], "s", "e").groupBy("g").sum("n_new").collect()
    assert {r[0]: r[1] for r in got} == covered
