from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from inkstone.functions.scan import running_aggregate
from inkstone.functions.text import tokens, word_counts
from inkstone.operators import indexing, keyed
from inkstone.sources.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def test_tokens_lower_case_and_split_on_anything_but_letters_and_digits(spark):
    texts = [
        "Hello, WORLD!",
        "state-of-the-art x2",
        "  doubled  spaces\n\nand lines ",
        "Ünïcode ÉTÉ café",
        "ΛΟΓΟΣ λόγος",
        "日本語 テキスト",
        "?!...",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    pattern = re.compile(r"[^\W_]+")
    want = [pattern.findall(t.lower()) if t else [] for t in texts]
    assert got == want
    upper = [r[0] for r in df.select(tokens(F.upper("t"))).collect()]
    assert upper[:4] == got[:4]


def test_words_are_counted_without_a_shuffle(spark):
    lists = [["b", "a", "b", "é", "B"], ["x"], [], ["a"] * 300 + ["b", "a"], None]
    rows = [("i", 1, n, "body", words, len(words or [])) for n, words in enumerate(lists)]
    schema = "index_id string, commit_id long, doc_id long, field string, tokens array<string>, dl int"
    tok = spark.createDataFrame(rows, schema)
    got = [{c.term: c.tf for c in r[0] or []} for r in tok.orderBy("doc_id").select(word_counts("tokens")).collect()]
    assert got == [Counter(words or []) for words in lists]
    found = indexing.postings_from_tokens(tok)
    assert {(r.doc_id, r.term): r.tf for r in found.collect()} == {(n, t): c for n, x in enumerate(got) for t, c in x.items()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_running_aggregate_equals_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        rows.append((key, i, rnd.randint(-5, 9)))
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    aggs = {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}
    for blocks in (1, 16):
        out = running_aggregate(
            df, ["k"], ["pos"], aggs, include_current=False, blocks=blocks
        ).collect()
        got = {(r.k, r.pos): (r.s, r.m) for r in out}
        seen: dict[str, list[int]] = {}
        for k, pos, v in rows:
            prev = seen.setdefault(k, [])
            assert got[(k, pos)] == ((sum(prev), max(prev)) if prev else (None, None))
            prev.append(v)


def test_upsert_latest_is_idempotent_and_splits_compose(spark):
    export = spark.createDataFrame(
        [("a", "meta.json", b"old", T0), ("a", "meta.json", b"older", T0 - dt.timedelta(days=1)), ("b", "x", b"", T0)],
        INPUT_SCHEMAS["catalog_metadata"],
    )
    writes = spark.createDataFrame(
        [
            (1, "a", "meta.json", b"w1", T0 + dt.timedelta(hours=1)),
            (2, "a", "meta.json", b"w2", T0 + dt.timedelta(hours=1)),  # same time: higher seq wins
            (3, "a", "meta.json", b"late-but-old", T0),  # logged late, older: loses
            (4, "c", "Meta.json", b"", T0),  # empty content is a value
        ],
        INPUT_SCHEMAS["metadata_writes"],
    )

    def merged(w):
        return sorted(
            (r.index_id, r.path, bytes(r.content), r.source)
            for r in keyed.upsert_latest(export, w, ["index_id", "path"], ["content"], ["written_at", "write_seq"], ["updated_at", "content"]).collect()
        )

    once = merged(writes)
    assert once == [("a", "meta.json", b"w2", "log"), ("b", "x", b"", "export"), ("c", "Meta.json", b"", "log")]
    assert merged(writes.unionByName(writes)) == once
    part1 = writes.where("write_seq <= 2")
    part2 = writes.where("write_seq > 2")
    assert merged(part2.unionByName(part1)) == once


def test_register_new_adds_only_missing_ids_and_is_idempotent(spark):
    reg = spark.createDataFrame([("a", "t", T0)], INPUT_SCHEMAS["search_indexes"])
    used = spark.createDataFrame([("a",), ("A",), ("b",), ("b",)], "index_id string")
    first = keyed.register_new(reg, used)
    assert sorted((r.index_id, r.is_new) for r in first.collect()) == [("A", True), ("a", False), ("b", True)]
    again = keyed.register_new(first.drop("is_new"), used)
    assert again.where("is_new").count() == 0


def _chunks(spark, rows):
    return spark.createDataFrame(
        [(w, "ix", p, s, c, T0) for w, p, s, c in rows], INPUT_SCHEMAS["blob_chunks"]
    )
