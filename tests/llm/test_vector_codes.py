"""Vector codes against a plain search of all entries."""

from __future__ import annotations

import random

import numpy as np
import pytest

from inkstone.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, code int"


def plain_codes(rows, parts, entries, rounds):
    """Code, error and final codebooks, by comparing every part with every entry."""
    fit = lambda v: v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)
    kept = sorted((i is None, i or 0, [int(np.floor(1024 * np.float32(x))) for x in v]) for i, v in rows if fit(v))
    x = np.array([v for _, _, v in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, None] - books[None]) ** 2).sum(3)
        nearest = apart.argmin(1)
        for part in range(0 if last else parts):
            for entry in range(len(books)):
                near = x[nearest[:, part] == entry, part]
                if len(near):
                    books[entry, part] = near.sum(0) // len(near)
    codes = [(None if null else i, bytes(c.astype(np.uint8)), int(e)) for (null, i, _), c, e in zip(kept, nearest, apart.min(1).sum(1))]
    return codes, books.transpose(1, 0, 2)


@pytest.mark.parametrize("spread", [2, 1000])
def test_codes_equal_a_plain_search(spark, spread):
    rnd = random.Random(spread)
    # A small spread gives many equal distances.
    rows = [(i, [rnd.randint(-spread, spread) / 1024 for _ in range(8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(300)] + [(None, rows[1][1]), (5, rows[2][1]), (5, rows[2][1])]
    rows += [(-1, None), (-2, []), (-3, [None] * 8), (-4, [float("nan")] + [0.0] * 7), (-5, [float("inf")] * 8), (9000, [1.0])]
    table = spark.createDataFrame([(i, v, i and i % 3 or None, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    whole = vector_codes.whole_vectors(table)
    books = vector_codes.learned_codebooks(whole, parts=2, entries=100, rounds=3)
    want, plain_books = plain_codes(rows, 2, 100, 3)
    assert np.array_equal(books, plain_books)
    got = [(r.vec_id, bytes(r.code), r.error) for r in vector_codes.vector_codes(whole, books).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_large_components_and_empty_tables(spark):
    entries = np.array([[2**27, 0], [0, 2**27], [2**27, 1]], vector_codes.exact_kind(2**27, 2))
    number, square = vector_codes.EntryTree(entries).nearest(entries + np.array([0, 1]))
    assert number.tolist() == [2, 1, 2] and square.tolist() == [0, 1, 1]
    with pytest.raises(ValueError):
        vector_codes.exact_kind(2**40, 2)
    whole = vector_codes.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.vector_codes(whole, vector_codes.learned_codebooks(whole)).count() == 0
