"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from inkstone.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, length, least, top):
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, length + 1) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    held = set()
    for (lang, *words), a in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                if 100 * a >= 50 * f[part]:
                    held.add(part)
    found = []
    for (lang, *words), a in phrases.items():
        if (lang, *words) not in held:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])], k) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    words = ["the", "The", "of", "New", "york", "état", "É", "a-b", "日本", "x\x1cy", " ", "ﬁ"]
    text = lambda: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for _ in range(60))
    rows = [(i, text(), rnd.choice(["en", "en", "de", None, "und", "a b"])) for i in range(150)]
    return [*rows, *rows[:9], (500, None, "en"), (501, "", "en"), (502, " ", "xx"), (None, "the " * 20_000, "de")]


@pytest.mark.parametrize("length, group_suffixes", [(3, 500_000), (3, 300), (4, 1000)])
def test_collocations_equal_plain_counting(spark, rows, length, group_suffixes):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, phrase string, n int")
    counts = collocations.phrase_counts(table.repartition(4), length, 5, group_suffixes)
    got = [tuple(r) for r in collocations.collocations(counts, top=40).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, length, 5, 40))


def test_scores_beyond_64_bits_and_empty_tables(spark):
    big = 3_000_000_000_000
    counts = [("en", "", 0, 9 * big), ("en", "a", 1, 2 * big), ("en", "b", 1, big + 1), ("en", "a b", 2, big)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words long, f long")
    assert [r.score for r in collocations.collocations(table).collect()] == [10**6 * big * big // (2 * big * (big + 1))]
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(collocations.phrase_counts(none)).count() == 0
