"""Piece ids and decoded texts against the ``sentencepiece`` library. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from inkstone.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return sentence_pieces.PieceEncoder(file.read())


def test_ids_equal_those_of_the_library(encoder):
    rnd, pieces = random.Random(4), list(encoder.ids)
    texts = [" " * n for n in range(40)] + ["▁ ▁x", "a\x00b", "<s> </s> <0x0A>", "x" * 3000, "日本語 é́ 🙂🙂\t12.5\r\n"]
    texts += ["".join(rnd.choices(pieces, k=rnd.randint(1, 9))).replace("▁", rnd.choice([" ", "▁", ""])) for _ in range(5000)]
    texts += ["".join(rnd.choices("  abdeinrst\n.,1é日", k=rnd.randint(1, 25))) for _ in range(5000)]
    assert [encoder.encode(t)[0] for t in texts] == encoder.model.encode(texts)
    # Whole texts, without cuts at words.
    assert [[encoder.ids.get(t, -1) for t in encoder.tokens("▁the▁house▁▁and▁a▁mouse")]] == encoder.model.encode(["the house  and a mouse"])


def test_tables_with_odd_rows(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", " ", "one two", "one two", "The  end.\n\n1984", "word " * 20_000]
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    got = sentence_pieces.encoded_pieces(table.repartition(2), MODEL).collect()
    want = []
    for i, text, _, _ in rows:
        ids = model.encode(text or "")
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        want.append((i, len(ids), digest, ids, model.decode(ids)))
    assert sorted(((r.doc_id, *r[2:]) for r in got), key=repr) == sorted(want, key=repr)
    assert sentence_pieces.encoded_pieces(table.limit(0), MODEL).count() == 0
