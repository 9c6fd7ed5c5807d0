"""The whole pipeline on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_copies_and_benchmark_text_and_pack_the_rest(spark, tmp_path):
    rnd = random.Random(6)
    prose = lambda n: " ".join("".join(rnd.choices(["ba", "lo", "mi", "re", "tu", "so"], k=rnd.randint(2, 4))) for _ in range(n))
    texts = {i: prose(120) for i in range(40)}
    item = prose(30)
    texts |= {50: texts[3], 51: texts[4] + " end", 52: f"{prose(20)} {item} {prose(20)}", 53: None, 54: ""}
    rows = [(i, t, "en", "web", 1, "extra") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame([(i, 1, 0) for i in texts if i < 50], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = documents
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "corpus")
        assert docs.columns == documents.columns
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert len(kept["quality classifier"] & set(range(40))) >= 36
    after = kept["exact dedup"]
    assert 3 not in after or 50 not in after
    assert len({4, 51} & kept["near-duplicate removal"]) <= 1
    assert 52 not in kept["benchmark decontamination"]
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").collect()} == kept["benchmark decontamination"]
