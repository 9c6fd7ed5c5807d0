"""Interpolated modified Kneser-Ney models over the bytes of texts, counted and looked up in shards.

A model predicts each byte of a text from the four before it. Byte n-grams need no word list, know
every language, and fit in one 64-bit number, so counting and lookup are array operations.

Counts and probabilities are tables spread over the cluster by n-gram, and all n-grams of all texts
take part. Documents are laid out in blocks of a few megabytes, in a table bucketed by block, so that
texts never move again: which of them a model learns from, and the probabilities of their n-grams,
are joined to the blocks. An n-gram has at most 256 successors and predecessors, so no group is large.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.tables import bucketed, saved
from inkstone.llm.word_arrays import chunks

ORDER = 5
BLOCK_BYTES = 16 << 20
_START = b"\n" * (ORDER - 1)
_DOCUMENT = "doc_id long, text_hash long, lang string"


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, and where each text begins."""
    joined = b"".join([_START + t.as_buffer().to_pybytes() for t in texts])
    data = np.frombuffer(joined, np.uint8).astype(np.int64)
    lengths = np.array([len(t.as_buffer()) for t in texts], np.int64)
    grams = data[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= data[ORDER - 1 - back : len(data) - back] << (8 * back)
    # Leave out the n-grams that end in the padding before each later text.
    ends = np.cumsum(lengths + ORDER - 1)
    inside = np.ones(len(data), bool)
    inside[(ends - lengths)[:, None] - np.arange(1, ORDER)] = False
    return grams[inside[ORDER - 1 :]], np.concatenate([[0], np.cumsum(lengths)])


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks. Should two ever draw the same number, they are scored as one."""
    for batch in chunks(batches, BLOCK_BYTES):
        number = pa.array(np.full(batch.num_rows, uuid.uuid4().int >> 65))
        yield pa.RecordBatch.from_arrays([number, *batch.columns], ["block", *batch.schema.names])


def _count_rows(taught: list[str], whole: list[str]):
    """How often each n-gram of a block stands in the texts that each model learns from."""

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        grams, place = np.unique(rows[0], return_inverse=True)
        return np.stack([grams, *(np.bincount(place, x, len(grams)).astype(np.int64) for x in rows[1:])])

    def rows(texts: pa.Table, lessons: pa.Table) -> pa.Table:
        pupils = lessons.column("learned_id").to_numpy()
        learned = {m: pupils[lessons.column(m).to_numpy().astype(bool)] for m in taught}
        parts = []
        for batch in chunks(iter(texts.to_batches())):
            grams, bounds = grams_of(batch.column("text"))
            known, n = np.unique(grams, return_counts=True)
            ids, half = pc.fill_null(batch.column("doc_id"), 0).to_numpy(), batch.column("half").to_numpy()
            named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            counts = [known]
            for model in taught:
                for side in (0, 1):
                    learns = named & (half == side) & np.isin(ids, learned[model])
                    found, n_found = np.unique(grams[np.repeat(learns, np.diff(bounds))], return_counts=True)
                    counts.append(np.zeros(len(known), np.int64))
                    counts[-1][np.searchsorted(known, found)] = n_found
            parts.append(np.stack([*counts, *[n for _ in whole]]))
        columns = summed(parts) if len(parts) > 1 else parts[0]
        block = np.full(columns.shape[1], texts.column("block")[0].as_py())
        names = ["block", "gram", *_sides(taught), *whole]
        return pa.table([pa.array(c) for c in (block, *columns)], names=names)

    return rows


def _sides(taught: list[str]) -> list[str]:
    """Each taught model has two versions, one for each half of the documents it learns from."""
    return [f"{m}_{side}" for m in taught for side in (0, 1)]


def _discount(level: DataFrame, model: str) -> Column:
    """What is taken off each count of ``model``, from how many n-grams were counted 1 to 4 times."""
    tally = level.agg(*[F.count_if(F.col(model) == k) for k in (1, 2, 3, 4)]).first()
    tally = [n + 1e-9 for n in tally]
    base = tally[0] / (tally[0] + 2 * tally[1])
    found = [k - (k + 1) * base * tally[k] / tally[k - 1] for k in (1, 2, 3)]
    one, two, more = (float(np.clip(d, 0.1, top)) for d, top in zip(found, (0.95, 1.9, 2.9)))
    n = F.col(model)
    return F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)


def probabilities(counts: DataFrame, models: list[str]) -> DataFrame:
    """Probability of the last byte of each ``gram`` after the bytes before it, in a column for each model.

    ``counts`` has one row per n-gram, with its count in the text of each model; a count may be 0.
    Shorter n-grams are counted by how many different bytes stand before them.
    """
    levels = [saved(counts, "ngram-counts")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * order)) - 1)).alias("gram")
        seen = [F.count_if(F.col(m) > 0).alias(m) for m in models]
        levels.append(saved(levels[-1].groupBy(shorter).agg(*seen), "ngram-counts"))
    context = Window.partitionBy(F.shiftright("gram", 8))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        taken = {m: _discount(level, m) for m in models}
        if lower is None:
            level = level.withColumns({f"{m}_lower": F.lit(1 / 256) for m in models})
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * (order - 1))) - 1))
            level = level.withColumn("shorter", shorter).join(lower, "shorter")
        level = level.select(
            "gram", *models, *[f"{m}_lower" for m in models],
            *[F.sum(m).over(context).alias(f"{m}_total") for m in models],
            *[F.sum(taken[m]).over(context).alias(f"{m}_spare") for m in models],
        )
        mixed = {
            m: F.when(F.col(f"{m}_total") == 0, F.col(f"{m}_lower")).otherwise(
                (F.col(m) - taken[m] + F.col(f"{m}_spare") * F.col(f"{m}_lower")) / F.col(f"{m}_total")
            )
            for m in models
        }
        lower = level.select(F.col("gram").alias("shorter"), *[p.alias(f"{m}_lower") for m, p in mixed.items()])
    return lower.select(F.col("shorter").alias("gram"), *[F.col(f"{m}_lower").alias(m) for m in models])


def _loss_rows(taught: list[str], whole: list[str]):
    """Add up the bits of each text; taught models judge it by what they learned from the other half."""

    def rows(texts: pa.Table, known: pa.Table) -> pa.Table:
        grams = known.column("gram").to_numpy()
        order = np.argsort(grams)
        grams = grams[order]
        bits = {m: known.column(m).to_numpy()[order] for m in [*_sides(taught), *whole]}
        parts = []
        for batch in chunks(iter(texts.to_batches())):
            found, bounds = grams_of(batch.column("text"))
            place = np.searchsorted(grams, found)
            first = np.repeat(batch.column("half").to_numpy() == 0, np.diff(bounds))
            losses = [np.where(first, bits[f"{m}_1"][place], bits[f"{m}_0"][place]) for m in taught]
            losses += [bits[m][place] for m in whole]
            sums = [np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])[bounds] for x in losses]
            columns = [batch.column(c) for c in ("doc_id", "text_hash", "lang")]
            columns += [pa.array(np.diff(x)) for x in (bounds, *sums)]
            names = ["doc_id", "text_hash", "lang", "n_bytes", *taught, *whole]
            parts.append(pa.RecordBatch.from_arrays(columns, names))
        return pa.Table.from_batches(parts)

    return rows


def losses(docs: DataFrame, lessons: DataFrame, whole: tuple[str, ...] = ()) -> DataFrame:
    """Bits that each model needs for each text.

    ``lessons`` has one row per ``doc_id`` and a boolean column for each model, true where the model
    learns from that document. Documents fall into two halves by a hash of their id, and each is judged
    by what the model learned from the other half, so that no text is judged by a model that knows it.
    Models named in ``whole`` learn from all texts and judge all. Returns one row per row: ``doc_id``,
    ``text_hash``, ``lang``, ``n_bytes`` and a column for each model. A null text is empty.
    """
    taught, whole = [c for c in lessons.columns if c != "doc_id"], list(whole)
    models = [*_sides(taught), *whole]
    text, doc_id = F.coalesce(F.col("text"), F.lit("")), F.col("doc_id").cast("long")
    half = F.pmod(F.xxhash64(doc_id), F.lit(2)).cast("int")
    rows = docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"), "lang", half.alias("half"), text.alias("text"))
    blocks = bucketed(rows.mapInArrow(_block_rows, f"block long, {_DOCUMENT}, half int, text string"), "block", "text-blocks")

    places = blocks.select(F.col("block").alias("in_block"), F.col("doc_id").alias("learned_id")).distinct()
    pupils = places.join(lessons, places["learned_id"] == lessons["doc_id"]).select("in_block", "learned_id", *taught)
    counted = "block long, gram long, " + ", ".join(f"{m} long" for m in models)
    learning = blocks.select("block", "doc_id", "half", "text").groupBy("block").cogroup(pupils.groupBy("in_block"))
    counts = saved(learning.applyInArrow(_count_rows(taught, whole), counted), "block-ngrams")
    model = probabilities(counts.groupBy("gram").agg(*[F.sum(m).alias(m) for m in models]), models)
    bits = model.select("gram", *[(-F.log2(m)).cast("float").alias(m) for m in models])
    needed = counts.select("block", "gram").join(bits, "gram")
    scored = f"{_DOCUMENT}, n_bytes long, " + ", ".join(f"{m} double" for m in [*taught, *whole])
    return blocks.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_loss_rows(taught, whole), scored)


def good_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return good.select(F.col("doc_id").cast("long").alias("trusted_id")).distinct()
