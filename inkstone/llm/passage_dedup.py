"""Removal of passages that occur more than once anywhere in the corpus.

A passage is a window of consecutive words. Grouping all windows would shuffle one row for each
word of the corpus, so a count-min sketch comes first. Each window is counted under its anchor: of
the short phrases inside it, the one with the smallest hash. Neighbouring windows share anchors, so
there are few of them, and wherever a window occurs its anchor occurs too: an anchor's count is
never below the count of any of its windows. Every task sums its own part of the sketch, and the
parts are merged. The sketch is a table whose width follows the number of anchors.

Windows whose anchor may be repeated are then grouped exactly, by 128-bit hashes. Repeats inside a
task are settled there, so a passage found everywhere costs one row for each task, not one for each
occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkstone.llm.tables import documents, join_rows, keyed, saved
from inkstone.llm.word_arrays import Words, chunks, lists, mixed, range_hashes, words_of

ANCHOR_WORDS = 8
GROUP_WINDOWS = 1_000_000
CANDIDATES = "a long, b long, row long, start int, length int, n int"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of each window, and the places where an anchor stands."""
    phrase = min(ANCHOR_WORDS, size)
    inside = size - phrase + 1
    starts, _ = words.windows(size, 3)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return starts, none.astype(np.uint64), none
    # Phrases that cross the end of a text lie in no window.
    at = np.arange(len(words.hashes) - phrase + 1)
    phrases = range_hashes(mixed(words.hashes, 3), at, at + phrase)
    anchors = _sliding(phrases, inside, np.minimum)[starts]
    highest = np.zeros(len(phrases) + inside - 1, np.uint64)
    highest[starts + inside - 1] = anchors
    # A phrase is an anchor if it is the smallest of at least one window around it.
    held = _sliding(highest, inside, np.maximum)
    return starts, anchors, np.flatnonzero(held == phrases)


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = words_of(batch.column("text"))
            _, _, places = window_anchors(words, size)
            values = range_hashes(mixed(words.hashes, 3), places, places + min(ANCHOR_WORDS, size))
            columns = [batch.column("doc_id"), batch.column("text_hash"), lists(values, np.searchsorted(places, words.bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "anchors"])

    return rows


def maybe_repeated(anchors: DataFrame) -> DataFrame:
    """Anchors that a count-min sketch of two rows estimates at two occurrences or more."""
    width = max(1024, 8 * anchors.count())
    cell = [F.pmod("anchor", F.lit(width)), F.pmod(F.xxhash64("anchor"), F.lit(width))]
    for row in cell:
        sketch = anchors.groupBy(row.alias("cell")).agg(F.count("*").alias("estimate"))
        full = saved(sketch.where("estimate > 1").select("cell"), "passage-sketch")
        # Written, as both the next row and the result read it.
        anchors = saved(anchors.join(full, row == full["cell"], "left_semi"), "passage-anchors")
    return anchors


def _candidate_rows(size: int):
    """Windows with an anchor that may be repeated, grouped as far as a task can see."""

    def settle(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b, row, start = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(a, kind="stable")
        new = np.ones(len(a), bool)
        new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        group = np.cumsum(new) - 1
        count = np.bincount(group)
        single = order[count[group] == 1]
        heads = order[new & (count[group] > 1)]
        sure = np.sort(order[count[group] > 1])
        # Neighbouring windows that are surely repeated make one stretch.
        begins = np.ones(len(sure), bool)
        if len(sure):
            p, q = sure[1:], sure[:-1]
            begins[1:] = (p != q + 1) | (start[p] != start[q] + 1) | (row[p] != row[q])
        firsts = sure[begins]
        runs = np.diff(np.append(np.flatnonzero(begins), len(sure)))
        ones = lambda n, value: np.full(n, value, np.int32)
        own = mixed((row[firsts] << 20).view(np.uint64) + start[firsts].astype(np.uint64)).view(np.int64)
        absent = np.concatenate([np.zeros(len(single), bool), np.ones(len(heads), bool), np.zeros(len(firsts), bool)])
        rows = np.concatenate([single, heads, firsts])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([a[single], a[heads], own])),
                pa.array(np.concatenate([b[single], b[heads], ~own])),
                pa.array(row[rows]),
                pa.array(start[rows].astype(np.int32), mask=absent),
                pa.array(np.concatenate([ones(len(single) + len(heads), size), (runs + size - 1).astype(np.int32)])),
                pa.array(np.concatenate([ones(len(single), 1), ones(len(heads) + len(firsts), 2)])),
            ],
            ["a", "b", "row", "start", "length", "n"],
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in chunks(batches):
            words = words_of(batch.column("text"))
            starts, anchors, _ = window_anchors(words, size)
            if not len(starts):
                continue
            listed = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            hit = np.flatnonzero(np.isin(anchors, listed))
            starts = starts[hit]
            text = np.searchsorted(words.bounds, starts, "right") - 1
            a, b = (range_hashes(mixed(words.hashes, salt), starts, starts + size).view(np.int64) for salt in (1, 2))
            found.append((a, b, batch.column("row").to_numpy()[text], starts - words.bounds[text]))
            held += len(starts)
            if held >= GROUP_WINDOWS:
                yield settle(found)
                found, held = [], 0
        if held:
            yield settle(found)

    return rows


def _rest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated stretches out of each text."""
    for batch in chunks(batches):
        sizes, removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_buffer().to_pybytes().split()
            sizes.append(len(words))
            if spans.is_valid and len(spans):
                start = spans.values.field("start").to_numpy()
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + spans.values.field("length").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words).decode())
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of words that also starts anywhere else.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``n_words``, ``n_removed``,
    ``kept_text`` (kept words joined by one space). All windows are judged on the texts as given, so
    no copy of a passage stays. Null and empty texts have no words; texts shorter than a window stay
    whole. Repeated rows are copies of each other.
    """
    texts = keyed(docs)
    found = texts.mapInArrow(_anchor_rows(window_words), "doc_id long, text_hash long, anchors array<long>")
    # A row number is shuffled with each window instead of the longer key.
    anchors = saved(found.withColumn("row", F.monotonically_increasing_id()), "passage-anchors")
    keys = anchors.select("row", "doc_id", "text_hash")
    listed = maybe_repeated(anchors.select("row", F.explode("anchors").alias("anchor")))
    listed = listed.groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    listed = listed.join(keys, "row").dropDuplicates(["doc_id", "text_hash"])
    candidates = join_rows(texts, listed, "inner").mapInArrow(_candidate_rows(window_words), CANDIDATES)
    same = Window.partitionBy("a", "b")
    repeated = candidates.withColumn("n", F.sum("n").over(same)).where("n > 1 and start is not null")
    spans = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("spans")).join(keys, "row").drop("row")
    rest = "doc_id long, text_hash long, n_words long, n_removed long, kept_text string"
    return join_rows(texts, spans, "left").mapInArrow(_rest_rows, rest)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeated passages, and the digest of what stays."""
    return drop_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
