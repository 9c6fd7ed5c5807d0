"""Phrases whose words stand together more often than their parts suggest.

All phrases up to a given length are counted in the suffix tree of the corpus: its leaves are the word
sequences that start at each word, cut off after that length, and a phrase occurs as often as there are
leaves below it. The tree is built in parts that fit in memory, as ERA does. First the
suffixes below each word are counted. Words with more suffixes than fit in one part are extended by
their next word, and counted again. All prefixes found this way are dealt into groups, and each
group's subtree is built by a task of its own: sorted suffixes, whose common prefixes are the nodes.

A task sends each prefix once for each chunk of text, with all that follows it there. Nodes above a prefix that was extended are counted in
several groups, and these counts are added at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkstone.llm.tables import documents, saved
from inkstone.llm.word_arrays import chunks, mixed, words_of

# Arrays of about 30 times this size are held at once.
CHUNK_BYTES = 6 << 20
# Suffixes in a subtree, about 100 bytes each in its task.
GROUP_SUFFIXES = 250_000
ENDS_WORD = np.isin(np.arange(256), list(b" \t.,;:!?\n\x0b\x0c\r"))
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


class Suffixes:
    """Words of a batch of texts, as numbers of ``vocabulary``, and what follows each of them.

    ``after[d]`` is one more than the number of the word ``d`` places on, or 0 beyond the end of the piece.
    """

    def __init__(self, batch: pa.RecordBatch, length: int):
        texts = pc.ascii_lower(batch.column("text")).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~ENDS_WORD[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = pa.py_buffer(data[inside[1:-1]].tobytes())
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), letters).dictionary_encode()
        self.vocabulary = words.dictionary.cast(pa.string())
        codes = words.indices.to_numpy().astype(np.int64) + 1
        breaks = first[:-1].astype(np.int32)
        breaks[1:] += ENDS_PIECE[data][:-1]
        piece = np.cumsum(breaks, dtype=np.int32)[starts]
        self.after = [codes]
        for d in range(1, length):
            follows = np.zeros_like(codes)
            follows[:-d] = np.where(piece[d:] == piece[:-d], codes[d:], 0)
            self.after.append(follows)
        langs = batch.column("lang").dictionary_encode()
        row = np.searchsorted(offsets, starts, "right") - 1
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[row].astype(np.int64)
        self.hashes = np.concatenate([np.zeros(1, np.uint64), words_of(self.vocabulary).hashes])

    def prefixes(self, at: np.ndarray | slice = slice(None)) -> Iterator[np.ndarray]:
        """Hashes of the first word of each suffix, of the first two, and so on; they only choose a group."""
        seeds = np.array([hash_of(x) for x in self.langs.to_pylist()], np.uint64)
        prefix = seeds[self.lang[at]] if len(seeds) else np.zeros(0, np.uint64)
        for follows in self.after:
            prefix = mixed(prefix, 1) + self.hashes[follows[at]]
            yield mixed(prefix, 2).view(np.int64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each different suffix first stands in sorted order, and how many there are of it."""
        key, size = self.lang, max(1, len(self.langs))
        for follows in self.after:
            if size * (len(self.vocabulary) + 1) >= 2**63:
                values, key = np.unique(key, return_inverse=True)
                size = len(values)
            key, size = key * (len(self.vocabulary) + 1) + follows, size * (len(self.vocabulary) + 1)
        order = np.argsort(key)
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        return order[new], np.diff(new, append=len(order))


def hash_of(text: str) -> int:
    return int.from_bytes(text.encode()[:64].ljust(8, b"\0"), "little") % (2**61 - 1)


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _prefix_counts(batch: pa.RecordBatch, length: int, full: list[np.ndarray]) -> pa.RecordBatch:
    """How many suffixes start with each prefix one word longer than those in ``full``."""
    here: slice | np.ndarray = slice(None)
    for prefix, extended in zip(Suffixes(batch, length).prefixes(), [*full, None]):
        prefix = prefix[here]
        if extended is not None:
            inside = np.flatnonzero(is_in(prefix, extended))
            here = inside if isinstance(here, slice) else here[inside]
    values, n = np.unique(prefix, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["prefix", "n"])


def _seen_subtrees(batch: pa.RecordBatch, length: int, full: list[np.ndarray], groups: int) -> pa.RecordBatch:
    """What follows each prefix, with counts. The last digit of a group is the number of words in its prefixes."""
    suffixes = Suffixes(batch, length)
    at, n = suffixes.distinct()
    group, words = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for size, (prefix, extended) in enumerate(zip_longest(suffixes.prefixes(at), full, fillvalue=np.zeros(0, np.int64)), 1):
        ends = (words == 0) & ~is_in(prefix, extended)
        group[ends], words[ends] = prefix[ends] % groups * 10 + size, size
    # A row starts where the language or one of the words in the prefix changes.
    lang = suffixes.lang[at]
    changes, starts = np.diff(lang, prepend=-1) != 0, np.zeros(len(at), bool)
    heads, tails = [], []
    for size, follows in enumerate(suffixes.after, 1):
        word = follows[at]
        changes = changes | (np.diff(word, prepend=-1) != 0)
        starts |= changes & (words == size)
        for parts, absent in ((heads, size > words), (tails, size <= words)):
            parts.append(suffixes.vocabulary.take(pa.array(word - 1, mask=absent | (word == 0))))
    rows = np.flatnonzero(starts)
    bounds = pa.array(np.append(rows, len(at)), pa.int32())
    prefix = pc.binary_join_element_wise(*[p.take(pa.array(rows)) for p in heads], " ", null_handling="skip")
    # Each begins with a space, or is empty.
    tail = pc.binary_join_element_wise("", *tails, " ", null_handling="skip")
    tail = pc.binary_join(pa.ListArray.from_arrays(bounds, tail), "\n")
    counts = pa.ListArray.from_arrays(bounds, pa.array(n, pa.int32()))
    columns = [pa.array(group[rows]), suffixes.langs.take(pa.array(lang[rows])), prefix, tail, counts]
    return pa.RecordBatch.from_arrays(columns, ["grp", "lang", "prefix", "tails", "counts"])


def _by_chunk(count: Callable[..., pa.RecordBatch], *how):
    """Apply ``count`` to chunks of texts; its arrays are freed before the next chunk."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_BYTES):
            yield count(batch, *how)
            pa.default_memory_pool().release_unused()

    return rows


def _subtree(length: int, least: int):
    """Nodes of one group's subtree with their leaf totals."""

    def nodes(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        tails = pc.split_pattern(column["tails"], "\n")
        row = pc.list_parent_indices(tails)
        split = pc.split_pattern(pc.binary_join_element_wise(column["prefix"].take(row), tails.flatten(), ""), " ")
        words = split.flatten().dictionary_encode()
        langs = column["lang"].take(row).dictionary_encode()
        bounds = split.offsets.to_numpy().astype(np.int64)
        sizes = np.diff(bounds)
        path = np.full((length + 1, len(sizes)), -1, np.int64)
        path[0] = langs.indices.to_numpy()
        for d in range(length):
            path[d + 1, sizes > d] = words.indices.to_numpy()[bounds[:-1][sizes > d] - bounds[0] + d]
        order = np.lexsort(path[::-1])
        path, leaves = path[:, order], column["counts"].flatten().to_numpy()[order].astype(np.int64)
        prefix = column["grp"][0].as_py() % 10
        new, out = np.zeros(len(order), bool), []
        new[0] = True
        for d in range(length + 1):
            new[1:] |= path[d, 1:] != path[d, :-1]
            heads = np.flatnonzero(new)
            total = np.add.reduceat(leaves, heads)
            # Nodes above the prefix have leaves in other groups too.
            wanted = (path[d, heads] >= 0) & ((total >= least) | (d < prefix))
            heads, total = heads[wanted], total[wanted]
            parts = [words.dictionary.take(pa.array(path[i, heads])) for i in range(1, d + 1)]
            phrase = pc.binary_join_element_wise(*parts, " ") if d else pa.array([""] * len(heads), pa.string())
            lang = langs.dictionary.take(pa.array(path[0, heads]))
            columns = [lang, phrase, pa.array(np.full(len(heads), d)), pa.array(total)]
            out.append(pa.table(columns, names=["lang", "phrase", "words", "f"]))
        return pa.concat_tables(out)

    return nodes


def phrase_counts(docs: DataFrame, length: int = 3, least: int = 10, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """How often each phrase of up to ``length`` words occurs within a piece of text, if at least ``least`` times.

    Pieces end at ``.,;:!?`` and line breaks. A-Z count as a-z. Languages are counted apart; null is
    ``und``. Returns a written table of ``lang``, ``phrase``, ``words`` and ``f``. Rows with no words hold the
    number of all words of a language. Repeated rows count each time; null texts are empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    full: list[np.ndarray] = []
    total = 0
    while len(full) < length - 1:
        counts = texts.mapInArrow(_by_chunk(_prefix_counts, len(full) + 1, full), "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
        # At most one prefix for each ``group_suffixes`` words.
        large = F.collect_list(F.when(F.col("n") > group_suffixes, F.col("prefix")))
        words, found = counts.agg(F.sum("n"), large).first()
        total = total or words or 0
        if not found:
            break
        full.append(np.sort(np.array(found, np.int64)))
    groups = 1 + 2 * total // group_suffixes
    columns = "grp long, lang string, prefix string, tails string, counts array<int>"
    suffixes = texts.mapInArrow(_by_chunk(_seen_subtrees, length, full, groups), columns)
    nodes = suffixes.groupBy("grp").applyInArrow(_subtree(length, least), "lang string, phrase string, words long, f long")
    counts = nodes.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return saved(counts.where((F.col("f") >= least) | (F.col("words") == 0)), "phrase-counts")


def collocations(counts: DataFrame, top: int = 2000, held_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance has it.

    ``counts`` are ``phrase_counts``. A phrase that occurs ``a`` times is cut in two parts, which occur ``l``
    and ``r`` times; its score is the lowest ``1000000 * a * a / (l * r)`` of all cuts, rounded down. Phrases are
    left out if a longer phrase around them makes up ``held_percent`` of their occurrences.
    """
    phrases = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', int(k))"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(n)), ["lang", side])
    exact = {x: F.col(x).cast("decimal(15,0)") for x in "alr"}
    cuts = cuts.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", exact["l"] * exact["r"])
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))

    # All shorter phrases of two words or more in each phrase.
    inner = phrases.where("words > 2").withColumn("m", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("last", F.explode(F.expr("sequence(m, words)")))
    part = F.expr("substring_index(substring_index(phrase, ' ', int(last)), ' ', int(-m))")
    around = inner.groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("around"))
    free = F.col("around").isNull() | (100 * F.col("around") < held_percent * F.col("a"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(phrase_counts(documents(spark, tables_dir)))
