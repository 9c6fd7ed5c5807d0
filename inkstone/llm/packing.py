"""Packing tokenized documents into sequences of a fixed length.

Only lengths matter for packing, and there are no more of them than the capacity, so the whole
instance is a table of counts by length. It is solved on the driver, at a cost that does not depend
on the number of documents, in two steps. The Martello-Toth reduction first fixes sets that dominate
every other set with the same document: two lengths that fill a sequence, or the largest partner
where only one fits. Best fit then places the rest, longest first. The solution says which ranks of
each length go where; ranks and places are worked out in parallel.
"""

from __future__ import annotations

import bisect
import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkstone.llm.tables import documents, keyed, saved
from inkstone.llm.word_arrays import chunks

CAPACITY = 4096
END_ID = 1
# About 200 bytes each.
CACHED_WORDS = 1_000_000
# Python takes these for white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")


@dataclass
class Plan:
    """Places as rows of (length, first rank, pieces per sequence, sequences, first sequence, offset)."""

    capacity: int
    sequences: int = 0
    places: list[tuple[int, ...]] = field(default_factory=list)
    ranks: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, each: int, count: int, first: int, offset: int) -> None:
        self.places.append((length, self.ranks[length], each, count, first, offset))
        self.ranks[length] += each * count


def fix_dominant_sets(counts: dict[int, int], plan: Plan) -> None:
    """Martello-Toth reduction: place and remove documents whose best company is certain."""
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            room = plan.capacity - length
            counts[length] -= 1
            sizes = sorted(s for s, n in counts.items() if n)
            counts[length] += 1
            fitting = bisect.bisect_right(sizes, room)
            if not fitting:
                number = 1 if 2 * length <= plan.capacity else counts[length]
                plan.place(length, 1, number, plan.open(number), 0)
                counts[length] -= number
                continue
            partner = sizes[fitting - 1]
            smallest = [s for s in sizes[:2] for _ in range(min(2, counts[s] - (s == length)))][:2]
            if partner != room and (len(smallest) < 2 or sum(smallest) <= room):
                if len(smallest) == 2:
                    break
            number = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            first = plan.open(number)
            for size, offset in ((length, 0), (partner, length)):
                plan.place(size, 1, number, first, offset)
                counts[size] -= number


def best_fit(counts: dict[int, int], plan: Plan) -> None:
    """Place the rest, longest first, each where the least room is left; equal sequences together."""
    rooms: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if not groups[room]:
                bisect.insort(rooms, room)
            groups[room].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, count = plan.capacity, -(-left // (plan.capacity // length))
                first = plan.open(count)
            each = min(room // length, left)
            full = min(count, left // each)
            plan.place(length, each, full, first, plan.capacity - room)
            left -= each * full
            put(room - each * length, first, full)
            put(room, first + full, count - full)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    plan, left = Plan(capacity), dict(counts)
    fix_dominant_sets(left, plan)
    best_fit({s: n for s, n in left.items() if n}, plan)
    return plan


def split_words(text: str) -> list[str]:
    """Cut ``text`` only at characters that tokenizers drop as white space."""
    return WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordIds:
    """Token ids of words.

    Capitals, and marks after a letter or digit, do not change the ids of the rest of a word. Only
    special tokens, such as ``<|endoftext|>``, must be written exactly.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, self.encoder = tokenizer, None
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        stem = word.rstrip(".,;:!?")
        # Some letters are normalized to a letter and a mark, and the marks after them join that one.
        if not stem or not unicodedata.normalize("NFC", stem[-1]).lower()[-1].isalnum():
            stem = word
        return stem.lower() if stem.isascii() and "<|" not in stem else stem, word[len(stem) :]

    def learn(self, texts: list[list[str]]) -> dict[str, bytes]:
        """Ids of all words of ``texts``, as little-endian 32-bit numbers."""
        if self.encoder is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.encoder = Tokenizer.from_str(self.tokenizer)
            suffix = getattr(self.encoder.model, "end_of_word_suffix", None)
            self.word_end = np.zeros(self.encoder.get_vocab_size() + 1, bool)
            if suffix:
                self.word_end[[i for token, i in self.encoder.get_vocab().items() if token.endswith(suffix)]] = True
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.stems) > CACHED_WORDS:
            self.stems.clear()
        new = {w: self.parts(w) for w in {w for words in texts for w in words} - self.words.keys()}
        stems = {s for pair in new.values() for s in pair if s not in self.stems}
        plain = [s for s in stems if s.isalpha()]
        for at in range(0, len(plain), 5000):
            # Many words at once: the last token of each is marked as the end of a word.
            part = plain[at : at + 5000]
            ids = np.array(self.encoder.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(part):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                self.stems.update((s, data[i:j]) for s, i, j in zip(part, [0, *ends], ends))
        rest = [s for s in stems if s not in self.stems]
        for stem, found in zip(rest, self.encoder.encode_batch_fast(rest, add_special_tokens=False)):
            self.stems[stem] = np.array(found.ids, "<u4").tobytes()
        self.words.update((w, self.stems[a] + self.stems[b]) for w, (a, b) in new.items())
        return self.words


def _piece_rows(shared, capacity: int):
    """Tokenize and cut each text; words are looked up, and only new ones tokenized.

    ``shared`` is a broadcast dictionary, so the words in it serve all tasks of a Python worker.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "ids" not in shared.value:
            shared.value["ids"] = WordIds(shared.value["tokenizer"])
        for batch in chunks(batches):
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            known = shared.value["ids"].learn(texts)
            out = []
            for i, words in enumerate(texts):
                ids = b"".join([known[w] for w in words]) + np.array([END_ID], "<u4").tobytes()
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    out.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part), part))
            i, piece, start, length, crc, ids = zip(*out)
            columns = [batch.column(c).take(pa.array(i)) for c in ("doc_id", "text_hash")]
            columns += [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "piece", "start", "length", "ids_crc32", "ids"])

    return rows


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each text and an end id, in pieces of ``capacity`` ids; the last may be shorter.

    ``ids`` are little-endian 32-bit numbers. The tokenizer must drop white space and
    capitals, and must split letters from marks. Its special tokens must have the form ``<|name|>``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})
    columns = "doc_id long, text_hash long, piece int, start long, length long, ids_crc32 long, ids binary"
    return keyed(docs).mapInArrow(_piece_rows(shared, capacity), columns)


def _place_rows(plan: Plan):
    places = np.array(sorted(plan.places), np.int64).reshape(-1, 6)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Length and first rank in one sorted number.
        keys = places[:, 0].astype(np.float64) * 2.0**40 + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = places[np.searchsorted(keys, length * 2.0**40 + rank, "right") - 1]
            within = rank - found[:, 1]
            sequence, place = found[:, 4] + within // found[:, 2], found[:, 5] + within % found[:, 2] * length
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` must be a written table with ``doc_id``, ``text_hash`` and ``piece``. All pieces get a
    place; repeated rows get a place each. No rows give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    # Pieces of one length are ranked in shares, so that a common length is spread over tasks.
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "text_hash", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shared.groupBy("length", "share").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "text_hash", "piece")
    ranked = shared.withColumn("rank", F.row_number().over(inside) - 1).join(firsts.drop("count"), ["length", "share"])
    ranked = ranked.select(*pieces.columns, (F.col("first") + F.col("rank")).alias("rank"))
    kinds = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(_place_rows(plan), f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes. Null and empty texts consist of the end id.

    Token ids themselves are in ``token_pieces``, in the same order.
    """
    return pack(saved(token_pieces(docs, tokenizer_path, capacity).drop("ids"), "token-pieces"), capacity)


def training_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(documents(spark, tables_dir), path).drop("text_hash")
