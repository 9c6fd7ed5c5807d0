"""SentencePiece ids of whole texts, and the texts that these ids stand for.

Merging pairs one after another needs the whole text at once. This encoder reads it once, from left to
right, instead. The encoding of every prefix ends in exactly one token, and that token is kept for each
prefix. To find it, an automaton lists the vocabulary pieces that end at a position; the right one is the
piece that stays apart from the last token of the prefix before it, when both are merged side by side.
The ids are then read off backwards from the end of the text.

Two tokens stay apart if no merge ever joins them. The merges that make up each token are known, so it
is enough to replay those at the touching ends.

Texts are cut at characters that no merge can cross, such as the start of a word, and the ids of words
are remembered. Works with byte-pair models that have byte fallback and no user-defined symbols.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkstone.llm.tables import documents, keyed
from inkstone.llm.word_arrays import chunks

SPACE = "▁"
NEVER = float("-inf")
# Up to about 400 bytes each.
CACHED_WORDS = 500_000
CACHED_PAIRS = 2_000_000
LONGEST_CACHED = 64


class PieceEncoder:
    """Encodes texts with the vocabulary and scores of a serialized model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        numbers = range(self.model.get_piece_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in numbers]
        self.ids = {self.model.id_to_piece(i): i for i in numbers if not special[i]}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.model.is_byte, self.bytes)):
            raise ValueError("the model has no byte fallback")
        self.score = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.steps: dict[str, list[tuple[float, str, str]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[tuple[int, ...], str]] = {}
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merges(piece)[-1][1] == piece:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.parts = self._uncrossed()

    def _uncrossed(self) -> re.Pattern:
        """Matches the parts of a text that no merge joins: words with the spaces before them, single signs."""
        long = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in long):
            return re.compile(r"(?s).+")
        joined = set(chain.from_iterable(long))
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined))
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")

    def merges(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges within ``piece``: score of the next one, and the last and first part before it."""
        if piece not in self.steps:
            parts, steps = list(piece), []
            while True:
                scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = max(scores, default=NEVER)
                steps.append((best, parts[-1], parts[0]))
                if best == NEVER:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.steps[piece] = steps
        return self.steps[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges of two neighbours never join them; the best score goes first, then the leftmost."""
        known = self.apart.get((left, right))
        if known is None:
            before, after = self.merges(left), self.merges(right)
            i = j = 0
            while True:
                (next_left, last, _), (next_right, _, first) = before[i], after[j]
                across = self.score.get(last + first, NEVER)
                known = not (across > next_left and across >= next_right and across > NEVER)
                if not known or next_left == next_right == NEVER:
                    break
                if next_left >= next_right:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def tokens(self, text: str) -> list[str]:
        """The pieces of a normalized text; a character without a piece stands for itself."""
        # Last token of each prefix, by the length of the prefix.
        last = [""] * (len(text) + 1)
        for end, piece in self.pieces.iter(text):
            start = end + 1 - len(piece)
            if last[end + 1]:
                continue
            if start and not last[start]:
                self._fill(text, last, start)
            if not start or self.stay_apart(last[start], piece):
                last[end + 1] = piece
        self._fill(text, last, len(text))
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    @staticmethod
    def _fill(text: str, last: list[str], end: int) -> None:
        """Characters in which no piece ends are tokens of their own."""
        while end and not last[end]:
            last[end] = text[end - 1]
            end -= 1

    def word(self, part: str) -> tuple[tuple[int, ...], str]:
        """Ids of a part of a text, also as text."""
        found = self.words.get(part)
        if found is None:
            ids: list[int] = []
            for token in self.tokens(part):
                number = self.ids.get(token)
                ids += [number] if number is not None else [self.bytes[b] for b in token.encode()]
            found = tuple(ids), ",".join(map(str, ids))
            if len(part) <= LONGEST_CACHED:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                self.words[part] = found
        return found

    def encode(self, text: str) -> tuple[list[int], str]:
        """All ids of ``text``, also as decimal numbers joined by commas."""
        parts = [self.word(part) for part in self.parts.findall(self.model.normalize(text))]
        return list(chain.from_iterable(ids for ids, _ in parts)), ",".join([joined for _, joined in parts])


def _encoded_rows(shared):
    """``shared`` is a broadcast dictionary, so the encoder in it serves all tasks of a worker."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = PieceEncoder(shared.value["model"])
        encoder = shared.value["encoder"]
        for batch in chunks(batches):
            out = []
            for text in batch.column("text").to_pylist():
                ids, joined = encoder.encode(text)
                out.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), ids, encoder.model.decode(ids)))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.string())
            columns = [batch.column("doc_id"), batch.column("text_hash"), *map(pa.array, zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_tokens", "ids_sha256", "ids", "decoded"])

    return rows


def encoded_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``ids`` of each text without begin and end, and ``decoded``, the text that the ids stand for.

    One row for each row of ``docs``: ``doc_id``, ``text_hash``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas), ``ids`` and ``decoded``. Null and empty texts have no ids. ``model_path`` is
    read on the driver.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"model": file.read()})
    columns = "doc_id long, text_hash long, n_tokens long, ids_sha256 string, ids array<int>, decoded string"
    return keyed(docs).mapInArrow(_encoded_rows(shared), columns)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids of all documents and of the texts decoded from them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_pieces(documents(spark, tables_dir), path).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
