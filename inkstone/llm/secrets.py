"""Secret scanning: known formats, and stretches of high entropy in candidate strings.

Three formats are always reported: an assignment to a name such as ``password`` or ``api_key``, an
access key id, and a long hexadecimal string. Besides, a window slides over every long string of
one character class, and its Shannon entropy is kept up to date from the character that enters and
the one that leaves. Windows above the threshold of the class join into one span, unless the string
is of a kind that is known to be harmless.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.tables import documents, keyed
from inkstone.llm.word_arrays import chunks

KINDS = ["assign", "access", "hex", "entropy"]
NAMES = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
WINDOW = 24
# Character classes with the bits per character from which a window counts as random. The first
# is above the entropy of decimal digits (3.32), the second above that of written words.
CLASSES = [(re.compile(r"[0-9A-Fa-f]{24,}"), 3.4), (re.compile(r"[A-Za-z0-9+/=_-]{24,}"), 4.05)]
# Strings that look random and are no secrets: UUIDs, tagged digests, placeholders.
ALLOWED = [
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:(sha|md)[0-9]+)[-=_].*",
    r"(?i:.*(example|placeholder|changeme|dummy|sample).*)",
]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_stretches(text: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``text`` with ``threshold`` bits per character or more."""
    part = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
    counts = Counter(text[:WINDOW])
    total = sum(part[n] for n in counts.values())
    first = last = None
    for at in range(len(text) - WINDOW + 1):
        if at:
            for char, step in ((text[at - 1], -1), (text[at + WINDOW - 1], 1)):
                total -= part[counts[char]]
                counts[char] += step
                total += part[counts[char]]
        if math.log2(WINDOW) - total / WINDOW >= threshold:
            if first is not None and at > last:
                yield first, last
                first = None
            first, last = at if first is None else first, at + WINDOW
    if first is not None:
        yield first, last


def find_secrets(text: str, allowed: list[re.Pattern]) -> list[tuple[str, int, int]]:
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(start, end) for _, start, end in spans]
    for pattern, threshold in CLASSES:
        for m in pattern.finditer(text):
            if any(p.fullmatch(m[0]) for p in allowed):
                continue
            for start, end in random_stretches(m[0], threshold):
                start, end = start + m.start(), end + m.start()
                if not any(a < end and start < b for a, b in known):
                    known.append((start, end))
                    spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _longest_run(data: np.ndarray, member: np.ndarray, cuts: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold a run of ``size`` bytes of a class; runs over a cut count for both sides."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], member[data], [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= size
    found = np.zeros(len(cuts) - 1, bool)
    for start, end in zip(starts[long], ends[long]):
        found[np.searchsorted(cuts, start, "right") - 1 : np.searchsorted(cuts, end, "left")] = True
    return found


def _secret_rows(allowed: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = [re.compile(p) for p in allowed]
        classes = np.zeros((2, 256), bool)
        classes[0, list(b"0123456789abcdef")] = True
        classes[1, [c for c in range(128) if re.match(r"[A-Za-z0-9+/=_-]", chr(c))]] = True
        for batch in chunks(batches):
            texts = [x.as_buffer().to_pybytes() for x in batch.column("text")]
            data = np.frombuffer(b"".join(texts), np.uint8)
            cuts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            look = _longest_run(data, classes[0], cuts, 16) | _longest_run(data, classes[1], cuts, WINDOW)
            spans = []
            for text, long in zip(texts, look):
                # Only texts that can hold a secret are searched. An access key may be shorter than a window.
                long = long or b"AKIA" in text
                low = b"" if long else text.lower()
                found = find_secrets(text.decode(), harmless) if long or any(n in low for n in NAMES) else []
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "spans"])

    return rows


def scan_secrets(docs: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Find secrets in each text.

    Returns one row per document row: ``doc_id``, ``text_hash`` and ``spans``, an array of (kind,
    start, end) in characters, end exclusive, sorted by start. ``allowed`` are patterns of whole
    strings that never count as random. Null and empty texts have no spans.
    """
    return keyed(docs).mapInArrow(_secret_rows(ALLOWED if allowed is None else allowed), f"doc_id long, text_hash long, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by format, a digest of these, and all spans."""
    found = scan_secrets(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )
