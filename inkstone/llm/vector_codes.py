"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are scaled to whole numbers and cut into equal parts, and every part position has a codebook
of its own. Codebooks start as parts of given vectors and are then moved to the centre of the parts
nearest to them, a few times. All sums and comparisons are made with whole numbers, so the result does
not depend on how the rows are spread.

The nearest entry is found with a geometric near-neighbour access tree over the entries. A node holds
split points; every other entry belongs to the split nearest to it. For each pair of splits the node
stores the range of distances from the one to the entries of the other. A distance to a split then
rules out all subtrees whose range is farther from it than the best entry so far. Ranges are rounded
outwards and only strictly farther subtrees are left out, so entries at equal distance are all met.

Codebooks hold at most 256 entries a part, so they fit on the driver; vectors never go there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.tables import saved
from inkstone.sources.tables import table_path

SPLITS = 16
# Square roots of 64-bit numbers are off by less than this share.
SLACK = 1e-12


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """All distances between two sets of points; exact, as ``exact_kind`` leaves room for every term."""
    lengths = [np.einsum("ij,ij->i", x, x) for x in (points, entries)]
    return lengths[0][:, None] - 2 * (points @ entries.T) + lengths[1]


def exact_kind(largest: int, width: int) -> type:
    """The fastest number type that holds squared distances of parts with components up to ``largest``."""
    for kind, bits in ((np.float64, 53), (np.int64, 62)):
        if 4 * width * int(largest) ** 2 < 2**bits:
            return kind
    raise ValueError(f"components up to {largest} are too large for exact distances; use a smaller scale")


class EntryTree:
    """Nearest of some entries; of equally near ones the first."""

    def __init__(self, entries: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(entries)) if rows is None else rows
        points, picked = entries[rows], [0]
        squares = squared_distances(points, points)
        while len(picked) < min(SPLITS, len(rows)):
            # The next split is the entry farthest from all splits so far.
            far = squares[picked].min(0)
            far[picked] = -1
            picked.append(int(np.argmax(far)))
        picked = np.sort(picked)
        owner = squares[picked].argmin(0)
        owner[picked] = np.arange(len(picked))
        distance = np.sqrt(squares[picked])
        members = [owner == j for j in range(len(picked))]
        self.low = np.array([distance[:, m].min(1) for m in members]) * (1 - SLACK)
        self.high = np.array([distance[:, m].max(1) for m in members]) * (1 + SLACK)
        self.numbers, self.splits = rows[picked], points[picked]
        inner = np.ones(len(rows), bool)
        inner[picked] = False
        self.subtrees = {j: EntryTree(entries, rows[m & inner]) for j, m in enumerate(members) if (m & inner).any()}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, and its squared distance."""
        number, best = np.zeros(len(points), np.int64), np.full(len(points), 2.0**62).astype(points.dtype)
        self._search(points, np.arange(len(points)), number, best)
        return number, best.astype(np.int64)

    def _search(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, best: np.ndarray) -> None:
        squares = squared_distances(points[rows], self.splits)
        closest = squares.argmin(1)
        square, found = squares[np.arange(len(rows)), closest], self.numbers[closest]
        closer = (square < best[rows]) | ((square == best[rows]) & (found < number[rows]))
        best[rows[closer]], number[rows[closer]] = square[closer], found[closer]
        distance = np.sqrt(squares)
        nearer, farther = distance * (1 - SLACK), distance * (1 + SLACK)
        # First the subtree of the closest split, which is likely to lower the best distance.
        for first in (True, False):
            for j, subtree in self.subtrees.items():
                at = np.flatnonzero((closest == j) == first)
                reach = np.sqrt(best[rows[at]])[:, None] * (1 + SLACK)
                near = (self.low[j] <= farther[at] + reach) & (self.high[j] >= nearer[at] - reach)
                at = at[near.all(1)]
                if len(at):
                    subtree._search(points, rows[at], number, best)


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The column ``vector`` as an array of (part, row, component)."""
    values = batch.column("vector").flatten().to_numpy().astype(books.dtype)
    return values.reshape(batch.num_rows, len(books), -1).transpose(1, 0, 2)


def _sum_rows(books: np.ndarray):
    """Number and sum of the parts nearest to each entry, over all rows of a task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books if len(book)]
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch, books) if batch.num_rows else ()):
                entry, _ = trees[part].nearest(points)
                count[part] += np.bincount(entry, minlength=books.shape[1])
                np.add.at(total[part], entry, points.astype(np.int64))
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        names = ["part", "entry", "n", *[f"s{i}" for i in range(books.shape[2])]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return rows


def _code_rows(books: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books if len(book)]
        for batch in batches:
            if batch.num_rows:
                found = [tree.nearest(points) for tree, points in zip(trees, _parts(batch, books))]
                codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary())]
                columns.append(pa.array(sum(square for _, square in found)))
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return rows


def whole_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``, as a written table.

    Rows whose vector is null, empty, or holds a null, a NaN or an infinite number are left out, and
    so are vectors of another length than that of the smallest ``vec_id`` (nulls last).
    """

    def unfit(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    numbers = F.col(column).cast("array<double>")
    rows = vectors.select("vec_id", "label", numbers.alias("vector")).where("size(vector) > 0").where(~F.exists("vector", unfit))
    whole = saved(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))), "vectors")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector")).first()
    return whole.where(F.size("vector") == first[0]) if first else whole


def learned_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks of all ``whole_vectors``, as an array of (part, entry, component).

    They start as the vectors with the smallest ids. Each round moves every entry to the mean, rounded
    down, of the parts nearest to it; entries without parts stay. Repeated rows count each time.
    """
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest is None:
        return np.zeros((parts, 0, 0), np.int64)
    starts = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    width, rest = divmod(len(starts[0]["vector"]), parts)
    if rest:
        raise ValueError(f"vectors of {len(starts[0]['vector'])} components cannot be cut into {parts} equal parts")
    books = np.array([r["vector"] for r in starts], exact_kind(largest, width))
    books = np.ascontiguousarray(books.reshape(len(books), parts, width).transpose(1, 0, 2))
    names = ["n", *[f"s{i}" for i in range(books.shape[2])]]
    schema = ", ".join(f"{name} long" for name in ["part", "entry", *names])
    for _ in range(rounds):
        sums = whole.select("vector").mapInArrow(_sum_rows(books), schema)
        for r in sums.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names]).collect():
            books[r["part"], r["entry"]] = np.array(r[3:], np.int64) // r["n"]
    return books


def vector_codes(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte a part) and ``error``, the squared distance to what the code stands for."""
    kinds = dict(whole.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    return whole.mapInArrow(_code_rows(books), schema)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all with the same label."""
    whole = whole_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    books = learned_codebooks(whole)
    codes = saved(vector_codes(whole, books), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
