"""Line deduplication with levelled sorted runs of line hashes.

Documents are taken in batches, newest first. A batch joins its line hashes to the runs written
so far: hashes that no run holds are new, and the newest document of this batch is the one that
keeps the line; hashes already known only add to the count. The result is written as a run of its
own. Once a level holds ``fan_out`` runs, they are merged into one run of the next level, so a new
batch reads few runs however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.tables import SPACES, ascii_lower, documents, join_rows, keyed, saved

HASH = ["a", "b"]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Position and 128-bit hash of each line whose key has ``min_chars`` characters or more.

    The key is the line without white space at its ends, A-Z lower-cased.
    """
    lines = keyed(docs).select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.withColumn("line", F.trim("line", F.lit(SPACES))).where(F.length("line") >= min_chars)
    key = ascii_lower(F.col("line"))
    return keys.select("doc_id", "text_hash", "pos", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


class LineRuns:
    """The runs written so far: rows of (hash, number of documents, document that keeps the line)."""

    def __init__(self, fan_out: int = 3):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, hashes: DataFrame) -> None:
        """Add a batch of documents that are all older than those added before."""
        own = (
            hashes.select("doc_id", "text_hash", *HASH).distinct()
            .groupBy(*HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        )
        known = self.all()
        if known is not None:
            known = known.select(*HASH)
            again = own.join(known, HASH, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            own = own.join(known, HASH, "left_anti").unionByName(again)
        self._write(own, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.repartition(*HASH).sortWithinPartitions(*HASH), f"line-runs-{level}"))
        if len(self.levels[level]) >= self.fan_out:
            merged = self.totals(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._write(merged, level + 1)

    @staticmethod
    def totals(runs: DataFrame) -> DataFrame:
        return runs.groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4, fan_out: int = 3
) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more, except in the newest one.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped``,
    ``kept_text``. A null or empty text is one empty line. Rows with a null ``doc_id`` count as the
    oldest and keep a repeated line only if no other row holds it. Repeated rows get equal results.
    """
    hashes = saved(line_hashes(docs, min_chars), "line-hashes")
    shares = [i / batches for i in range(1, batches)]
    bounds = hashes.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else []
    newer = [None, *reversed(bounds or []), None]
    runs = LineRuns(fan_out)
    for upper, lower in zip(newer, newer[1:]):
        batch = hashes if upper is None else hashes.where(F.col("doc_id").isNull() | (F.col("doc_id") <= upper))
        runs.add(batch if lower is None else batch.where(F.col("doc_id") > lower))

    # Written first, so that a very common line can be split over tasks in the join below.
    repeated = saved(LineRuns.totals(runs.all()).where(F.col("documents") >= min_documents), "lines-repeated")
    drops = (
        hashes.join(repeated, HASH)
        .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("drops"))
    )
    found = join_rows(keyed(docs), drops, "left").withColumn("lines", F.split("text", "\n"))
    found = found.withColumn("drops", F.coalesce("drops", F.array().cast("array<int>")))
    # The kept lines are the stretches between one dropped line and the next.
    ends = F.concat(F.array(F.lit(-1)), F.col("drops"), F.array(F.size("lines")))
    kept = found.withColumn("ends", ends).withColumn(
        "kept",
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size("drops")),
                lambda i: F.slice("lines", F.get("ends", i) + 2, F.get("ends", i + 1) - F.get("ends", i) - 1),
            )
        ),
    )
    return kept.select(
        "doc_id", "text_hash", F.size("lines").cast("long").alias("n_lines"),
        F.size("drops").cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("kept_text"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and the digest of what stays."""
    return drop_repeated_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
