"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and
numbered, which gives each block an integer name. Then adjacent names are paired, the distinct
pairs are sorted and numbered in turn, and so on, until each document has a single name. Two
documents have the same name and number of blocks exactly when their bytes are the same.

Blocks are sorted by a 128-bit digest, so that text crosses the network only once: a first job
brings each distinct block to its digest and proves that no digest stands for two blocks. Should
one ever do so, the digests are computed anew with another seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkstone.llm.tables import documents, keep_rows, saved

BLOCK_BYTES = 16 * 1024


def _digest(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(~seed), block).alias("b")]


def _blocks(rows: DataFrame, block_bytes: int, seed: int) -> DataFrame:
    """One row for each block of each text, with its position and digest."""
    count = F.greatest(F.ceil(F.octet_length("bytes") / block_bytes), F.lit(1)).cast("int")
    cut = rows.select("*", count.alias("blocks"), F.explode(F.sequence(F.lit(0), count - 1)).alias("pos"))
    block = F.substring(F.col("bytes"), F.col("pos") * block_bytes + 1, F.lit(block_bytes))
    return cut.withColumn("block", block).select("*", *_digest(F.col("block"), seed))


def integer_names(things: DataFrame, columns: list[str]) -> DataFrame:
    """Number the distinct rows of ``columns``: sorted within hash buckets, so no task sorts them all."""
    buckets = int(things.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = things.select(*columns).distinct()
    bucket = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    order = Window.partitionBy("_bucket").orderBy(*columns)
    numbered = distinct.withColumn("_bucket", bucket).withColumn("_rank", F.row_number().over(order))
    return numbered.select(*columns, (F.shiftleft(F.col("_bucket").cast("long"), 40) + F.col("_rank")).alias("name"))


def named_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``text_hash``, ``text_sha256``, ``blocks``, ``name``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    seed = 0
    while True:
        blocks = _blocks(texts.select(F.col("text").cast("binary").alias("bytes")), block_bytes, seed)
        shared = blocks.select("a", "b", "block").distinct().groupBy("a", "b").count().where("count > 1")
        if shared.isEmpty():
            break
        seed += 1

    count = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    digests = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.struct(*_digest(F.substring(F.col("text").cast("binary"), i * block_bytes + 1, F.lit(block_bytes)), seed)),
    )
    rows = saved(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.sha2("text", 256).alias("text_sha256"),
            count.alias("blocks"),
            digests.alias("digests"),
        ),
        "exact-rows",
    )
    parts = rows.select("row", F.col("blocks").alias("parts"), F.posexplode("digests").alias("pos", "digest"))
    parts = parts.select("row", "parts", "pos", "digest.a", "digest.b")
    names = saved(parts.join(integer_names(parts, ["a", "b"]), ["a", "b"]).select("row", "parts", "pos", "name"), "exact-names")
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pairs = (
            names.where("parts > 1")
            .groupBy("row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.shiftright("pos", 1).alias("pos"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
            )
        )
        paired = pairs.join(integer_names(pairs, ["a", "b"]), ["a", "b"]).select("row", "parts", "pos", "name")
        names = saved(names.where("parts = 1").unionByName(paired), "exact-names")
        longest = (longest + 1) // 2
    return rows.drop("digests").join(names.select("row", "name"), "row")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group equal texts; the row with the largest ``doc_id`` of each group stays.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``. A null text equals an empty one. A null ``doc_id`` is smaller than
    any other; of repeated rows that tie for the largest id, one stays. No rows give no rows.
    """
    named = named_documents(docs, block_bytes)
    groups = named.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    # Written first, so that a large group can be split over tasks in the join.
    return named.join(saved(groups, "exact-groups"), ["blocks", "name"]).select(
        "doc_id", "text_hash", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_rows(docs, saved(exact_groups(docs).where("kept").select("doc_id", "text_hash"), "exact-keep"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are byte-for-byte copies, and which copy stays."""
    return exact_groups(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
