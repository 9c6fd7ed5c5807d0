"""Shared helpers of the corpus operators: intermediate tables, row keys and text expressions.

A document row is identified by its ``doc_id`` together with a hash of its text, so that null or
repeated ids never mix two different texts. Rows that repeat both are treated alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.session import new_run_folder
from inkstone.sources.tables import table_path

ROW_KEY = ["doc_id", "text_hash"]
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives the optimizer the true size.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, column: str, job: str) -> DataFrame:
    """Like ``saved``, laid out so that grouping by ``column`` needs no shuffle.

    There are as many buckets as the session has shuffle partitions. The table is known to the session
    by a name of its own, as bucketing needs one.
    """
    spark = df.sparkSession
    name, path = f"{job}_{uuid.uuid4().hex}".replace("-", "_"), new_run_folder(spark, job)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).option("compression", "zstd").bucketBy(buckets, column).saveAsTable(name)
    return spark.table(name)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` (null becomes empty); other columns are left out."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two tables on the row key, null ids being equal; the key columns stay once."""
    other = right.withColumnsRenamed({k: f"_r_{k}" for k in ROW_KEY})
    same = left["doc_id"].eqNullSafe(other["_r_doc_id"]) & (left["text_hash"] == other["_r_text_hash"])
    return left.join(other, same, how).drop(*[f"_r_{k}" for k in ROW_KEY])


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is in ``keys``, one row for each key, all columns of ``docs``."""
    key = keys.select(F.col("doc_id").alias("_k_doc_id"), F.col("text_hash").alias("_k_text_hash")).distinct()
    rows = docs.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    same = rows["doc_id"].cast("long").eqNullSafe(key["_k_doc_id"]) & (rows["_text_hash"] == key["_k_text_hash"])
    found = rows.join(key.hint("merge"), same, "left_semi")
    return found.dropDuplicates(["doc_id", "_text_hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is not in ``keys``."""
    key = keys.select(F.col("doc_id").alias("_k_doc_id"), F.col("text_hash").alias("_k_text_hash"))
    same = docs["doc_id"].cast("long").eqNullSafe(key["_k_doc_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == key["_k_text_hash"]
    )
    return docs.join(key.hint("merge"), same, "left_anti")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )
