"""Readers for the input tables.

``read_table`` reads one table of a folder with its declared schema. ``with_order=True`` adds
the arrival order of each row: the file it came from and its index within that file, taken
from Parquet's row-index metadata, so "file order" survives any partitioning of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _comparable(dtype: T.DataType) -> str:
    # Parquet written without zone information reads back as TIMESTAMP_NTZ; large strings
    # read as strings. Compare the simple type names.
    return dtype.simpleString()


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored columns or types of ``name`` differ from its declaration.

    Only the file footers are read.
    """
    declared = INPUT_SCHEMAS[name]
    stored = spark.read.parquet(table_path(root, name)).schema
    want = [(f.name, _comparable(f.dataType)) for f in declared.fields]
    have = [(f.name, _comparable(f.dataType)) for f in stored.fields]
    if want != have:
        raise SchemaMismatch(f"{name}: declared {want}, stored {have}")


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    *,
    with_order: bool = False,
    validate: bool = False,
) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    With ``with_order``, adds ``_file`` (source file path) and ``_row`` (row index within the
    file); together they give the arrival order of the rows.
    """
    if validate:
        check_schema(spark, root, name)
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df
