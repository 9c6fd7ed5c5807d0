"""Shared loading for the named jobs: every job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstone.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str, **kw) -> list[DataFrame] | DataFrame:
    frames = [read_table(spark, root, n, **kw) for n in names]
    return frames[0] if len(frames) == 1 else frames
