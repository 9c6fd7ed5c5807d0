"""Object-store listings: which objects are index data files, and how they relate to the
file registry.

A listing may repeat a key; the row with the latest ``last_modified`` and then the greatest
size stands for it. Keys are parsed with string expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions.keys import PREFIX, UUID_PATTERN, last_part
from inkstone.operators.keyed import latest_by_key

ID_LEN = 36


def latest_objects(listing: DataFrame) -> DataFrame:
    """One row per object_key: size_bytes and last_modified of its latest listing row."""
    return latest_by_key(listing, ["object_key"], ["last_modified", "size_bytes"], [])


def index_files(listing: DataFrame) -> DataFrame:
    """Data files of well-formed index prefixes: ``idx-<uuid>/<path>`` with a non-empty path
    not ending in '/'. Columns: object_key, index_id, path, length, last_modified."""
    k = F.col("object_key")
    start = len(PREFIX) + 1
    idx = F.substring(k, start, ID_LEN)
    path = F.substring(k, start + ID_LEN + 1, F.length(k))
    well_formed = (
        k.startswith(PREFIX)
        & idx.rlike(UUID_PATTERN)
        & (F.substring(k, start + ID_LEN, 1) == "/")
        & (F.length(path) > 0)
        & ~k.endswith("/")
    )
    return (
        latest_objects(listing)
        .where(well_formed)
        .select(
            "object_key",
            idx.alias("index_id"),
            path.alias("path"),
            F.col("size_bytes").alias("length"),
            "last_modified",
        )
    )


def listed_files(listing: DataFrame) -> DataFrame:
    """Keys ``idx-<id>/<path>`` with any id, a non-empty path not ending in '/' and no path
    part starting with '.'. Columns: index_id, path, size_bytes."""
    k = F.col("object_key")
    slash = F.instr(k, "/")
    idx = F.substring(k, F.lit(len(PREFIX) + 1), slash - F.lit(len(PREFIX) + 1))
    path = F.substring(k, slash + F.lit(1), F.length(k))
    ok = (
        k.startswith(PREFIX)
        & (slash > 0)
        & (F.length(path) > 0)
        & ~path.endswith("/")
        & ~path.startswith(".")
        & ~path.contains("/.")
    )
    return latest_objects(listing).where(ok).select(idx.alias("index_id"), path.alias("path"), "size_bytes")


def registry_state(catalog_files: DataFrame) -> DataFrame:
    """Per registered (index_id, path) with a path: ``deleted`` if any of its rows says so."""
    return (
        catalog_files.where(F.col("path").isNotNull())
        .groupBy("index_id", "path")
        .agg(F.max(F.col("deleted").cast("int")).cast("boolean").alias("deleted"))
    )


def extension(path: str = "path") -> F.Column:
    """Text after the last '.' of the final path part; empty without a '.' or when the name's
    only '.' is its first character."""
    name = last_part(path)
    has_dot = F.instr(name, ".") > 0
    only_leading = name.startswith(".") & (F.instr(F.substring(name, F.lit(2), F.length(name)), ".") == 0)
    return F.when(~has_dot | only_leading, F.lit("")).otherwise(F.substring_index(name, ".", -1))
