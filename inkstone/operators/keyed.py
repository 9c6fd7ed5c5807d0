"""Keyed-table maintenance: last-write-wins merges, bulk lookups, registration, deletes and
constraint checks.

Plain Parquet tables have no MERGE or DELETE, so every operator returns the new table as a
DataFrame for the caller to write to a new location. Keys compare exactly (case, spaces and
dots count). All operators are joins and grouped aggregations: a hot key is folded by partial
aggregation before the shuffle, and skewed join keys are split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.operators.versions import join_on_index


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row greatest in ``order`` (compared left to right).

    The winner is taken with ``max`` over a struct, an aggregate that combines map-side, so a
    key written millions of times never gathers its rows in one task.
    """
    win = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value]))
    return df.groupBy(*key).agg(win.alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in order if c not in value],
        *[F.col(f"_w._v_{c}").alias(c) for c in value],
    )


def upsert_latest(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    value: Sequence[str],
    update_order: Sequence[str],
    target_order: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``target``, last write winning.

    A key in ``updates`` takes the values of its greatest update in ``update_order``; other
    keys keep their greatest target row in ``target_order``. ``source`` says which ('log' or
    'export'); the order columns of the winning row are kept (null for the other side).
    Applying the same updates again, or in parts, gives the same table.
    """
    upd = latest_by_key(updates, key, update_order, value)
    tgt = latest_by_key(target, key, target_order, value)
    kept = tgt.join(upd.select(*key), list(key), "left_anti")
    return upd.withColumn("source", F.lit("log")).unionByName(
        kept.withColumn("source", F.lit("export")), allowMissingColumns=True
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count ``n_rows``."""
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (
        df.where(nonnull)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def lookup(requests: DataFrame, table: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Left join of requests to a keyed table: ``value`` (null on a miss) and ``found``."""
    hit = table.select(*key, value).withColumn("found", F.lit(True))
    return requests.join(hit, list(key), "left").withColumn("found", F.coalesce("found", F.lit(False)))


def fail_on_miss(looked_up: DataFrame, key: Sequence[str]) -> DataFrame:
    """Raise at run time, naming the key, if any looked-up row missed."""
    name = F.concat_ws("/", *[F.col(k) for k in key])
    # A filter keeps the check in the plan; an unused column would be pruned away.
    check = F.when(~F.col("found"), F.raise_error(F.concat(F.lit("missing key: "), name))).otherwise(
        F.lit(True)
    )
    return looked_up.where(check)


def register_new(registry: DataFrame, used_ids: DataFrame, id_col: str = "index_id") -> DataFrame:
    """Registry after adding ids in ``used_ids`` that it lacks; ``is_new`` marks them.
    Running it again over its own output adds nothing."""
    new = used_ids.select(id_col).distinct().join(registry.select(id_col), id_col, "left_anti")
    return registry.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def split_by_ids(table: DataFrame, ids: DataFrame, id_col: str = "index_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose id is in ``ids``, the other rows). Null ids are never in ``ids``."""
    d = ids.select(id_col).distinct()
    return table.join(d, id_col, "left_semi"), table.join(d, id_col, "left_anti")


def delete_counts(table_name: str, table: DataFrame, ids: DataFrame, id_col: str = "index_id") -> DataFrame:
    """One row: rows of ``table`` deleted (id in ``ids``) and kept, repeats included."""
    d = ids.select(id_col).distinct().withColumn("_hit", F.lit(True))
    j = table.select(id_col).join(d, id_col, "left")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("_hit"), 1).otherwise(0)), F.lit(0)).cast("long").alias("rows_deleted"),
        F.coalesce(F.sum(F.when(F.col("_hit"), 0).otherwise(1)), F.lit(0)).cast("long").alias("rows_kept"),
    ).select(F.lit(table_name).alias("table_name"), "rows_deleted", "rows_kept")


def constraint_violations(
    table_name: str,
    df: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    parent_ids: DataFrame,
    path_col: str,
) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of one table.

    Columns: table_name, violation, index_id, path, n_rows (``path`` holds ``path_col``).
    """
    base = df.select(
        F.col("index_id"), F.col(path_col).alias("path"),
        reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]).alias("_has_null"),
    )
    pk = repeated_keys(base, ["index_id", "path"]).select(
        F.lit("primary_key").alias("violation"), "index_id", "path", "n_rows"
    )
    nn = (
        base.where("_has_null")
        .groupBy("index_id", "path")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("not_null").alias("violation"), "index_id", "path", "n_rows")
    )
    fk = (
        join_on_index(base.where(F.col("index_id").isNotNull()), parent_ids.select("index_id").distinct(), "left_anti", ("path",))
        .groupBy("index_id", "path")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("foreign_key").alias("violation"), "index_id", "path", "n_rows")
    )
    return pk.unionByName(nn).unionByName(fk).select(
        F.lit(table_name).alias("table_name"), "violation", "index_id", "path", "n_rows"
    )
