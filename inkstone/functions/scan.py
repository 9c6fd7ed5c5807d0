"""Running aggregates over ordered rows without one task per group.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so one
hot key (a search index holding a third of all rows) would run on a single core. Here the rows
are first range-partitioned on ``(key, order)``, which splits a hot key across many
contiguous blocks of bounded size. Each block computes its local running value; a small
table of per-block totals, one row per (block, key), supplies what earlier blocks carry in.

Aggregates supported: ``sum``, ``max`` and ``min`` (structs compare field by field, so ``max``
of a struct gives the lexicographically greatest, for example the latest commit).

The order must be total within a key (add a unique tie-breaker), otherwise the order of tied
rows, and so the result, would not be deterministic. The blocked rows are checkpointed to the
shared folder, which also cuts the lineage: a lost executor never forces the range shuffle to
be redone with different block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.session import ensure_checkpoint_dir

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running_aggregate(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, tuple[str, Column]],
    *,
    include_current: bool = True,
    blocks: int | None = None,
) -> DataFrame:
    """Add one column per ``aggs`` entry: the aggregate over the rows of the same
    ``partition_by`` group that come before the row in ``order_by`` order (and the row itself
    when ``include_current``). Null when no row contributes.
    """
    spark = df.sparkSession
    keys = list(partition_by)
    order = list(order_by)
    last = 0 if include_current else -1
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select("*", *[expr.alias(f"_v_{name}") for name, (_, expr) in aggs.items()])
    ranged = vals.repartitionByRange(n, *[F.col(c) for c in keys + order]).withColumn(
        "_blk", F.spark_partition_id()
    )
    # The block number comes from the physical partition, so both uses below must see the
    # same partitioning: write it once to the shared checkpoint folder and read it back.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)

    block_totals = ranged.groupBy("_blk", *keys).agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_b_{name}") for name, (kind, _) in aggs.items()]
    )
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_totals.select(
        F.col("_blk").alias("_cblk"),
        *[F.col(k).alias(f"_ck_{k}") for k in keys],
        *[_AGG[kind](f"_b_{name}").over(before).alias(f"_c_{name}") for name, (kind, _) in aggs.items()],
    )

    inside = (
        Window.partitionBy("_blk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    )
    local = ranged.select(
        "*", *[_AGG[kind](f"_v_{name}").over(inside).alias(f"_l_{name}") for name, (kind, _) in aggs.items()]
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_blk") == F.col("_cblk")] + [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys],
    )
    joined = local.join(carry, cond, "left")
    out = joined.select(
        *df.columns,
        *[
            _combine(kind, F.col(f"_l_{name}"), F.col(f"_c_{name}")).alias(name)
            for name, (kind, _) in aggs.items()
        ],
    )
    return out
