"""Overlaps of many intervals, without comparing them in pairs.

Both operators walk over sorted starts and ends with running sums and maxima. A busy group is split
over tasks, as in every :func:`inkstone.functions.scan.running_aggregate`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions.scan import running_aggregate


def overlap_counts(rows: DataFrame, group: Sequence[str], key: Sequence[str], start: str, end: str) -> DataFrame:
    """``key`` and ``n_overlaps``: how many other rows of its group each row overlaps.

    ``key`` names a row, and every ``start`` lies before its ``end``. Intervals that only touch do not
    overlap. A row overlaps all that start before its end, except those that have ended by its start.
    """
    # At equal times ends come first, then the questions, then the starts.
    ended, ask_start, ask_end, started = range(4)
    moments = F.array(
        *[
            F.struct(F.col(time).alias("t"), F.lit(kind).alias("kind"))
            for time, kind in ((end, ended), (start, ask_start), (end, ask_end), (start, started))
        ]
    )
    columns = list(dict.fromkeys([*group, *key]))
    events = rows.select(*columns, F.inline(moments))
    scanned = running_aggregate(
        events,
        group,
        ["t", "kind", *key],
        {
            "n_started": ("sum", (F.col("kind") == started).cast("long")),
            "n_ended": ("sum", (F.col("kind") == ended).cast("long")),
        },
    )
    before_end = F.max(F.when(F.col("kind") == ask_end, F.col("n_started")))
    by_start = F.max(F.when(F.col("kind") == ask_start, F.col("n_ended")))
    return scanned.groupBy(*key).agg((before_end - by_start - 1).alias("n_overlaps"))


def newly_covered(rows: DataFrame, group: Sequence[str], key: Sequence[str], start: str, end: str) -> DataFrame:
    """``rows`` with ``n_new``: the length of each row's interval that no earlier one of its group covers.

    Rows are taken by start, so the sum of ``n_new`` is the length of all intervals together, with
    overlaps counted once. Empty intervals cover nothing.
    """
    reached = running_aggregate(rows, group, [start, end, *key], {"reach": ("max", F.col(end))}, include_current=False)
    new = F.col(end) - F.greatest(F.col(start), F.coalesce("reach", F.col(start)))
    return reached.withColumn("n_new", F.greatest(new, F.lit(0))).drop("reach")
