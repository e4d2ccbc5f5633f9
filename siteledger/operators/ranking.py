"""Exact global and per-group ranking without a single-partition window.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into one task. Instead, Spark range-partitions the
rows by the ordering key (group columns included); each range is ranked on its own, and the counts and
running sums of earlier ranges are added from a small table. The result is exact wherever the ranges end.
Because they span the whole composite key, a group holding most of the rows is split across many ranges
instead of landing in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.config import DEFAULT, Settings
from siteledger.session import run_folder

def _ordering(keys: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(k).desc() if d else F.col(k).asc() for k, d in keys]


def rank_rows(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    running_sum: str | None = None,
    running_col: str = "running",
    rank_type: str = "int",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order`` within each ``partition_by`` group.

    ``order`` must break every tie (end it with a unique column) and its columns, like the group
    columns, must not be NULL. With ``running_sum`` also add ``running_col``, the sum of that column
    over the rows ranked at or before the row within its group. ``rank_type`` is ``bigint`` for groups
    of more than two billion rows.
    """
    keys = [(g, False) for g in partition_by] + list(order)
    n = df.count()
    if n == 0:
        out = df.withColumn(rank_col, F.lit(None).cast(rank_type))
        if running_sum:
            out = out.withColumn(running_col, F.lit(None).cast("double"))
        return out
    # Written once, so that both uses below see the same ranges. The id counts up within a sorted range,
    # with the number of the range in the bits above 33.
    spark = df.sparkSession
    ranges = df.repartitionByRange(math.ceil(n / settings.rank_rows_per_bucket), *_ordering(keys)).sortWithinPartitions(*_ordering(keys))
    path = run_folder(spark, "ranges")
    ranges.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    b = spark.read.parquet(path).withColumn("_bucket", F.shiftright("_at", 33))

    group = list(partition_by)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")]
    if running_sum:
        aggs.append(F.sum(F.col(running_sum).cast("double")).alias("_s"))
    counts = b.groupBy(*group, "_bucket").agg(*aggs)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group,
        "_bucket",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_n_before"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_before")] if running_sum else []),
    )
    # There are no more offsets than groups and ranges together, and the rows need not move again.
    out = b.join(F.broadcast(offsets), [*group, "_bucket"], "inner").withColumn(rank_col, (F.col("_at") + F.col("_n_before")).cast(rank_type))
    if running_sum:
        w = Window.partitionBy(*group, "_bucket").orderBy("_at")
        running = F.sum(F.col(running_sum).cast("double")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        out = out.withColumn(running_col, F.col("_s_before") + running)
    return out.drop("_at", "_bucket", "_n_before", "_s_before")


def exact_median(
    df: DataFrame,
    value: str,
    tiebreak: str,
    partition_by: Sequence[str] = (),
    out_col: str = "median",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for an even count.

    Built on the distributed ranking, so no group is ever gathered into one task.
    """
    base = df.where(F.col(value).isNotNull()).select(*partition_by, value, tiebreak)
    group = list(partition_by)
    ranked = rank_rows(base, [(value, False), (tiebreak, False)], group, "_r", settings=settings)
    counts = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
    lo = F.floor((F.col("_cnt") + 1) / 2)
    hi = F.floor(F.col("_cnt") / 2) + 1
    mids = ranked.join(counts, group, "inner") if group else ranked.withColumn("_cnt", F.lit(counts.first()[0]))
    return (
        mids.where((F.col("_r") == lo) | (F.col("_r") == hi))
        .groupBy(*group)
        .agg(F.avg(F.col(value).cast("double")).alias(out_col))
    )
