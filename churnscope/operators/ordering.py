"""Global order statistics without funnelling all rows into one task.

A window with no ``partitionBy`` sends every row to a single task. Instead the
rows are range-partitioned on the full sort key (which must be a total order,
so a hot value is split across partitions by the tie-breaking key), the range
index is stored with the rows and the result is materialized so that every
later job sees the same assignment. Per-range totals (one row per range) are
turned into offsets, and each range computes its running values locally. The
result is exact whatever the number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import materialized

RANGE = "_range"


def range_ordered(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """Checkpointed copy of ``df`` with a ``_range`` column of contiguous ranges.

    Every row of range ``i`` sorts before every row of range ``j > i``.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(RANGE, F.spark_partition_id())
    return materialized(ranged, "ranked")


def global_running(
    df: DataFrame,
    order: Sequence[Column],
    sum_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (0-based global rank) and, if asked, ``_running`` (running sum).

    ``order`` must be a total order over the rows (end it with a unique key).
    """
    ranged = range_ordered(df, order, ranges)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_col:
        aggs.append(F.sum(sum_col).alias("_s"))
    totals = ranged.groupBy(RANGE).agg(*aggs)
    # One row per range: a bounded table, so a single-partition window is fine.
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        RANGE,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s")]
            if sum_col
            else []
        ),
    )
    within = Window.partitionBy(RANGE).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), RANGE).withColumn(
        "_pos", F.col("_off_n") + F.row_number().over(within) - 1
    )
    if sum_col:
        out = out.withColumn("_running", F.col("_off_s") + F.sum(sum_col).over(running))
    return out.drop("_off_n", "_off_s", RANGE)


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], key: str, ranges: int | None = None
) -> list[float | None]:
    """Exact, linearly interpolated quantiles of a high-cardinality column.

    Values are ranked globally (see ``global_running``); only the two order
    statistics around each quantile reach the driver. Nulls are ignored.
    Returns one value per probability, all None when there are no values.
    """
    rows = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"), key)
    ranked = global_running(rows, [F.col("_v"), F.col(key)], ranges=ranges)
    n = ranked.count()
    if n == 0:
        return [None for _ in probs]
    wanted = {}
    for p in probs:
        h = (n - 1) * p
        lo = int(h // 1)
        hi = min(lo + 1, n - 1)
        wanted[p] = (h, lo, hi)
    positions = sorted({i for _, lo, hi in wanted.values() for i in (lo, hi)})
    values = {
        r["_pos"]: r["_v"]
        for r in ranked.where(F.col("_pos").isin(positions)).select("_pos", "_v").collect()
    }
    out = []
    for p in probs:
        h, lo, hi = wanted[p]
        a, b = values[lo], values[hi]
        out.append(a + (h - lo) * (b - a))
    return out


def weighted_exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], ranges: int | None = None
) -> list[float | None]:
    """Exact, linearly interpolated quantiles of ``col`` over all rows of ``df``.

    Rows are first collapsed to (value, count) - map-side partial aggregation
    makes a hot value cost nothing - and the distinct values are ranked
    globally with a running count. The value at row rank r is the one whose
    running count first exceeds r. Only the needed order statistics reach the
    driver. Nulls are ignored.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = global_running(counts, [F.col("_v")], sum_col="_c", ranges=ranges)
    n = ranked.agg(F.sum("_c")).first()[0]
    if not n:
        return [None for _ in probs]
    wanted = {}
    for p in probs:
        h = (n - 1) * p
        lo = int(h // 1)
        hi = min(lo + 1, n - 1)
        wanted[p] = (h, lo, hi)
    needed = sorted({i for _, lo, hi in wanted.values() for i in (lo, hi)})
    start = F.col("_running") - F.col("_c")
    hits = ranked.where(
        reduce(lambda a, b: a | b, [(start <= r) & (F.col("_running") > r) for r in needed])
    ).select("_v", start.alias("_start"), "_running").collect()
    value_at = {}
    for r in needed:
        for h in hits:
            if h["_start"] <= r < h["_running"]:
                value_at[r] = h["_v"]
    return [value_at[lo] + (h - lo) * (value_at[hi] - value_at[lo]) for h, lo, hi in wanted.values()]
