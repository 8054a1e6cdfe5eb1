"""Statistical building blocks: global scalars, quantiles, correlations,
summaries, histograms, kernel densities and table profiles.

Global values (a maximum, quantile edges, a total) are attached to rows as
scalar subqueries: Spark runs the one-row aggregate once and inlines its result,
so no join and no shuffle of the big side is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.binning import equal_width_bin
from churnscope.operators.cleaning import null_count_expr
from churnscope.session import materialized


def with_global(df: DataFrame, one_row: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes one scalar subquery (a struct of its columns), run
    once; ``df`` is not shuffled.
    """
    names = list(names or one_row.columns)
    packed = one_row.select(F.struct(*names).alias("_g")).scalar()
    out = df.withColumn("_g", packed)
    return out.withColumns({n: F.col(f"_g.{n}") for n in names}).drop("_g")


def with_aggregates(df: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Attach ``aggregates`` over all rows of ``df``, or over the rows that share ``by``.

    ``by`` must have few values, such as months: its aggregates are sent to every
    task, so a value that most rows share is never shuffled to one of them.
    """
    if not by:
        return with_global(df, df.agg(*aggregates))
    return df.join(F.broadcast(df.groupBy(*by).agg(*aggregates)), list(by))


def percentile_edges(col: str, probs: Sequence[float]) -> Column:
    """Exact linearly interpolated quantiles as an array (``percentile``).

    ``percentile`` keeps a count per distinct value, so it suits columns of
    bounded cardinality (days, counts, scores). For money over very many rows
    use ``ordering.exact_quantiles`` or ``approx_edges``.
    """
    return F.percentile(F.col(col).cast("double"), [float(p) for p in probs])


def approx_edges(col: str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles whose rank error is at most ``1 / accuracy`` of the rows."""
    return F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy)


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null, not an error, when either side is constant or fewer than two rows
    remain.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xd = F.when(both, xc.cast("double"))
    yd = F.when(both, yc.cast("double"))
    denom = F.stddev_samp(xd) * F.stddev_samp(yd)
    return F.when(denom > 0, F.covar_samp(xd, yd) / denom)


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All unordered pairs (by name) with their correlation.

    Every row is turned into one row per pair, so that the same short aggregate serves
    all pairs; an aggregate with a few columns for each pair is too wide to compile.
    """
    names = sorted(cols)
    pairs = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b")) for i in range(len(names)) for j in range(i + 1, len(names))])
    values = df.select(F.array(*[F.col(c).cast("double") for c in names]).alias("_v"))
    # A row without values, so that every pair is there also when ``df`` is empty.
    values = values.unionByName(df.sparkSession.range(1).select(F.array(*[F.lit(None).cast("double") for _ in names]).alias("_v")))
    both = values.select("_v", F.explode(pairs).alias("_p")).select(
        "_p.a", "_p.b", F.get("_v", F.col("_p.a")).alias("_x"), F.get("_v", F.col("_p.b")).alias("_y")
    )
    name = F.array(*[F.lit(n) for n in names])
    return both.groupBy("a", "b").agg(pearson("_x", "_y").alias("r")).select(
        F.get(name, F.col("a")).alias("feature_a"), F.get(name, F.col("b")).alias("feature_b"), "r"
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column, as rows."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            percentile_edges(c, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("metric"),
                    F.col(f"count{i}").alias("count"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"std{i}").alias("std"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"q{i}")[0].alias("q25"),
                    F.col(f"q{i}")[1].alias("q50"),
                    F.col(f"q{i}")[2].alias("q75"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(rows.alias("_d")).select("_d.*")


def histogram(df: DataFrame, col: str, bins: int = 50, count_name: str = "rows") -> DataFrame:
    """Equal-width histogram with every bin present (empty bins count 0).

    ``bin_low``/``bin_high`` are the bin's edges; the maximum falls in the last
    bin. Rows with a null value are ignored. The input is read once and reduced
    to distinct values with their counts, which the bounds and bins are taken from.
    """
    x = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    x = materialized(x.groupBy("_x").agg(F.count(F.lit(1)).alias("_n")), "histogram_values")
    bounds = x.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    binned = with_global(x, bounds).select(
        equal_width_bin("_x", F.col("_lo"), F.col("_hi"), bins).alias("bin"), "_n"
    )
    counts = binned.groupBy("bin").agg(F.sum("_n").alias(count_name))
    grid = bounds.select(
        "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).where(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def gaussian_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid (Scott's bandwidth).

    Bandwidth ``bw = sd * n^(-1/5)``; the grid runs from ``min - 3bw`` to
    ``max + 3bw``. Rows are first collapsed to distinct values with counts, so
    repeated values cost nothing; each distinct value then contributes to the
    ``points`` grid positions through a generator, and a grouped sum (with
    map-side partial aggregation) adds the contributions up.
    """
    x = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = x.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
        F.stddev_samp("_x").alias("_sd"),
    ).select(
        "_n",
        "_lo",
        "_hi",
        (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_bw"),
    )
    values = x.groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
    step = (F.col("_hi") - F.col("_lo") + 6 * F.col("_bw")) / F.lit(points - 1)
    with_stats = with_global(values, stats)
    expanded = with_stats.select(
        "_x",
        "_w",
        "_n",
        "_bw",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "_k"),
        (F.col("_lo") - 3 * F.col("_bw")).alias("_start"),
        step.alias("_step"),
    ).withColumn("_g", F.col("_start") + F.col("_k") * F.col("_step"))
    kernel = F.exp(-F.pow((F.col("_g") - F.col("_x")) / F.col("_bw"), 2) / 2) / (
        F.col("_bw") * F.lit(math.sqrt(2 * math.pi))
    )
    return (
        expanded.groupBy("_k", "_g", "_n")
        .agg(F.sum(F.col("_w") * kernel).alias("_sum"))
        .select(
            (F.col("_k") + 1).cast("int").alias("point"),
            F.col("_g").alias("x"),
            (F.col("_sum") / F.col("_n")).alias("density"),
        )
    )


def null_profile(df: DataFrame, table_name: str, count_nan: bool = True) -> DataFrame:
    """Rows, Spark type and null count per column, from one aggregate; NaN counts as null if ``count_nan``."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        null_count_expr(f, count_nan).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("nulls"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("_c")).select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        "_c.data_type",
        "rows",
        "_c.nulls",
        F.when(F.col("rows") > 0, F.col("_c.nulls") / F.col("rows")).alias("null_share"),
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of a table (null equals null).

    Grouping on every column treats nulls as equal, and map-side partial
    aggregation collapses repeats before the shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
    )


def shares(df: DataFrame, count_col: str, share_col: str = "share", over: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total count`` (total within ``over`` groups, if given).

    The totals come from a small aggregate of the already grouped counts.
    """
    if over:
        totals = df.groupBy(*over).agg(F.sum(count_col).alias("_total"))
        return df.join(totals, list(over)).withColumn(
            share_col, F.col(count_col) / F.col("_total")
        ).drop("_total")
    total = df.agg(F.sum(count_col).alias("_total"))
    return with_global(df, total).withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_total")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def as_text(c: str) -> Column:
    return F.col(c).cast(T.StringType())
