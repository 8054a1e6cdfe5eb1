"""Binning expressions: fixed right-closed bins, quantile bins, equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_bins(c, edges: Sequence[float], labels: Sequence[str], above: str | None = None) -> Column:
    """Right-closed bins: ``labels[i]`` when ``x <= edges[i]`` for the first such i.

    Values above the last edge get ``above`` (null if not given); null stays null.
    """
    x = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(x <= F.lit(edge), F.lit(label)) if expr is None else expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(above)) if above is not None else expr


def quantile_bin(c, edges: Column) -> Column:
    """Bin of ``x`` against sorted quantile edges with repeated edges merged.

    ``edges`` is an array column holding the quantiles at 0 .. 1. The bin is
    ``max(number of distinct edges below x, 1) - 1``; null if ``x`` is null or
    only one distinct edge is left. Bins are right-closed and the minimum falls
    in bin 0.
    """
    x = _col(c).cast("double")
    distinct_edges = F.array_distinct(edges)
    below = F.size(F.filter(distinct_edges, lambda e: e < x))
    return (
        F.when(x.isNull() | (F.size(distinct_edges) <= 1), F.lit(None))
        .otherwise(F.greatest(below, F.lit(1)) - 1)
        .cast("int")
    )


def rank_against(c, q1: Column, q2: Column, q3: Column) -> Column:
    """Rank 1..4: one plus the number of quartiles the value exceeds."""
    x = _col(c)
    return (
        F.lit(1) + (x > q1).cast("int") + (x > q2).cast("int") + (x > q3).cast("int")
    ).cast("int")


def equal_width_bin(c, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins between ``lo`` and ``hi`` (maximum in the last bin).

    All values fall in bin 1 when ``lo == hi``.
    """
    x = _col(c).cast("double")
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    raw = F.floor((x - lo_d) / (hi_d - lo_d) * F.lit(bins)) + 1
    return (
        F.when(x.isNull(), F.lit(None))
        .when(hi_d == lo_d, F.lit(1))
        .otherwise(F.least(raw, F.lit(bins)))
        .cast("int")
    )
