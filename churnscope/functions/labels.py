"""Label expressions: concatenation, literal lookups, seasons, two-way labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_labels(cols: Sequence, sep: str = "_") -> Column:
    """Join strings with ``sep``; null if any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def map_values(c, mapping: Mapping) -> Column:
    """Literal lookup; values missing from ``mapping`` give null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


# Seasons by month of year, winter first.
SEASONS = (
    ("winter", (12, 1, 2)),
    ("spring", (3, 4, 5)),
    ("summer", (6, 7, 8)),
    ("autumn", (9, 10, 11)),
)


def season(month) -> Column:
    m = _col(month)
    expr = None
    for name, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_position(season_col) -> Column:
    """1..4 in the order winter, spring, summer, autumn."""
    names = F.array(*[F.lit(name) for name, _ in SEASONS])
    return F.array_position(names, _col(season_col)).cast("int")


def two_way_label(cond: Column, when_true: str, when_false: str) -> Column:
    return F.when(cond, F.lit(when_true)).otherwise(F.lit(when_false))
