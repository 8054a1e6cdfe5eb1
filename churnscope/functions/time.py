"""Time expressions on zone-free timestamps.

Elapsed days are whole 24-hour periods (the floor of elapsed time), not the
number of calendar date changes that ``datediff`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division, also for negative values."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def elapsed_micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_days(start, end) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in days.

    1 Jan 23:00 to 2 Jan 01:00 is 0; the reverse is -1.
    """
    return _floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def elapsed_seconds(start, end) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in seconds."""
    return _floor_div(elapsed_micros(start, end), MICROS_PER_SECOND)


def add_days(ts, days: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(days))


def month_start(ts) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_end(ts) -> Column:
    """Last day of the month, as a date."""
    return F.last_day(_col(ts).cast("date"))


def month_offset(first, later) -> Column:
    """Calendar months from ``first`` to ``later``."""
    a, b = _col(first), _col(later)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)).cast("int")


def weekday(ts) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def hour(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def delivery_days(
    purchase="order_purchase_timestamp", delivered="order_delivered_customer_date"
) -> Column:
    """Whole days from purchase to delivery to the customer; null if either is."""
    return elapsed_days(purchase, delivered)
