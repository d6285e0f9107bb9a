"""Row-based time-series windows over panels.

All offsets count rows of a series, not calendar months: a missing month is
bridged, as the published models do.  Several columns computed over the same
window specification share one exchange, one sort and one window operator, so
callers should request them in a single ``select``.

Series keys are parameters.  With store-level keys the number of series grows
with the data, so window partitions stay bounded (one per store's months).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.columns import safe_divide


def series_window(keys: Sequence[str], time_col: str = "month") -> WindowSpec:
    spec = Window.orderBy(time_col)
    if keys:
        spec = Window.partitionBy(*keys).orderBy(time_col)
    return spec


def lag(col: str, offset: int, w: WindowSpec) -> Column:
    return F.lag(F.col(col), offset).over(w)


def growth(col: str, w: WindowSpec) -> Column:
    """(x - previous) / previous; NULL when previous is NULL or 0."""
    prev = F.lag(F.col(col), 1).over(w)
    return safe_divide(F.col(col) - prev, prev)


def rolling_mean(col: str, w: WindowSpec, start: int, end: int) -> Column:
    """Mean of non-null values over rows [start, end] relative to current."""
    return F.avg(F.col(col)).over(w.rowsBetween(start, end))


def rolling_std(col: str, w: WindowSpec, start: int, end: int) -> Column:
    """Sample deviation over rows [start, end]; NULL with fewer than 2 values."""
    return F.stddev_samp(F.col(col)).over(w.rowsBetween(start, end))


def fill_from_previous(col: str, w: WindowSpec) -> Column:
    """A NULL takes the previous row's raw value (one step back only)."""
    return F.coalesce(F.col(col), F.lag(F.col(col), 1).over(w))


def trend_label(col: str, w: WindowSpec, offset: int = 3) -> Column:
    """Improving / Declining against the value ``offset`` rows back, else
    Stable (also when either value is NULL)."""
    back = F.lag(F.col(col), offset).over(w)
    cur = F.col(col)
    return (F.when(cur > back, "Improving").when(cur < back, "Declining")
            .otherwise("Stable"))
