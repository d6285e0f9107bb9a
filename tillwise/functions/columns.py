"""Column-level building blocks: safe arithmetic, labels, flags, calendar.

Each function returns a ``Column`` so it composes inside ``select`` and stays
in whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col", "safe_divide", "nan_to_null", "to_double", "clean_state",
    "is_state_code", "month_start", "temperature_band", "precipitation_band",
    "weather_flags", "calendar_columns", "cyclical_month", "indicator_bands",
    "INDICATOR_BANDS", "flag",
]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num, den) -> Column:
    """``num / den``, NULL when ``den`` is NULL or 0 (never an ANSI error)."""
    return F.try_divide(as_col(num), as_col(den))


def nan_to_null(c) -> Column:
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_double(text) -> Column:
    """Parse a JSON scalar rendered as text into a double.

    Numbers and numeric strings parse; ``NaN`` (which the JSON reader renders
    with quotes), ``"."``, objects and other text give NULL.
    """
    t = F.trim(as_col(text), F.lit('"'))
    number = t.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(number, t.try_cast("double"))


def clean_state(c) -> Column:
    """State code as compared everywhere: trimmed and upper-cased."""
    return F.upper(F.trim(as_col(c)))


def is_state_code(c) -> Column:
    """True for exactly two letters A-Z (NULL for NULL input)."""
    return as_col(c).rlike("^[A-Z]{2}$")


def month_start(text) -> Column:
    """First day of the month named by ``YYYY-MM`` or ``YYYY-MM-DD`` text."""
    t = as_col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}(-\d{2})?$"),
                  F.trunc(t.try_cast("date"), "month"))


def temperature_band(mean_temp) -> Column:
    """Label of a monthly mean temperature; NULL falls through to ``Hot``."""
    t = as_col(mean_temp)
    return (F.when(t < 0, "Very Cold").when(t < 10, "Cold")
            .when(t < 20, "Mild").when(t < 30, "Warm").otherwise("Hot"))


def precipitation_band(mean_precipitation) -> Column:
    """Label of monthly precipitation; exactly 0 is the string ``None``."""
    p = as_col(mean_precipitation)
    return (F.when(p == 0, "None").when(p < 50, "Light")
            .when(p < 100, "Moderate").otherwise("Heavy"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL conditions give 0)."""
    return F.when(cond, 1).otherwise(0)


def weather_flags(temp, precip, null_when_missing: Column | None = None) -> list[Column]:
    """The six 0/1 weather flags of the feature view.

    Temperature: freezing < 0, cold in [0, 15], mild in [15, 25], hot > 25
    (15 is both cold and mild).  Precipitation: dry = 0, heavy rain > 50.
    Rows where ``null_when_missing`` is true get NULL flags instead of 0.
    """
    t, p = as_col(temp), as_col(precip)
    flags = {
        "is_freezing": flag(t < 0),
        "is_cold": flag(t.between(0, 15)),
        "is_mild": flag(t.between(15, 25)),
        "is_hot": flag(t > 25),
        "is_dry": flag(p == 0),
        "is_heavy_rain": flag(p > 50),
    }
    out = []
    for name, c in flags.items():
        if null_when_missing is not None:
            c = F.when(~null_when_missing, c)
        out.append(c.cast("int").alias(name))
    return out


def calendar_columns(month) -> list[Column]:
    """Month number, year and the winter, summer and holiday-season flags."""
    m = F.month(as_col(month))
    return [
        m.cast("int").alias("month_number"),
        F.year(as_col(month)).cast("int").alias("year"),
        flag(m.isin(12, 1, 2)).cast("int").alias("is_winter"),
        flag(m.isin(6, 7, 8)).cast("int").alias("is_summer"),
        flag(m.isin(11, 12)).cast("int").alias("is_holiday_season"),
    ]


# The angle uses pi rounded to 3.14159, as the published feature definition
# does, so December's sine is about -5.3e-6 rather than 0.
PI_5 = 3.14159


def cyclical_month(month_number) -> list[Column]:
    angle = F.lit(2.0 * PI_5) * as_col(month_number).cast("double") / F.lit(12.0)
    return [F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos")]


# Documented indicator bands.  Each entry: output column, source column, and a
# list of (label, low, high, low_inclusive, high_inclusive); None means open.
INDICATOR_BANDS = [
    ("confidence_band", "consumer_confidence", [
        ("negative", None, 100, False, False),
        ("positive", 100, None, False, False)]),
    ("unemployment_band", "unemployment_rate", [
        ("low", None, 5, False, False),
        ("moderate", 5, 10, True, True),
        ("high", 10, None, False, False)]),
    ("inflation_band", "inflation_rate", [
        ("low", 0, 3, True, False),
        ("moderate", 3, 5, True, True),
        ("high", 5, None, False, False)]),
    ("gdp_band", "gdp_growth_rate", [
        ("contraction", None, 0, False, False),
        ("moderate", 0, 2, True, True),
        ("strong", 2, None, False, False)]),
    ("fed_funds_band", "federal_funds_rate", [
        ("low", 0, 2, True, False),
        ("moderate", 2, 5, True, True),
        ("high", 5, None, False, False)]),
    ("retail_sales_band", "retail_sales", [
        ("decline", None, 0, False, False),
        ("moderate", 0, 5, True, True),
        ("strong", 5, None, False, False)]),
]


def _band(c: Column, bands) -> Column:
    expr = None
    for label, lo, hi, lo_inc, hi_inc in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_inc else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if hi_inc else (c < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def indicator_bands() -> list[Column]:
    """One label column per documented indicator; NULL outside every band."""
    return [_band(F.col(src), bands).alias(out)
            for out, src, bands in INDICATOR_BANDS]
