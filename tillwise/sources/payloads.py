"""Validation and flattening of the landed JSON payloads.

Each feed row holds one JSON document in ``body``.  Parsing happens with
``from_json`` into declared map and struct types and the checks are
higher-order functions (``exists``, ``forall``) over those maps, so the whole
step is a narrow, per-row transformation inside the JVM: it scales with the
number of files and never shuffles.

Key presence matters (a missing key makes a document invalid, a present key
holding NULL only rejects the record), so nested objects are read as
``map<string, string>``: a key that is present maps to its text, possibly
NULL, and ``map_contains_key`` tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (clean_state, is_state_code,
                                        month_start, to_double)

TEXT_MAP = "map<string,string>"

CATEGORIES = ("445", "448")

# ---------------------------------------------------------------------------
# shared helpers


def _has(m: Column, *keys: str) -> Column:
    """True when the map is not NULL and holds every key (values may be NULL)."""
    cond = m.isNotNull()
    for k in keys:
        cond = cond & F.map_contains_key(m, k)
    return F.coalesce(cond, F.lit(False))


def _blank(body: Column) -> Column:
    return body.isNull() | (F.trim(body) == "")


def _first_reason(*pairs) -> Column:
    """First label whose condition holds, else NULL."""
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


# ---------------------------------------------------------------------------
# sales documents

SALES_DOC = (
    "struct<metadata: map<string,string>, sales_data: map<string, struct<"
    "national_total: map<string,string>, "
    "states: map<string, struct<category_445: map<string,string>, "
    "category_448: map<string,string>>>>>>")


def _sales_entry_ok(entry: Column) -> Column:
    """A month entry holds both national totals and a non-empty states object
    whose entries hold both categories with sales_value and state_share."""
    def state_ok(sv):
        conds = [sv.isNotNull()]
        for c in CATEGORIES:
            cat = sv[f"category_{c}"]
            conds.append(_has(cat, "sales_value", "state_share"))
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return F.coalesce(out, F.lit(False))

    states = entry["states"]
    return (entry.isNotNull()
            & _has(entry["national_total"], "category_445", "category_448")
            & states.isNotNull() & (F.size(states) > 0)
            & F.forall(F.map_values(states), state_ok))


def parse_sales(feed: DataFrame) -> DataFrame:
    """Add ``doc``, ``store_id``, ``last_updated`` and ``reason`` to feed rows.

    ``reason`` is NULL for a valid document, else the first of ``empty``,
    ``unparseable``, ``missing_key`` and ``no_data``.
    """
    body = F.col("body")
    top = F.from_json(body, TEXT_MAP)
    doc = F.from_json(body, SALES_DOC)
    meta = F.col("doc.metadata")
    data = F.col("doc.sales_data")
    lu_text = meta["last_updated"]
    sid_text = meta["store_id"]
    last_updated = F.when(lu_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                          F.try_to_date(lu_text, "yyyy-MM-dd"))
    store_id = F.when(sid_text.rlike(r"^-?\d+$"), sid_text.try_cast("bigint"))
    missing = (~_has(meta, "last_updated", "store_id")
               | last_updated.isNull() | store_id.isNull() | data.isNull()
               | ~F.coalesce(F.forall(F.map_values(data), _sales_entry_ok),
                             F.lit(False)))
    return (feed
            .withColumn("_top_ok", top.isNotNull())
            .withColumn("doc", doc)
            .select(
                *[c for c in feed.columns],
                F.col("doc"),
                store_id.alias("store_id"),
                F.to_timestamp_ntz(last_updated.cast("string"))
                .alias("last_updated"),
                _first_reason(
                    (_blank(body), "empty"),
                    (~F.col("_top_ok"), "unparseable"),
                    (missing, "missing_key"),
                    (F.size(data) == 0, "no_data"),
                ).alias("reason")))


SALES_MEASURES = [
    "category_445_sales", "category_445_share",
    "category_448_sales", "category_448_share",
    "national_445_total", "national_448_total",
]


def sales_records(parsed: DataFrame) -> DataFrame:
    """Explode valid parsed documents to one record per (month, state) entry.

    Carries the raw keys, their positions in the document (for a stable
    last-wins order inside one file), the normalised month and state, the six
    measures with NaN turned into NULL, and ``reject`` (``bad_state``,
    ``null_measure``, ``bad_month`` or NULL).
    """
    valid = parsed.filter(F.col("reason").isNull())
    months = valid.select(
        "*", F.posexplode("doc.sales_data").alias("month_pos", "month_key", "entry"))
    states = months.select(
        "*", F.posexplode("entry.states").alias("state_pos", "state_key", "sv"))
    sv = F.col("sv")
    nat = F.col("entry.national_total")
    out = states.select(
        *[c for c in parsed.columns if c not in ("doc", "reason", "body")],
        "month_pos", "state_pos", "month_key", "state_key",
        month_start(F.col("month_key")).alias("month"),
        clean_state(F.col("state_key")).alias("state"),
        to_double(sv["category_445"]["sales_value"]).alias("category_445_sales"),
        to_double(sv["category_445"]["state_share"]).alias("category_445_share"),
        to_double(sv["category_448"]["sales_value"]).alias("category_448_sales"),
        to_double(sv["category_448"]["state_share"]).alias("category_448_share"),
        to_double(nat["category_445"]).alias("national_445_total"),
        to_double(nat["category_448"]).alias("national_448_total"),
    )
    any_null = F.lit(False)
    for m in SALES_MEASURES:
        any_null = any_null | F.col(m).isNull()
    return out.withColumn("reject", _first_reason(
        (~F.coalesce(is_state_code(F.col("state")), F.lit(False)), "bad_state"),
        (any_null, "null_measure"),
        (F.col("month").isNull(), "bad_month"),
    ))


# ---------------------------------------------------------------------------
# indicator deliveries

INDICATOR_METRICS = [
    "consumer_confidence", "unemployment_rate", "inflation_rate",
    "gdp_growth_rate", "federal_funds_rate", "retail_sales",
]

INDICATOR_DOC = "map<string, map<string,string>>"


def _metric_value(metric_text: Column) -> Column:
    """Number under ``value`` when the metric is an object holding it."""
    obj = F.from_json(metric_text, TEXT_MAP)
    return F.when(_has(obj, "value"), to_double(obj["value"]))


def parse_indicators(feed: DataFrame) -> DataFrame:
    """Add ``doc`` and ``reason`` (``empty``, ``unparseable``, ``no_data``)."""
    body = F.col("body")
    doc = F.from_json(body, INDICATOR_DOC)
    is_month = lambda k: k.rlike(r"^\d{4}-\d{2}-\d{2}$") & k.try_cast("date").isNotNull()
    keys_ok = F.forall(F.map_keys(doc), is_month)
    values_ok = F.forall(F.map_values(doc), lambda v: v.isNotNull())
    return feed.select(
        *feed.columns, doc.alias("doc"),
        _first_reason(
            (_blank(body), "empty"),
            (doc.isNull(), "unparseable"),
            (~F.exists(F.map_keys(doc), is_month), "no_data"),
            (~F.coalesce(keys_ok & values_ok, F.lit(False)), "unparseable"),
        ).alias("reason"))


def indicator_records(parsed: DataFrame) -> DataFrame:
    """One record per (valid file, month key) with the six metrics."""
    valid = parsed.filter(F.col("reason").isNull())
    exploded = valid.select(
        *[c for c in parsed.columns if c not in ("doc", "reason")],
        F.posexplode("doc").alias("month_pos", "month_key", "metrics"))
    return exploded.select(
        *[c for c in parsed.columns if c not in ("doc", "reason", "body")],
        "month_pos",
        F.col("month_key").try_cast("date").alias("month"),
        *[_metric_value(F.col("metrics")[m]).alias(m) for m in INDICATOR_METRICS])


# ---------------------------------------------------------------------------
# climate files

WEATHER_MEANS = [
    ("temp", "mean_temp"), ("pressure", "mean_pressure"),
    ("humidity", "mean_humidity"), ("wind", "mean_wind"),
    ("precipitation", "mean_precipitation"), ("clouds", "mean_clouds"),
]
WEATHER_MEASURES = [out for _, out in WEATHER_MEANS] + ["sunshine_hours_total"]

WEATHER_MONTH_DOC = "map<string, map<string,string>>"


def _weather_month_ok(mv: Column) -> Column:
    cond = _has(mv, *[k for k, _ in WEATHER_MEANS], "sunshine_hours_total")
    for k, _ in WEATHER_MEANS:
        cond = cond & _has(F.from_json(mv[k], TEXT_MAP), "mean")
    return F.coalesce(cond, F.lit(False))


def _weather_entry_ok(entry: Column) -> Column:
    months = F.from_json(entry["monthly_weather"], WEATHER_MONTH_DOC)
    return F.coalesce(
        _has(entry, "state_name", "monthly_weather") & months.isNotNull()
        & F.forall(F.map_values(months), _weather_month_ok),
        F.lit(False))


def parse_weather(feed: DataFrame) -> DataFrame:
    """Add ``entries`` and ``reason`` (``empty``, ``unparseable``,
    ``missing_key``).  A body without ``weather_data`` is valid and empty."""
    body = F.col("body")
    top = F.from_json(body, TEXT_MAP)
    wd_text = top["weather_data"]
    entries = F.from_json(wd_text, "array<map<string,string>>")
    has_wd = _has(top, "weather_data") & wd_text.isNotNull()
    return feed.select(
        *feed.columns,
        F.when(has_wd, entries).alias("entries"),
        _first_reason(
            (_blank(body), "empty"),
            (top.isNull(), "unparseable"),
            (has_wd & entries.isNull(), "unparseable"),
            (has_wd & ~F.coalesce(F.forall(entries, _weather_entry_ok),
                                  F.lit(False)), "missing_key"),
        ).alias("reason"))


def weather_records(parsed: DataFrame) -> DataFrame:
    """One record per (valid file, state entry, month key).

    ``position`` is the entry's 0-based index in ``weather_data``; ``month``
    is the key as an integer written with two digits; ``reject`` is
    ``bad_state``, ``null_measure``, ``bad_month`` or NULL.
    """
    valid = parsed.filter(F.col("reason").isNull() & F.col("entries").isNotNull())
    base = [c for c in parsed.columns if c not in ("entries", "reason", "body")]
    ents = valid.select(*base, F.posexplode("entries").alias("position", "entry"))
    months = ents.select(
        *base, "position",
        F.col("entry")["state_name"].alias("state_name"),
        F.posexplode(F.from_json(F.col("entry")["monthly_weather"],
                                 WEATHER_MONTH_DOC)).alias("month_pos", "month_key", "mv"))
    mv = F.col("mv")
    month_num = F.trim(F.col("month_key")).try_cast("int")
    out = months.select(
        *base, F.col("position").cast("int").alias("position"), "month_pos",
        "month_key",
        clean_state(F.col("state_name")).alias("state"),
        F.when(month_num.between(1, 12), F.lpad(month_num.cast("string"), 2, "0"))
        .alias("month"),
        *[to_double(F.from_json(mv[k], TEXT_MAP)["mean"]).alias(out)
          for k, out in WEATHER_MEANS],
        to_double(mv["sunshine_hours_total"]).alias("sunshine_hours_total"),
    )
    any_null = F.lit(False)
    for m in WEATHER_MEASURES:
        any_null = any_null | F.col(m).isNull()
    return out.withColumn("reject", _first_reason(
        (~F.coalesce(is_state_code(F.col("state")), F.lit(False)), "bad_state"),
        (any_null, "null_measure"),
        (F.col("month").isNull(), "bad_month"),
    ))
