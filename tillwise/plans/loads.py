"""Loading the landed feeds into the stored tables.

Each load validates every document, flattens valid ones into records,
rejects records that cannot be keyed or lack a measure, and keeps the last
applied record per key.  "Last applied" follows landing order: ``landed_at``,
then ``file_name`` (then the position inside the file).  Because the winner
is chosen by an aggregate rather than by replaying statements one by one,
re-landed copies of a file change nothing and the load is idempotent for a
fixed ``now``.

The functions ending in ``_from`` take DataFrames and are the reusable
operators; the others read a data folder and serve as named queries.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import clean_state
from tillwise.operators.latest import latest_per_key
from tillwise.sources import payloads as P
from tillwise.sources.tables import Tables

# Default run time of the monthly job: 08:00 on the 5th, after the last
# landings of the feeds.  Every job takes ``now`` as a parameter.
DEFAULT_NOW = datetime(2025, 8, 5, 8, 0, 0)

SALES_KEY = ["month", "state", "store_id"]
SALES_COLUMNS = [
    "month", "state", "store_id", "category_445_sales", "category_445_share",
    "category_448_sales", "category_448_share", "national_445_total",
    "national_448_total", "last_updated", "loaded_at",
]
INDICATOR_COLUMNS = ["month", *P.INDICATOR_METRICS, "last_updated", "loaded_at"]
WEATHER_COLUMNS = ["state", "month", *P.WEATHER_MEASURES, "loaded_at"]
BUSINESS_COLUMNS = [
    "month", "state", "store_id", "category_code", "inventory_value",
    "storage_cost", "insurance_cost", "obsolescence_cost",
    "total_carrying_cost", "stockout_events", "total_demand",
    "lost_sales_value", "labor_hours_planned", "labor_hours_actual",
    "decision_request_time", "decision_made_time", "loaded_at",
]


#: Which file a record came from: the order in which records apply.
SOURCE = ["landed_at", "file_name"]


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def _parsed(feed: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The feed's documents, parsed.  A feed that was parsed before, and maybe
    stored, stays as it is, so that several jobs can share one parse."""
    return feed if "reason" in feed.columns else parse(feed.select("file_name", "landed_at", "body"))


# ---------------------------------------------------------------------------
# sales


def sales_records_from(feed: DataFrame) -> DataFrame:
    """All records of valid sales documents, accepted or rejected."""
    parsed = _parsed(feed, P.parse_sales)
    return P.sales_records(parsed)


def accepted_sales_from(feed: DataFrame) -> DataFrame:
    """The records that the load takes."""
    return sales_records_from(feed).filter(F.col("reject").isNull())


def sales_batch_from(feed: DataFrame) -> DataFrame:
    """Accepted records reduced to the last applied one per key, with the file
    it came from (no audit column yet)."""
    recs = accepted_sales_from(feed)
    cols = ["landed_at", "file_name", "month_pos", "state_pos",
            *P.SALES_MEASURES, "last_updated"]
    latest = latest_per_key(recs.select(*SALES_KEY, *cols), SALES_KEY,
                            ["landed_at", "file_name", "month_pos", "state_pos"])
    return latest.select(*SALES_KEY, *P.SALES_MEASURES, "last_updated", *SOURCE)


def load_retail_sales_from(feed: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The stored sales table built from ``feed`` into an empty target."""
    return (sales_batch_from(feed)
            .withColumn("loaded_at", _ts(now))
            .select(*SALES_COLUMNS))


def sales_rejections_from(feed: DataFrame) -> DataFrame:
    """Every refused document (one row per feed row) and refused record."""
    parsed = _parsed(feed, P.parse_sales)
    bad_docs = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "landed_at", "store_id",
        F.lit(None).cast("string").alias("month_key"),
        F.lit(None).cast("string").alias("state_key"),
        F.col("reason"))
    bad_recs = P.sales_records(parsed).filter(F.col("reject").isNotNull()).select(
        "file_name", "landed_at", "store_id", "month_key", "state_key",
        F.col("reject").alias("reason"))
    return bad_docs.unionByName(bad_recs)


def flatten_sales_from(feed: DataFrame) -> DataFrame:
    return sales_records_from(feed).select(
        "file_name", "landed_at", "store_id", "month_key", "state_key",
        "month", "state", *P.SALES_MEASURES, "last_updated")


def load_retail_sales(spark: SparkSession, data_dir: str,
                      now: datetime = DEFAULT_NOW) -> DataFrame:
    """Validate, flatten, conform and upsert all landed sales documents."""
    return load_retail_sales_from(Tables(spark, data_dir).sales_feed, now)


def rejected_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales documents and records the load refuses, with the first reason."""
    return sales_rejections_from(Tables(spark, data_dir).sales_feed)


def flatten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales documents as raw (month, state) records, before conforming."""
    return flatten_sales_from(Tables(spark, data_dir).sales_feed)


# ---------------------------------------------------------------------------
# indicators


def indicator_records_from(feed: DataFrame) -> DataFrame:
    parsed = _parsed(feed, P.parse_indicators)
    return P.indicator_records(parsed)


def accepted_indicator_from(feed: DataFrame) -> DataFrame:
    """The records that the load takes."""
    return indicator_records_from(feed).filter(F.col("month").isNotNull())


def indicator_batch_from(feed: DataFrame) -> DataFrame:
    """Last applied record per month, all six metrics taken together."""
    recs = accepted_indicator_from(feed)
    latest = latest_per_key(
        recs.select("month", "landed_at", "file_name", "month_pos",
                    *P.INDICATOR_METRICS),
        ["month"], ["landed_at", "file_name", "month_pos"])
    return latest.select("month", *P.INDICATOR_METRICS, *SOURCE)


def load_economic_indicators_from(feed: DataFrame,
                                  now: datetime = DEFAULT_NOW) -> DataFrame:
    return (indicator_batch_from(feed)
            .withColumn("last_updated", _ts(now))
            .withColumn("loaded_at", _ts(now))
            .select(*INDICATOR_COLUMNS))


def load_economic_indicators(spark: SparkSession, data_dir: str,
                             now: datetime = DEFAULT_NOW) -> DataFrame:
    """Flatten indicator deliveries and upsert them by month."""
    return load_economic_indicators_from(Tables(spark, data_dir).indicator_feed, now)


def indicator_rejections_from(feed: DataFrame) -> DataFrame:
    """Refused indicator files with the reason.  A file is taken or refused as
    a whole, so there are no refused records."""
    parsed = _parsed(feed, P.parse_indicators)
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "landed_at", "reason")


def flatten_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid indicator deliveries as one record per file and month."""
    recs = indicator_records_from(Tables(spark, data_dir).indicator_feed)
    return recs.select("file_name", "landed_at", "month", *P.INDICATOR_METRICS)


# ---------------------------------------------------------------------------
# weather


def weather_records_from(feed: DataFrame) -> DataFrame:
    parsed = _parsed(feed, P.parse_weather)
    return P.weather_records(parsed)


def accepted_weather_from(feed: DataFrame) -> DataFrame:
    """The records that the load takes."""
    return weather_records_from(feed).filter(F.col("reject").isNull())


def weather_batch_from(feed: DataFrame) -> DataFrame:
    recs = accepted_weather_from(feed)
    latest = latest_per_key(
        recs.select("state", "month", "landed_at", "file_name", "position",
                    "month_pos", *P.WEATHER_MEASURES),
        ["state", "month"], ["landed_at", "file_name", "position", "month_pos"])
    return latest.select("state", "month", *P.WEATHER_MEASURES, *SOURCE)


def load_weather_stats_from(feed: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    return (weather_batch_from(feed).withColumn("loaded_at", _ts(now))
            .select(*WEATHER_COLUMNS))


def load_weather_stats(spark: SparkSession, data_dir: str,
                       now: datetime = DEFAULT_NOW) -> DataFrame:
    """Flatten climate files and upsert by (state, month of year)."""
    return load_weather_stats_from(Tables(spark, data_dir).weather_feed, now)


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid climate files as one record per state entry and month key."""
    recs = weather_records_from(Tables(spark, data_dir).weather_feed)
    return recs.select("file_name", "landed_at", "position", "state", "month",
                       *P.WEATHER_MEASURES)


def weather_rejections_from(feed: DataFrame) -> DataFrame:
    """Refused climate files and records, with the first reason."""
    parsed = _parsed(feed, P.parse_weather)
    bad_files = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "landed_at", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("month_key"), "reason")
    bad_recs = P.weather_records(parsed).filter(F.col("reject").isNotNull()).select(
        "file_name", "landed_at", "position", "month_key",
        F.col("reject").alias("reason"))
    return bad_files.unionByName(bad_recs)


# ---------------------------------------------------------------------------
# validation of all feeds


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every landed file of the three feeds."""
    t = Tables(spark, data_dir)
    cols = ["file_name", "landed_at", "body"]
    parts = [
        ("sales", P.parse_sales(t.sales_feed.select(*cols))),
        ("indicators", P.parse_indicators(t.indicator_feed.select(*cols))),
        ("weather", P.parse_weather(t.weather_feed.select(*cols))),
    ]
    out = None
    for feed, parsed in parts:
        part = parsed.select(F.lit(feed).alias("feed"), "file_name", "landed_at",
                             F.col("reason").isNull().alias("valid"), "reason")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# business performance


def _conformed_operations(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[clean_state(F.col(c)).alias(c) if c == "state"
          else F.trim(F.col(c)).alias(c) if c == "category_code"
          else F.col(c) for c in BUSINESS_COLUMNS])


def business_performance_split(raw: DataFrame):
    """(kept rows, rejected rows with ``reason``) of the operations table.

    Exact copies collapse first (a map-side-combined ``distinct``).  Per
    (month, store_id, category_code) the row with the greatest ``loaded_at``
    wins, NULL lowest; distinct rows tying on it make the key ambiguous.
    Key groups are small after the copies collapse, so a window per key is
    bounded.
    """
    from pyspark.sql import Window

    conf = _conformed_operations(raw)
    bad_cat = ~F.coalesce(F.col("category_code").isin("445", "448"), F.lit(False))
    rejected_cat = conf.filter(bad_cat).withColumn("reason", F.lit("bad_category"))
    rows = conf.filter(~bad_cat).distinct()
    key = ["month", "store_id", "category_code"]
    w = Window.partitionBy(*key).orderBy(F.col("loaded_at").desc_nulls_last())
    ranked = rows.withColumn("_rank", F.rank().over(w))
    top = ranked.filter(F.col("_rank") == 1)
    wk = Window.partitionBy(*key)
    top = top.withColumn("_ties", F.count(F.lit(1)).over(wk))
    kept = top.filter(F.col("_ties") == 1).select(*BUSINESS_COLUMNS)
    ambiguous = (top.filter(F.col("_ties") > 1).select(*BUSINESS_COLUMNS)
                 .withColumn("reason", F.lit("ambiguous")))
    return kept, rejected_cat.unionByName(ambiguous)


def load_business_performance_from(raw: DataFrame) -> DataFrame:
    return business_performance_split(raw)[0]


def load_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed operations rows, latest statement per month, store, category."""
    return load_business_performance_from(Tables(spark, data_dir).business_performance)


def rejected_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate files and records the weather load refuses, with the first reason."""
    return weather_rejections_from(Tables(spark, data_dir).weather_feed)


def rejected_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations rows the load refuses: unknown category or an ambiguous
    latest statement."""
    return business_performance_split(Tables(spark, data_dir).business_performance)[1]
