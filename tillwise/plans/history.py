"""History: type-2 snapshots, revision histories, as-of views, backtests and
incremental upserts.

Two kinds of history are kept:

- ``snapshot_metrics`` versions every row of the analysis mart on each run
  (its change time is the run time), like a timestamp-strategy snapshot.
- ``snapshot_sources`` replays the sales feed file by file and opens a new
  version only when a value really changes, which gives an honest
  as-of view of what was known when (``snapshot_as_of``).

Revision histories are windows per key over the files that touched it; a key
is touched by a handful of deliveries, and exact copies of a file collapse
in a combining aggregate first, so these windows stay small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.latest import latest_per_key
from tillwise.operators.upsert import upsert
from tillwise.plans import loads as L
from tillwise.plans.models import MART_RETAIL_COLUMNS, models
from tillwise.sources import payloads as P
from tillwise.sources.tables import Tables

MART_KEY = ["month", "state", "store_id"]
HISTORY_COLUMNS = [*MART_RETAIL_COLUMNS, "updated_at", "valid_from", "valid_to"]
HISTORY_SCHEMA = (
    "month date, state string, store_id bigint, category_445_sales double, "
    "category_448_sales double, mom_growth_445 double, mom_growth_448 double, "
    "seasonal_index_445 double, seasonal_index_448 double, "
    "consumer_confidence double, unemployment_rate double, inflation_rate double, "
    "mean_temp double, mean_precipitation double, temp_category string, "
    "precipitation_category string, updated_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz")

# Run time of the earlier load in the upsert jobs: the monthly run just after
# the default cutoff.
DEFAULT_NOW1 = datetime(2023, 1, 5, 8, 0, 0)
DEFAULT_CUTOFF = datetime(2023, 1, 1, 0, 0, 0)


def _ts(v):
    return F.lit(v).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# type-2 snapshot of the analysis mart


def snapshot_step(opened: DataFrame, current: DataFrame, keys: list[str],
                  now: datetime) -> DataFrame:
    """What one snapshot run at ``now`` makes of the open versions.

    Those of keys in ``current`` close at ``now`` and every current row opens a
    new version.  Versions of vanished keys stay open.  A key that already has a
    version from ``now`` keeps it, so a repeated run changes nothing.
    """
    done = F.col("valid_from") >= _ts(now)
    cur_keys = current.select(*keys).distinct().withColumn("_cur", F.lit(True))
    old = opened.join(cur_keys, keys, "left").select(*[
        F.when(F.col("_cur") & ~done, _ts(now)).alias(c) if c == "valid_to" else F.col(c)
        for c in opened.columns])
    new = current.join(opened.filter(done).select(*keys), keys, "left_anti").select(
        *[c for c in opened.columns if c not in ("updated_at", "valid_from", "valid_to")],
        _ts(now).alias("updated_at"), _ts(now).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return old.unionByName(new)


def snapshot_from(history: DataFrame, current: DataFrame, keys: list[str],
                  now: datetime) -> DataFrame:
    """New history after one snapshot run at ``now``: closed versions as they
    are, open ones by :func:`snapshot_step`."""
    return history.filter("valid_to is not null").unionByName(
        snapshot_step(history.filter("valid_to is null"), current, keys, now))


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def snapshot_metrics(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW,
                     history: DataFrame | None = None) -> DataFrame:
    """Type-2 history of the analysis mart after a run at ``now``."""
    hist = history if history is not None else empty_history(spark)
    mart = models(spark, data_dir, now).mart_retail_analysis
    return snapshot_from(hist, mart, MART_KEY, now).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# value-based revision histories of the stored tables

SOURCE_HISTORY_COLUMNS = [*L.SALES_KEY, *P.SALES_MEASURES, "last_updated",
                          "valid_from", "valid_to"]
_PERIOD = "valid_from timestamp_ntz, valid_to timestamp_ntz"
SALES_HISTORY_SCHEMA = (
    "month date, state string, store_id bigint, "
    + "".join(f"{m} double, " for m in P.SALES_MEASURES)
    + f"last_updated timestamp_ntz, {_PERIOD}")
INDICATOR_HISTORY_SCHEMA = (
    "month date, " + "".join(f"{m} double, " for m in P.INDICATOR_METRICS) + _PERIOD)
WEATHER_HISTORY_SCHEMA = (
    "state string, month string, "
    + "".join(f"{m} double, " for m in P.WEATHER_MEASURES) + _PERIOD)


def _versions(records: DataFrame, opened: DataFrame | None, keys: list[str],
              values: list[str], order: list[str]) -> DataFrame:
    """Versions of each key, one per unbroken run of records with equal ``values``.

    ``opened`` holds the versions still open from earlier files; they go before
    the ``records``, all of which landed later.
    """
    if opened is not None:
        records = records.unionByName(
            opened.withColumnRenamed("valid_from", "landed_at").drop("valid_to"),
            allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(*order)
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(w))
    return records.withColumn("_same", same).filter(~F.col("_same")).select(
        *[c for c in records.columns if c not in order],
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(w).alias("valid_to"))


def sales_versions_from(feed: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Versions of each sales key as files land (see module docstring)."""
    recs = L.sales_records_from(feed).filter(F.col("reject").isNull())
    file_key = [*L.SALES_KEY, "landed_at", "file_name"]
    # Each file's winning record per key; copies of a file collapse here.
    per_file = latest_per_key(
        recs.select(*file_key, "month_pos", "state_pos", *P.SALES_MEASURES,
                    "last_updated"),
        file_key, ["month_pos", "state_pos"]).drop("month_pos", "state_pos")
    versions = _versions(per_file, opened, L.SALES_KEY, P.SALES_MEASURES,
                         ["landed_at", "file_name"])
    return versions.filter(F.col("valid_to").isNull()
                           | (F.col("valid_to") > F.col("valid_from"))) \
        .select(*SOURCE_HISTORY_COLUMNS)


def indicator_versions_from(feed: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Versions of each month's indicators; files of one instant act together."""
    recs = L.indicator_records_from(feed).filter(F.col("month").isNotNull())
    at_once = latest_per_key(
        recs.select("month", "landed_at", "file_name", "month_pos", *P.INDICATOR_METRICS),
        ["month", "landed_at"], ["file_name", "month_pos"]).drop("file_name", "month_pos")
    return _versions(at_once, opened, ["month"], P.INDICATOR_METRICS, ["landed_at"])


def weather_versions_from(feed: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Versions of each state's weather per month of year; files of one instant
    act together."""
    recs = L.weather_records_from(feed).filter(F.col("reject").isNull())
    order = ["file_name", "position", "month_pos"]
    at_once = latest_per_key(
        recs.select("state", "month", "landed_at", *order, *P.WEATHER_MEASURES),
        ["state", "month", "landed_at"], order).drop(*order)
    return _versions(at_once, opened, ["state", "month"], P.WEATHER_MEASURES, ["landed_at"])


def snapshot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision history of the stored sales table, versioned on change."""
    return sales_versions_from(Tables(spark, data_dir).sales_feed)


def snapshot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision history of the stored indicator table, versioned on change."""
    return indicator_versions_from(Tables(spark, data_dir).indicator_feed)


def snapshot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision history of the stored weather table, versioned on change."""
    return weather_versions_from(Tables(spark, data_dir).weather_feed)


def snapshot_as_of(spark: SparkSession, data_dir: str,
                   t: datetime = datetime(2023, 1, 1)) -> DataFrame:
    """The stored sales table as it was known at time ``t``.

    Only files landed by then are read: the filter reaches the scan.
    """
    return L.sales_batch_from(_split(Tables(spark, data_dir).sales_feed, t)[0]).drop(*L.SOURCE)


# ---------------------------------------------------------------------------
# indicator vintages


def indicator_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest published value of each month's indicators and how
    often later deliveries changed it."""
    recs = L.indicator_records_from(Tables(spark, data_dir).indicator_feed) \
        .filter(F.col("month").isNotNull())
    file_key = ["month", "landed_at", "file_name"]
    per_file = latest_per_key(recs.select(*file_key, "month_pos", *P.INDICATOR_METRICS),
                              file_key, ["month_pos"])
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
               for m in P.INDICATOR_METRICS]
    long = per_file.select(*file_key, F.explode(F.array(*structs)).alias("_u")) \
        .select(*file_key, "_u.*")
    w = Window.partitionBy("month", "metric").orderBy("landed_at", "file_name")
    long = long.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_chg", (F.col("_rn") > 1) & ~F.col("value").eqNullSafe(F.lag("value").over(w)))
    order = F.struct("landed_at", "file_name")
    return long.groupBy("month", "metric").agg(
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
        F.count_if("_chg").alias("n_changes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max(F.when(F.col("_chg"), F.col("landed_at"))).alias("last_changed_at"))


# ---------------------------------------------------------------------------
# backtests


def backtest_features_as_of(spark: SparkSession, data_dir: str,
                            t: datetime = datetime(2023, 7, 1),
                            now: datetime = L.DEFAULT_NOW) -> DataFrame:
    """The feature view rebuilt from data landed by ``t``, months before ``t``."""
    feats = models(spark, data_dir, now, landed_by=t).feature_engineering
    return feats.filter(F.col("month") < _ts(t).cast("date"))


def late_revision_impact(spark: SparkSession, data_dir: str,
                         t1: datetime = datetime(2024, 1, 1),
                         t2: datetime = datetime(2025, 1, 1),
                         now: datetime = L.DEFAULT_NOW) -> DataFrame:
    """Recommendations that are new or changed once later data has landed."""
    cols = [*MART_KEY, "stock_recommendation_445", "stock_recommendation_448"]
    a = models(spark, data_dir, now, landed_by=t1).mart_inventory_planning.select(*cols) \
        .withColumn("_in_a", F.lit(True))
    b = models(spark, data_dir, now, landed_by=t2).mart_inventory_planning.select(*cols)
    j = b.alias("b").join(a.alias("a"), MART_KEY, "left")
    new = F.col("_in_a").isNull()
    diff = (~F.col("b.stock_recommendation_445").eqNullSafe(F.col("a.stock_recommendation_445"))
            | ~F.col("b.stock_recommendation_448").eqNullSafe(
                F.col("a.stock_recommendation_448")))
    return j.filter(new | diff).select(
        *MART_KEY,
        F.when(new, "new").otherwise("changed").alias("change"),
        F.col("a.stock_recommendation_445").alias("old_445"),
        F.col("b.stock_recommendation_445").alias("new_445"),
        F.col("a.stock_recommendation_448").alias("old_448"),
        F.col("b.stock_recommendation_448").alias("new_448"))


# ---------------------------------------------------------------------------
# upserts of a later batch into a stored table


def _split(feed: DataFrame, cutoff: datetime):
    c = _ts(cutoff)
    return feed.filter(F.col("landed_at") <= c), feed.filter(F.col("landed_at") > c)


def merge_sales(stored: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Stored sales with the records of newer files applied."""
    return upsert(stored, L.sales_batch_from(feed), L.SALES_KEY,
                  [*P.SALES_MEASURES, "last_updated"], now).select(*L.SALES_COLUMNS)


def merge_indicators(stored: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Stored indicators with newer deliveries applied: NULLs overwrite and a
    matched month keeps its first load time."""
    return upsert(stored, L.indicator_batch_from(feed), ["month"], P.INDICATOR_METRICS, now,
                  touch=["last_updated"], keep_on_match=["loaded_at"]) \
        .select(*L.INDICATOR_COLUMNS)


def merge_weather(stored: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Stored weather with newer climate files applied, the last record winning."""
    return upsert(stored, L.weather_batch_from(feed), ["state", "month"],
                  P.WEATHER_MEASURES, now).select(*L.WEATHER_COLUMNS)


def upsert_sales(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                 now1: datetime = DEFAULT_NOW1, now2: datetime = L.DEFAULT_NOW) -> DataFrame:
    """Stored sales (files landed by ``cutoff``) merged with the later batch."""
    early, late = _split(Tables(spark, data_dir).sales_feed, cutoff)
    return merge_sales(L.load_retail_sales_from(early, now1), late, now2)


def upsert_indicators(spark: SparkSession, data_dir: str,
                      cutoff: datetime = DEFAULT_CUTOFF, now1: datetime = DEFAULT_NOW1,
                      now2: datetime = L.DEFAULT_NOW) -> DataFrame:
    """Stored indicators merged with later deliveries."""
    early, late = _split(Tables(spark, data_dir).indicator_feed, cutoff)
    return merge_indicators(L.load_economic_indicators_from(early, now1), late, now2)


def upsert_weather(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                   now1: datetime = DEFAULT_NOW1, now2: datetime = L.DEFAULT_NOW) -> DataFrame:
    """Stored weather merged with later climate files."""
    early, late = _split(Tables(spark, data_dir).weather_feed, cutoff)
    return merge_weather(L.load_weather_stats_from(early, now1), late, now2)
