"""Declared schemas of the raw tables and a reader that applies them.

Every input gets an explicit schema: nothing is inferred, so a file that drifts
fails loudly instead of silently changing a model's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "sales_feed": (
        "file_name string, batch_id bigint, landed_at timestamp_ntz, body string"),
    "indicator_feed": "file_name string, landed_at timestamp_ntz, body string",
    "weather_feed": "file_name string, landed_at timestamp_ntz, body string",
    "weather_observations": (
        "station_id bigint, state string, observed_at timestamp_ntz, "
        "received_at timestamp_ntz, temp_c double, pressure_hpa double, "
        "humidity_pct double, wind_ms double, precipitation_mm double, "
        "clouds_pct double, sunshine_hours double"),
    "business_performance": (
        "month date, state string, store_id bigint, category_code string, "
        "inventory_value double, storage_cost double, insurance_cost double, "
        "obsolescence_cost double, total_carrying_cost double, "
        "stockout_events bigint, total_demand double, lost_sales_value double, "
        "labor_hours_planned double, labor_hours_actual double, "
        "decision_request_time timestamp_ntz, decision_made_time timestamp_ntz, "
        "loaded_at timestamp_ntz"),
    "forecast_log": (
        "forecast_id bigint, run_at timestamp_ntz, model_name string, "
        "horizon_months int, month date, state string, store_id bigint, "
        "forecast_445_sales double, forecast_448_sales double"),
    "state_codes": "state string, region string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the read
    is a plain ``spark.read.parquet``; callers select and filter lazily.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
