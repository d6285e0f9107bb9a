"""The monthly job writes and publishes its tables, and the quality gate
decides whether the history snapshot is written."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.plans import checks, history
from tillwise.sources.tables import RAW_SCHEMAS


def test_gate_blocks_on_any_failed_test(spark):
    # Made-up test report rows for the gate.
    rows = [("t", "c1", "not_null", 0, "pass"), ("t", "c2", "not_null", 3, "fail")]
    report = spark.createDataFrame(
        rows, "table_name string, column_name string, rule string, failures bigint, status string")
    assert checks.gate_from(report).first()["verdict"] == "fail"
    assert checks.gate_from(report.filter("status = 'pass'")).first()["verdict"] == "pass"


def sales_file(month, store, value, last_updated="2024-01-31"):
    """A sales document of one store and month, made up for the test."""
    entry = {c: {"sales_value": value, "state_share": 0.5} for c in ("category_445", "category_448")}
    return json.dumps({"metadata": {"last_updated": last_updated, "store_id": store, "source": "test"},
                       "sales_data": {month: {"national_total": {"category_445": 10.0, "category_448": 10.0},
                                              "states": {"TX": entry}}}})


def landing(spark, folder, sales):
    """A landing folder with these sales files and empty other feeds."""
    rows = [(name, 1, at, body) for name, at, body in sales]
    spark.createDataFrame(rows, RAW_SCHEMAS["sales_feed"]).write.mode("overwrite").parquet(f"{folder}/sales_feed.parquet")
    for feed in ("indicator_feed", "weather_feed"):
        spark.createDataFrame([], RAW_SCHEMAS[feed]).write.mode("overwrite").parquet(f"{folder}/{feed}.parquet")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
