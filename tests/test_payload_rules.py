"""Payload rules on small documents made up for these tests."""

import json

from pyspark.sql import functions as F

from tillwise.functions.columns import to_double
from tillwise.sources import payloads


def test_only_numbers_are_read_as_numbers(spark):
    texts = {"5": 5.0, "-1.5e3": -1500.0, ".5": 0.5, "5f": None, "1d": None, "NaN": None, ".": None, "Infinity": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_double("t").alias("x"))
    assert {r["t"]: r["x"] for r in rows.collect()} == texts


def feed(spark, document):
    return spark.createDataFrame([("f", json.dumps(document))], "file_name string, body string").withColumn(
        "landed_at", F.lit("2024-01-01").cast("timestamp_ntz"))


def test_extra_keys_in_a_state_entry_are_ignored(spark):
    part = {"sales_value": 1.0, "state_share": 0.5}
    month = {"national_total": {"category_445": 2, "category_448": 2},
             "states": {"TX": {"category_445": part, "category_448": part, "note": "text", "n": 3}}}
    document = {"metadata": {"last_updated": "2024-01-01", "store_id": 1}, "sales_data": {"2024-01": month}}
    assert payloads.parse_sales(feed(spark, document)).first()["reason"] is None
    del month["states"]["TX"]["category_448"]
    assert payloads.parse_sales(feed(spark, document)).first()["reason"] == "missing_key"


def test_indicator_files_without_months_have_no_data(spark):
    assert payloads.parse_indicators(feed(spark, {"status": {"code": 1}})).first()["reason"] == "no_data"
    assert payloads.parse_indicators(feed(spark, {})).first()["reason"] == "no_data"
