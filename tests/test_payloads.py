"""Document validation and flattening rules on small hand-built payloads.

All documents below are made up for the tests.
"""

import json
from datetime import datetime

from tillwise.plans import loads as L

T0 = datetime(2021, 1, 10, 8, 0)
T1 = datetime(2021, 2, 10, 8, 0)


def sales_doc(states, month="2020-01-01", last_updated="2020-02-05", store_id=7,
              national=(1000.0, 500.0)):
    return json.dumps({
        "metadata": {"last_updated": last_updated, "store_id": store_id, "source": "x"},
        "sales_data": {month: {
            "national_total": {"category_445": national[0], "category_448": national[1]},
            "states": states}}})


def entry(s445, sh445, s448=10.0, sh448=0.01):
    return {"category_445": {"sales_value": s445, "state_share": sh445},
            "category_448": {"sales_value": s448, "state_share": sh448}}


def feed(spark, rows):
    return spark.createDataFrame(
        [(f, 1, t, b) for f, t, b in rows],
        "file_name string, batch_id bigint, landed_at timestamp_ntz, body string")


def test_sales_document_reasons(spark):
    no_448 = sales_doc({"TX": {"category_445": {"sales_value": 1.0, "state_share": 0.1}}})
    rows = [
        ("a", T0, None), ("b", T0, "   "), ("c", T0, '{"metadata": {'),
        ("d", T0, no_448), ("e", T0, sales_doc({"TX": entry(1.0, 0.1)}, last_updated="2020-13-40")),
        ("f", T0, json.dumps({"metadata": {"last_updated": "2020-01-01", "store_id": 1},
                              "sales_data": {}})),
        ("g", T0, sales_doc({"TX": entry(1.0, 0.1)}, store_id=1.5)),
        ("h", T0, "[1, 2]"),
    ]
    got = {r["file_name"]: r["reason"] for r in
           L.sales_rejections_from(feed(spark, rows)).collect()}
    assert got == {"a": "empty", "b": "empty", "c": "unparseable", "d": "missing_key",
                   "e": "missing_key", "f": "no_data", "g": "missing_key",
                   "h": "unparseable"}


def test_sales_records_normalise_and_reject(spark):
    body = sales_doc({" tx": entry(5.0, 0.2), "TXS": entry(1.0, 0.1),
                      "ca": entry(None, 0.3), "NY": entry(2.0, 0.4)}, month="2020-03")
    nan_body = body.replace('"sales_value": 2.0', '"sales_value": NaN')
    f = feed(spark, [("a", T0, nan_body)])
    loaded = {(r["state"], str(r["month"])): r for r in L.load_retail_sales_from(f).collect()}
    assert set(loaded) == {("TX", "2020-03-01")}
    assert loaded[("TX", "2020-03-01")]["category_445_sales"] == 5.0
    assert loaded[("TX", "2020-03-01")]["last_updated"] == datetime(2020, 2, 5)
    rej = sorted((r["state_key"], r["reason"]) for r in L.sales_rejections_from(f).collect())
    assert rej == [("NY", "null_measure"), ("TXS", "bad_state"), ("ca", "null_measure")]


def test_sales_last_landing_wins_and_copies_change_nothing(spark):
    old = sales_doc({"TX": entry(1.0, 0.1)}, last_updated="2020-02-01")
    new = sales_doc({"TX": entry(2.0, 0.2)}, last_updated="2020-03-01")
    rows = [("q1_r1", T0, old), ("q1_r2", T1, new), ("q1_r1", T0, old), ("q1_r2", T1, new)]
    out = L.load_retail_sales_from(feed(spark, rows)).collect()
    assert len(out) == 1 and out[0]["category_445_sales"] == 2.0
    # Same landing time: the later file name wins.
    rows = [("b", T0, old), ("a", T0, new)]
    out = L.load_retail_sales_from(feed(spark, rows)).collect()
    assert out[0]["category_445_sales"] == 1.0


def ind_feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, body string")


def test_indicator_metric_rules(spark):
    body = json.dumps({"2020-01-01": {
        "consumer_confidence": {"value": 101.5},
        "unemployment_rate": {"value": "3.55"},
        "inflation_rate": {"value": "."},
        "gdp_growth_rate": 2.5,
        "federal_funds_rate": {"units": "percent", "observed": 3.58},
        "retail_sales": {"value": None},
        "housing_starts": {"value": 9.0}}})
    later = json.dumps({"2020-01-01": {"consumer_confidence": {"value": 99.0}}})
    rows = [("i1", T0, body), ("i2", T1, later), ("e", T1, "{}"), ("n", T1, None)]
    out = L.load_economic_indicators_from(ind_feed(spark, rows[:1])).collect()[0]
    assert out["consumer_confidence"] == 101.5 and out["unemployment_rate"] == 3.55
    assert out["inflation_rate"] is None and out["gdp_growth_rate"] is None
    assert out["federal_funds_rate"] is None and out["retail_sales"] is None
    # A later delivery replaces all six metrics, NULLs included.
    out = L.load_economic_indicators_from(ind_feed(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["consumer_confidence"] == 99.0 and out[0]["unemployment_rate"] is None


def weather_body(entries):
    return json.dumps({"weather_data": entries})


def wmonth(temp=10.0, sun=100.0, drop=None):
    m = {k: {"mean": v} for k, v in [("temp", temp), ("pressure", 1010.0),
                                      ("humidity", 50.0), ("wind", 3.0),
                                      ("precipitation", 40.0), ("clouds", 30.0)]}
    m["sunshine_hours_total"] = sun
    if drop:
        m.pop(drop)
    return m


def test_weather_rules(spark):
    good = weather_body([{"state_name": "tx", "monthly_weather": {"1": wmonth(5.0)}},
                         {"state_name": "TX", "monthly_weather": {"01": wmonth(7.0)}},
                         {"state_name": "CA", "monthly_weather": {"02": wmonth(None)}}])
    missing = weather_body([{"state_name": "NY", "monthly_weather": {"3": wmonth(drop="sunshine_hours_total")}}])
    rows = [("w1", T0, good), ("w2", T0, missing), ("w3", T0, '{"status": "no data"}')]
    out = L.load_weather_stats_from(ind_feed(spark, rows)).collect()
    assert [(r["state"], r["month"], r["mean_temp"]) for r in out] == [("TX", "01", 7.0)]
    rej = L.weather_rejections_from(ind_feed(spark, rows)).collect()
    assert sorted(r["reason"] for r in rej) == ["missing_key", "null_measure"]
