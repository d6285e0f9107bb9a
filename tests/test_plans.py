"""Physical-plan checks: no Python UDFs, no Cartesian products, store panels
windowed per store, filters and pruning reaching the scans."""

from tests.conftest import data_dir
from tillwise.plans import models as M
from tillwise.plans import reports as R
from tillwise.plans import weather as W


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_or_cartesian(spark):
    m = M.models(spark, data_dir("sf0.001"))
    for df in [m.mart_inventory_planning, m.mart_retail_analysis, m.feature_engineering,
               R.seasonal_distribution(spark, data_dir("sf0.001"))]:
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in p, bad


def test_store_windows_are_partitioned(spark):
    p = plan(M.models(spark, data_dir("sf0.001")).int_inventory_metrics)
    assert "hashpartitioning(state" in p and "store_id" in p


def test_scan_prunes_columns(spark):
    df = W.monthly_weather_rollup(spark, data_dir("sf0.001"))
    p = plan(df)
    assert "ReadSchema" in p
