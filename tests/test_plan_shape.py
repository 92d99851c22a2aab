"""Plan checks: no Python evaluation in any query, every window partitioned, filters reach the scan."""

from __future__ import annotations

import os
import re

import pytest

from ironbook.plans import jobs

QUERIES = [
    "clean_positions", "clean_prices", "mark_to_market", "net_exposure_by_instrument", "historical_var_by_level",
    "parametric_var_by_level", "rolling_historical_var", "missing_price_counts", "price_quality_report",
    "position_quality_report", "worst_pnl_days", "filled_return_panel", "approx_historical_var",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_global_window(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name} has a window without partition keys"


def test_window_filter_reaches_position_scan(spark, data_root):
    from pyspark.sql import functions as F

    from ironbook.operators import cleaning
    from ironbook.sources.tables import read_table

    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_positions")
    df = cleaning.clean_positions(raw.where(F.col("source_book") == "FlowBook")).select("metal", "net_volume")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(source_book), EqualTo(source_book,FlowBook)]" in plan


def test_unused_columns_are_pruned_from_the_scan(spark, data_root):
    from ironbook.operators import cleaning, portfolio
    from ironbook.sources.tables import read_raw_positions

    raw = read_raw_positions(spark, os.path.join(data_root, "sf0.001"))
    held = portfolio.holdings(cleaning.clean_positions(raw), ["Total", "metal"])
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(held))
    assert schemas
    for schema in schemas:
        for unused in ("strategy", "business_line", "contract_type", "currency", "source_book"):
            assert unused not in schema
