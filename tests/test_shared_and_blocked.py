"""Figures that are shared, subtracted or computed in blocks, against the same figures one by one."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ironbook.operators import historical, parametric, portfolio, scenarios
from ironbook.operators.cleaning import clean_positions, clean_prices
from ironbook.sources.tables import read_raw_positions, read_raw_prices

PANEL = "level string, member string, metal string, maturity_month date, exchange string, price_date date, ret double"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_var_without_a_member_equals_that_of_the_other_positions(spark, data_root, name):
    base = os.path.join(data_root, name)
    positions, prices = clean_positions(read_raw_positions(spark, base)).cache(), clean_prices(read_raw_prices(spark, base)).cache()
    held = portfolio.holdings(positions, ("Total", "metal"))
    got = {r["member"]: r["var_without"] for r in scenarios.incremental_var(held, prices, ("metal",)).collect()}
    assert len(got) > 2
    # The others of each member, as portfolios of one level.
    members = spark.createDataFrame([(m,) for m in got], "member string")
    others = positions.join(F.broadcast(members), ~F.col("metal").eqNullSafe(F.col("member"))).drop("strategy").withColumnRenamed("member", "strategy")
    others = portfolio.holdings(others, ("strategy",))
    want = {r["member"]: r["var"] for r in historical.historical_var(others, prices).collect()}
    assert got == {m: pytest.approx(want[m], abs=0.01) if want.get(m) is not None else None for m in got}


def test_covariance_in_blocks_equals_pairs_one_by_one(spark, monkeypatch):
    import datetime as dt

    rng = random.Random(2)
    vectors = {(member, i): [None if rng.random() < 0.3 else rng.gauss(0.001, 0.02) for _ in range(12)]
               for member, n in ((None, 7), ("a", 3), ("b", 1)) for i in range(n)}
    vectors["a", 2] = [None] * 11 + [0.5]
    rows = [("metal", member, f"m{i}", dt.date(2025, 1, 1), "LME", dt.date(2025, 1, 1 + d), ret)
            for (member, i), returns in vectors.items() for d, ret in enumerate(returns)]
    monkeypatch.setattr(parametric, "_BLOCK", 3)
    got = {(r["member"], int(r["metal_a"][1:]), int(r["metal_b"][1:])): (r["n_obs"], r["cov"])
           for r in parametric.return_covariance(spark.createDataFrame(rows, PANEL)).collect()}
    want = {}
    for (member, i), x in vectors.items():
        for (other, j), y in vectors.items():
            if member == other:
                both = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
                cov = pytest.approx(np.cov(*zip(*both))[0, 1], rel=1e-9) if len(both) > 1 else None
                want[member, i, j] = (len(both), cov)
    assert got == want


def test_portfolios_with_equal_instruments_share_a_basket(spark):
    held = spark.createDataFrame(
        [("Total", "Total", "Zinc"), ("Total", "Total", "Tin"), ("metal", None, "Zinc"), ("metal", "x", "Tin"), ("metal", "x", "Zinc"),
         ("metal", "x", "Zinc"), ("metal", "y", "Tin")], "level string, member string, metal string").withColumns(
        {"maturity_month": F.lit("2025-01-01").cast("date"), "exchange": F.lit("LME")})
    found = {(r["level"], r["member"]): r["basket"] for r in parametric.baskets(held).collect()}
    assert found["Total", "Total"] == found["metal", "x"] and len(found) == 4 and len(set(found.values())) == 3


def test_wide_panel_in_blocks_holds_the_same_quotes(spark, data_root):
    prices = clean_prices(read_raw_prices(spark, os.path.join(data_root, "sf0.001"))).cache()
    wide = {r["price_date"]: r.asDict() for r in parametric.price_panel_wide(prices).collect()}
    catalog, blocks = parametric.price_panel_blocks(prices, width=4)
    labels = {(r["block"], r["place"]): r["label"] for r in catalog.collect()}
    found: dict = {}
    for r in blocks.collect():
        found.setdefault(r["price_date"], {}).update({labels[r["block"], i]: x for i, x in enumerate(r["quotes"])})
    assert found.keys() == wide.keys() and len(labels) == len(set(labels.values())) > 4
    for day, row in wide.items():
        assert {k: v for k, v in found[day].items() if v is not None} == {k: v for k, v in row.items() if k != "price_date" and v is not None}
