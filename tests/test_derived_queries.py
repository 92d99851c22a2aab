"""Queries without a SQL twin, checked against brute force, laws or their building blocks."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ironbook.operators import cleaning
from ironbook.plans import jobs
from ironbook.sources.tables import read_raw_positions


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, base):
    return jobs.clean_inputs(spark, base)


def _key(r):
    return (r["level"], r["member"])


def _rank_ok(values, x, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, x, rel_tol=1e-12, abs_tol=1e-9)]
    return any(abs(rk - target) <= slack for rk in ranks)


def test_approx_quantiles_stay_within_rank_tolerance(spark, base):
    pnl = jobs.daily_pnl_by_level(spark, base, levels=("Total", "metal")).toPandas()
    approx = jobs.approx_pnl_quantiles(spark, base, levels=("Total", "metal")).collect()
    assert approx
    for r in approx:
        series = pnl[(pnl.level == r["level"]) & (pnl.member == r["member"])].pnl.tolist()
        assert r["n_obs"] == len(series)
        assert _rank_ok(series, r["pnl_q"], r["q"])


def test_covariance_matches_pandas(spark, base):
    panel = jobs.filled_return_panel(spark, base).toPandas()
    cov = jobs.return_covariance(spark, base).toPandas()
    panel["inst"] = panel.metal + "|" + panel.maturity_month.astype(str) + "|" + panel.exchange
    wide = panel.pivot(index="price_date", columns="inst", values="ret")
    expected = wide.cov(min_periods=2)
    n_inst = wide.shape[1]
    assert len(cov) == n_inst * n_inst
    for r in cov.itertuples():
        a = f"{r.metal_a}|{r.maturity_month_a}|{r.exchange_a}"
        b = f"{r.metal_b}|{r.maturity_month_b}|{r.exchange_b}"
        want = expected.loc[a, b]
        if pd.isna(want):
            assert pd.isna(r.cov)
        else:
            assert r.cov == pytest.approx(want, rel=1e-9, abs=1e-15)


def test_matrix_form_matches_variance_form(spark, base):
    a = {_key(r): r for r in jobs.parametric_var_matrix_form(spark, base).collect()}
    b = {_key(r): r for r in jobs.parametric_var_by_level(spark, base, levels=("Total",)).collect()}
    assert set(a) == set(b)
    for k in a:
        assert a[k]["status"] == b[k]["status"] and a[k]["n_obs"] == b[k]["n_obs"]
        if a[k]["var"] is not None:
            assert a[k]["var"] == pytest.approx(b[k]["var"], rel=1e-6, abs=0.011)


def test_report_formats_dollars(spark, base):
    rows = jobs.var_report(spark, base).collect()
    assert {r["level"] for r in rows} == {"Total", "business_line"}
    for r in rows:
        if r["var"] is None:
            assert r["var_usd"] is None
        else:
            assert re.fullmatch(r"\$-?\d{1,3}(,\d{3})*\.\d{2}", r["var_usd"])
            assert float(r["var_usd"][1:].replace(",", "")) == pytest.approx(r["var"], abs=0.005 + 1e-9)


def test_prepare_inputs_stage_laws(spark, base):
    counts = {(r["table"], r["stage"]): r["rows"] for r in jobs.prepare_inputs(spark, base).collect()}
    assert counts[("positions", "raw")] == counts[("positions", "clean")] + counts[("positions", "quarantine")]
    assert counts[("prices", "raw")] == (counts[("prices", "clean")] + counts[("prices", "quarantine")]
                                         + counts[("prices", "superseded")])
    assert counts[("positions", "raw")] == read_raw_positions(spark, base).count()


def test_method_comparison_difference(spark, base):
    for r in jobs.var_method_comparison(spark, base).collect():
        if r["historical_var"] is None or r["parametric_var"] is None:
            assert r["difference"] is None
        else:
            assert r["difference"] == pytest.approx(r["parametric_var"] - r["historical_var"])


def test_wide_panel_has_one_column_per_instrument(spark, base, inputs):
    _, prices = inputs
    wide = jobs.price_panel_wide(spark, base)
    n_inst = prices.where(F.col("mt_quote").isNotNull()).select("metal", "maturity_month", "exchange").distinct().count()
    assert len(wide.columns) == n_inst + 1
    assert wide.count() == prices.where(F.col("mt_quote").isNotNull()).select("price_date").distinct().count()


def test_approx_cardinality_within_five_percent(spark, base):
    positions = cleaning.clean_positions(read_raw_positions(spark, base))
    for r in jobs.approx_level_cardinality(spark, base).collect():
        exact = positions.where(F.col(r["level"]).isNotNull()).select(r["level"]).distinct().count()
        assert abs(r["approx_members"] - exact) <= 0.05 * exact
