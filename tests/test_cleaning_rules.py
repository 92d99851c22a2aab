"""Parsing and validation rules of the cleaning step, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ironbook.operators import cleaning
from tests.builders import position, positions_df, prices_df, quote


def test_dates_numbers_units_and_sides(spark):
    raw = positions_df(spark, [
        position(maturity="1/31/2026", volume=" 1,250 ", unit=" LB\t", side="l"),
        position(maturity="2025-12-17", volume="5", unit="KG", side="L"),
        position(maturity="2/30/2025"),
        position(maturity="x"),
        position(volume="nan"),
        position(volume="abc"),
        position(metal=None),
        position(exchange="  "),
    ])
    clean = cleaning.clean_positions(raw).collect()
    assert len(clean) == 2
    first = [r for r in clean if r["maturity"] == dt.date(2026, 1, 31)][0]
    assert first["volume"] == 1250.0
    assert first["unit"] == "LB"
    assert first["mt_volume"] == 1250.0 * 0.0004536
    assert first["net_volume"] == -first["mt_volume"]
    assert first["maturity_month"] == dt.date(2026, 1, 1)
    second = [r for r in clean if r["maturity"] == dt.date(2025, 12, 17)][0]
    assert second["mt_volume"] == 5.0 and second["net_volume"] == 5.0
    reasons = sorted(r["reason"] for r in cleaning.quarantine_positions(raw).collect())
    assert reasons == ["bad_maturity", "bad_maturity", "bad_volume", "bad_volume", "no_exchange", "no_metal"]


def test_latest_receipt_wins_then_larger_quote(spark):
    t = dt.datetime(2025, 1, 13, 18)
    raw = prices_df(spark, [
        quote("1/13/2025", "1,000.5", received=t),
        quote("1/13/2025", "900", received=t + dt.timedelta(hours=1)),
        quote("1/14/2025", "n/a", received=t),
        quote("1/14/2025", "5", received=t),
        quote("1/15/2025", "2", unit="USD/LB", exchange=" CMX", received=t),
        quote("31/12/2025", "1", received=t),
    ])
    rows = {(r["price_date"], r["exchange"]): r for r in cleaning.clean_prices(raw).collect()}
    assert rows[(dt.date(2025, 1, 13), "LME")]["quote"] == 900.0
    assert rows[(dt.date(2025, 1, 14), "LME")]["quote"] == 5.0
    assert rows[(dt.date(2025, 1, 15), "CMX")]["mt_quote"] == 2 / 0.0004536
    assert len(rows) == 3
    assert [r["reason"] for r in cleaning.quarantine_prices(raw).collect()] == ["bad_price_date"]


def test_type_map_coerces_present_columns_only(spark):
    raw = positions_df(spark, [position(maturity="1/31/2026", volume=" 2,500 ")]).withColumn("note", F.lit(" x "))
    out = cleaning.coerce_columns(raw.drop("unit"), {"maturity": "date", "volume": "double", "unit": "string", "missing": "date"}).collect()[0]
    assert out["maturity"] == dt.date(2026, 1, 31)
    assert out["volume"] == 2500.0
    assert out["note"] == " x "
    assert "unit" not in out.asDict() and "missing" not in out.asDict()
