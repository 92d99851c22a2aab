"""VaR semantics on small hand-built books: the worked example and the edge rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ironbook.operators import cleaning, pricing
from tests.builders import  prices_df, quote


def _clean(pos, pri):
    return cleaning.clean_positions(pos), cleaning.clean_prices(pri)


def _by_member(df):
    return {(r["level"], r["member"]): r for r in df.collect()}


LEVELS = ("Total", "business_line", "metal")


def test_latest_price_keeps_older_quote_and_latest_date(spark):
    pri = prices_df(spark, [quote("9/30/2025", 10), quote("10/1/2025", 11), quote("10/2/2025", None)])
    row = pricing.latest_prices(cleaning.clean_prices(pri)).collect()[0]
    assert row["latest_date"] == dt.date(2025, 10, 2)
    assert row["quote_date"] == dt.date(2025, 10, 1)
    assert row["mt_quote"] == 11.0
