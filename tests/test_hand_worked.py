"""Results worked out by hand for small books; see ``builders.golden`` for the quotes and the book's values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ironbook.operators import (
    cleaning,
    historical,
    parametric,
    portfolio,
    position_history,
    pricing,
    scenarios,
)
from tests.builders import golden, position, positions_df, prices_df, quote

LEVELS = ("Total", "metal")


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


@pytest.fixture(scope="module")
def book(spark):
    raw_positions, raw_prices = golden(spark)
    positions, prices = cleaning.clean_positions(raw_positions), cleaning.clean_prices(raw_prices).cache()
    return positions, prices, portfolio.holdings(positions, LEVELS).cache()


def total(df):
    return [tuple(r) for r in df.where("level = 'Total'").drop("level", "member").collect()]


def test_missing_prices(book):
    _, prices, held = book
    rows = {r[0]: r[1:] for r in total(historical.missing_price_counts(held, prices))}
    assert rows[day(15)] == (3, 1, False) and rows[day(16)] == (3, 0, True)


def test_worst_days_and_returns(book):
    _, prices, held = book
    series = historical.value_series(held, prices)
    assert sorted(total(historical.worst_pnl_days(historical.daily_pnl(series), 2))) == [(1, day(17), -84.0), (2, day(14), -8.0)]
    returns = {r[0]: r[1] for r in total(historical.pct_returns(series))}
    assert returns == pytest.approx({day(14): -0.02, day(16): 34 / 408, day(17): -84 / 374, day(20): 76 / 458})


def test_var_of_percentage_returns(book):
    _, prices, held = book
    (n_obs, value, var, status), = total(historical.historical_var_pct(held, prices))
    low = -84 / 374
    assert (n_obs, value, status) == (4, -382.0, "ok")
    assert var == pytest.approx(-(low + 0.03 * (-0.02 - low)) * 382)


def test_exposure_and_ladder(book):
    positions, prices, held = book
    rows = {r["metal"]: r for r in portfolio.net_exposure_by_instrument(held, prices).where("level = 'Total'").collect()}
    copper = rows["Copper"]
    assert (copper["n_positions"], copper["long_tons"], copper["short_tons"], copper["net_tons"]) == (2, 10.0, 4.0, 6.0)
    assert (copper["mt_quote"], copper["net_value"], rows["Zinc"]["net_value"]) == (103.0, 618.0, -1000.0)
    ladder = {r["metal"]: tuple(r)[2:] for r in portfolio.maturity_ladder(positions).collect()}
    assert ladder == {"Copper": (2, 6.0, 0.0, 6.0, 14.0), "Zinc": (1, -20.0, 0.0, -20.0, 20.0)}


def test_marks(spark, book):
    positions, prices, _ = book
    on = pricing.positions_priced_on_date(positions, prices, "2025-01-15").collect()
    assert sorted((r["metal"], r["net_volume"], r["mt_quote"]) for r in on) == [
        ("Copper", -4.0, 99.0), ("Copper", 10.0, 99.0), ("Zinc", -20.0, None)]
    exact = pricing.latest_price_exact_maturity(positions, prices).collect()
    assert {(r["metal"], r["quote"], r["price_date"]) for r in exact} == {("Copper", 103.0, day(20)), ("Zinc", 50.0, day(20))}
    assert pricing.stale_marks(positions, prices).count() == 0
    newer = prices.unionByName(cleaning.clean_prices(prices_df(spark, [quote("1/23/2025", 99)])))
    stale = pricing.stale_marks(positions, newer).collect()
    assert [(r["metal"], r["quote_date"], r["stale_days"]) for r in stale] == [("Zinc", day(20), 3)]


def test_pnl_by_instrument(book):
    _, prices, held = book
    rows = scenarios.pnl_explain(held, prices).where("level = 'Total'").collect()
    moves = {(r["price_date"], r["metal"]): (r["prev_date"], r["prev_quote"], r["quote"], r["pnl"]) for r in rows}
    assert len(moves) == 8
    assert moves[day(14), "Copper"] == (day(13), 100.0, 102.0, 12.0)
    # 15 January has no Zinc quote, so the next move covers two days.
    assert moves[day(16), "Copper"] == (day(14), 102.0, 101.0, -6.0)
    assert moves[day(16), "Zinc"] == (day(14), 51.0, 49.0, 40.0)


def test_tail_and_stress(book):
    _, prices, held = book
    (n_obs, var, shortfall, status), = total(scenarios.expected_shortfall(held, prices))
    assert (n_obs, var, shortfall, status) == (4, pytest.approx(81.72), 84.0, "ok")
    # At 40% the tail holds 2.4 of the P&Ls -84, -8, 34 and 76.
    (_, _, shortfall, _), = total(scenarios.expected_shortfall(held, prices, confidence=0.4))
    assert shortfall == pytest.approx((84 + 8 - 0.4 * 34) / 2.4)
    (*_, n_obs, var, status), = total(scenarios.stressed_var(held, prices, "2025-01-14", "2025-01-17"))
    assert (n_obs, var, status) == (2, pytest.approx(84 - 0.01 * 118), "ok")
    (*_, n_obs, var, status), = total(scenarios.stressed_var(held, prices, "2025-01-15", "2025-01-16"))
    assert (n_obs, var, status) == (0, None, "no_data")


def test_incremental_var(book):
    _, prices, held = book
    rows = {r["member"]: r for r in scenarios.incremental_var(held, prices, ("metal",)).collect()}
    # Six tons of copper alone move by 12, -18, 12, -24 and 36.
    zinc = rows["Zinc"]
    assert (zinc["total_var"], zinc["var_without"]) == (pytest.approx(81.72), pytest.approx(23.76))
    assert zinc["incremental_var"] == 57.96


def test_size_outliers(spark):
    rows = positions_df(spark, [position(volume="10")] * 20 + [position(volume="1,000", side="S"), position(metal="Tin", volume="9")])
    found = scenarios.position_size_outliers(cleaning.clean_positions(rows)).collect()
    assert [(r["net_volume"], round(r["z"], 3)) for r in found] == [(-1000.0, 4.472)]


def test_hedged_book_has_no_contributions(spark, book):
    _, prices, _ = book
    hedge = cleaning.clean_positions(positions_df(spark, [position(side="L"), position(side="S")]))
    rows = parametric.var_contributions(portfolio.holdings(hedge, ["Total"]), prices).collect()
    assert [(r["contribution"], r["share"]) for r in rows] == [(0.0, None)]


def test_netting_staged_rows_equals_netting_clean_ones(spark):
    raw = positions_df(spark, [
        position(volume="1,000", unit=" LB "), position(volume="7", unit="LB"), position(volume="-3", side="S"),
        position(volume="nan"), position(volume="5", metal=" Copper\t"), position(volume="5", maturity="2025-12-02"),
        position(volume="4", business_line=None), position(volume="4", side=None), position(metal=None)])
    levels = ("Total", "business_line", "unit", "maturity")
    rows = [{tuple(r)[:5]: tuple(r)[5:] for r in df.collect()} for df in (
        portfolio.staged_holdings(raw, levels), portfolio.holdings(cleaning.clean_positions(raw), levels))]
    assert rows[0].keys() == rows[1].keys()
    assert all(rows[0][k] == pytest.approx(rows[1][k]) for k in rows[0])


def dated(raw, as_of: int, received: int = 0):
    return raw.select(F.lit(day(as_of)).alias("as_of_date"), F.lit(dt.datetime(2025, 1, as_of, 18 + received)).alias("received_at"), "*")


def test_resent_file_replaces_the_earlier_one(spark):
    first = positions_df(spark, [position(volume="1"), position(volume="2"), position(volume="3", book="BookB")])
    again = positions_df(spark, [position(volume="5", book=" BookA"), position(volume="abc")])
    history, rejected = position_history.build_position_history(dated(again, 17, 1).union(dated(first, 17)).union(dated(first, 16)))
    assert sorted((r["as_of_date"].day, r["source_book"], r["volume"]) for r in history.collect()) == [
        (16, "BookA", 1.0), (16, "BookA", 2.0), (16, "BookB", 3.0), (17, "BookA", 5.0), (17, "BookB", 3.0)]
    assert [r["reason"] for r in rejected.collect()] == ["bad_volume"]


def test_var_by_day_and_backtest(spark, book):
    raw, _ = golden(spark)
    _, prices, _ = book
    history, _ = position_history.build_position_history(dated(raw, 16).union(dated(raw, 17)).union(dated(raw, 20)))
    held = position_history.dated_holdings(history, ["Total"])
    rows = {r["as_of_date"]: (r["n_obs"], r["var"]) for r in position_history.var_history(held, prices).collect()}
    # P&Ls -8 and 34 up to the 16th, then -84, then 76.
    assert rows == {day(16): (2, pytest.approx(7.58)), day(17): (3, pytest.approx(82.48)), day(20): (4, pytest.approx(81.72))}
    # The loss of 84 on the 17th exceeds the VaR of the 16th; there is no date after the 20th.
    tests = {r["confidence"]: tuple(r)[3:] for r in position_history.var_backtest(held, prices).collect()}
    assert tests == {0.95: (3, 2, 1, pytest.approx(0.1)), 0.99: (3, 2, 1, pytest.approx(0.02))}
    change = {r["as_of_date"]: r for r in position_history.var_change_explain(held, prices).collect()}
    assert set(change) == {day(17), day(20)}
    row = change[day(17)]
    assert (row["prev_date"], row["market_effect"], row["position_effect"]) == (day(16), 74.9, 0.0)
