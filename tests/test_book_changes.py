"""Trades, day-by-day results and limit breaches, worked out by hand on made-up books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ironbook.operators import book_changes, cleaning, position_history
from ironbook.operators.portfolio import TOTAL
from tests.builders import POSITION_SCHEMA, position, prices_df, quote


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def files(spark, rows):
    """Rows of (day, position), each file received in the evening of its day."""
    rows = [(*x, day(d), dt.datetime(2025, 1, d, 20)) for d, x in rows]
    return spark.createDataFrame(rows, f"{POSITION_SCHEMA}, as_of_date date, received_at timestamp")


def test_trades_between_files(spark):
    short = "1/14/2025"
    raw = files(spark, [
        (13, position(volume="10")), (13, position(metal="Zinc", volume="5")), (13, position(metal="Tin", maturity=short)),
        (13, position(metal="Lead", side="S", volume="4")), (13, position(metal="Nickel")), (13, position(book="Other")),
        # The same tons in two rows, one contract reversed, one smaller, one new, one closed and one past its maturity.
        (15, position(volume="6")), (15, position(volume="4")), (15, position(metal="Zinc", side="S", volume="1")),
        (15, position(metal="Lead", side="S", volume="3")), (15, position(metal="Gold")),
        # A file without a valid row closes everything.
        (16, position(volume="none")),
    ])
    got = {(r.as_of_date.day, r.metal): (r.prev_date.day, r.tons_before, r.tons_after, r.kind)
           for r in book_changes.position_changes(raw).collect()}
    assert got == {
        (15, "Zinc"): (13, 5, -1, "reversed"), (15, "Lead"): (13, -4, -3, "reduced"), (15, "Gold"): (13, 0, 10, "opened"),
        (15, "Nickel"): (13, 10, 0, "closed"), (15, "Tin"): (13, 10, 0, "expired"), (16, "Copper"): (15, 10, 0, "closed"),
        (16, "Zinc"): (15, -1, 0, "closed"), (16, "Lead"): (15, -3, 0, "closed"), (16, "Gold"): (15, 10, 0, "closed")}


def test_results_of_changing_holdings(spark):
    raw = files(spark, [(13, position(volume="10")), (14, position(volume="10")), (14, position(metal="Zinc", volume="2")),
                        (16, position(volume="4")), (17, position(volume="4"))])
    history, _ = position_history.build_position_history(raw)
    prices = cleaning.clean_prices(prices_df(spark, [
        quote("1/10/2025", 100), quote("1/14/2025", 103), quote("1/16/2025", 101), quote("1/16/2025", 50, "Zinc"), quote("1/17/2025", None)]))
    rows = book_changes.book_pnl_history(position_history.dated_holdings(history, [TOTAL]), prices).orderBy("as_of_date").collect()
    assert [(r.as_of_date.day, r.prev_date.day, *r[4:]) for r in rows] == [
        (14, 13, 1000, 30, 0, 1030, 30, 0), (16, 14, 1030, -20, -606, 404, 10, 20), (17, 16, 404, 0, 0, 404, 10, 20)]


def test_limit_breaches(spark):
    values = {1: 5.0, 2: 11.0, 3: None, 4: 12.0, 5: 9.0, 6: 11.0, 7: 11.0, 8: 21.0}
    history = spark.createDataFrame([("metal", None, day(d), v, "ok" if v else "no_data") for d, v in values.items()],
                                    "level string, member string, as_of_date date, var double, status string")
    limits = spark.createDataFrame([("metal", None, day(2), 10.0), ("metal", None, day(7), 20.0)],
                                   "level string, member string, valid_from date, limit_usd double")
    rows = book_changes.limit_breaches(history, limits).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, *r[4:]) for r in rows] == [
        (2, 4, 2, 10, 12, 1.2, False), (6, 6, 1, 10, 11, 1.1, False), (8, 8, 1, 20, 21, 1.05, True)]
    assert book_changes.limit_breaches(history, limits.withColumn("limit_usd", F.lit(99.0))).count() == 0
