"""Small hand-built staged tables for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POSITION_SCHEMA = ("maturity string, contract_type string, business_line string, strategy string, metal string, "
                   "exchange string, currency string, long_short string, volume string, unit string, "
                   "source_book string")
PRICE_SCHEMA = ("price_date string, maturity string, quote_value string, metal string, exchange string, "
                "unit string, received_at timestamp")


def position(business_line="Alpha", metal="Copper", side="L", volume="10", unit="MT", maturity="12/31/2025",
             exchange="LME", book="BookA", strategy="Directional") -> tuple:
    return (maturity, "Future", business_line, strategy, metal, exchange, "USD", side, volume, unit, book)


def quote(day: str, value, metal="Copper", maturity="12/31/2025", exchange="LME", unit="USD/MT",
          received: dt.datetime | None = None) -> tuple:
    if received is None:
        m, d, y = (int(x) for x in day.split("/"))
        received = dt.datetime(y, m, d, 18, 0, 0)
    return (day, maturity, None if value is None else str(value), metal, exchange, unit, received)


def positions_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, POSITION_SCHEMA)


def prices_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Three positions and six days of Copper and Zinc quotes (Zinc missing on 15 January).

    By hand, the book nets to +6 Copper and -20 Zinc; 15 January is skipped, so
    values are -400, -408, -374, -458, -382 and the P&L is -8, 34, -84, 76;
    the 1% quantile is -84 + 0.03 x 76 = -81.72.
    """
    pos = positions_df(spark, [
        position("Alpha", "Copper", "L", "10"),
        position("Beta", "Zinc", "S", "20"),
        position("Beta", "Copper", "S", "4"),
    ])
    days = ["1/13/2025", "1/14/2025", "1/15/2025", "1/16/2025", "1/17/2025", "1/20/2025"]
    copper = [100, 102, 99, 101, 97, 103]
    zinc = [50, 51, None, 49, 52, 50]
    rows = [quote(d, c, "Copper") for d, c in zip(days, copper)]
    rows += [quote(d, z, "Zinc") for d, z in zip(days, zinc) if z is not None]
    return pos, prices_df(spark, rows)
