"""Trades that would steady a portfolio's daily P&L."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.operators.cleaning import INSTRUMENT
from ironbook.operators.historical import instrument_days
from ironbook.operators.portfolio import PORTFOLIO


def hedge_proposals(pnl: DataFrame, prices: DataFrame) -> DataFrame:
    """For each portfolio and quoted instrument: the trade that leaves the least deviation of daily P&L.

    ``pnl`` is a result of ``daily_pnl``. The tons to buy are minus the slope
    of P&L on the instrument's moves between the same dates, and the share of
    risk that is left follows from their correlation. An instrument takes part
    for a portfolio if it has one quote on each of its dates and its moves
    differ. Moves are computed once per pair of dates, which portfolios share.
    """
    days = instrument_days(prices).where("n_rows = 1 and n_quotes = 1").select(*INSTRUMENT, "price_date", "mt_quote")
    pairs = pnl.select("prev_date", "price_date").distinct()
    before = days.select(*INSTRUMENT, F.col("price_date").alias("prev_date"), F.col("mt_quote").alias("prev_quote"))
    moves = (days.join(pairs, "price_date").join(before, [*INSTRUMENT, "prev_date"])
             .select(*INSTRUMENT, "prev_date", "price_date", (F.col("mt_quote") - F.col("prev_quote")).alias("move")))
    sizes = pnl.groupBy(*PORTFOLIO).agg(F.count("*").alias("n_obs")).where("n_obs >= 2")
    fitted = pnl.join(moves, ["prev_date", "price_date"]).groupBy(*PORTFOLIO, *INSTRUMENT).agg(
        F.count("*").alias("n"), F.stddev_samp("pnl").alias("pnl_sd"), F.min("move").alias("least"), F.max("move").alias("most"),
        F.covar_samp("pnl", "move").alias("covariance"), F.var_samp("move").alias("variance"))
    same = F.col("p.level").eqNullSafe(F.col("s.level")) & F.col("p.member").eqNullSafe(F.col("s.member"))
    complete = fitted.alias("p").join(sizes.alias("s"), same & (F.col("n") == F.col("n_obs"))).where("least < most")
    steady = F.col("pnl_sd") < 0.01
    correlation = F.col("covariance") / (F.col("pnl_sd") * F.sqrt("variance"))
    left = F.sqrt(F.greatest(1 - correlation ** 2, F.lit(0.0)))
    return complete.select(
        "p.level", "p.member", *INSTRUMENT, "n_obs", "pnl_sd",
        F.when(steady, 0.0).otherwise(F.round(-F.col("covariance") / F.col("variance"), 3)).alias("hedge_tons"),
        F.when(~steady, F.round(left, 6)).alias("risk_left"))
