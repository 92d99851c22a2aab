"""Views of historical risk beyond one VaR figure: stress windows, tail losses, causes and hedges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironbook.operators.cleaning import CLEAN_POSITION_COLUMNS, INSTRUMENT
from ironbook.operators.historical import (
    daily_pnl,
    history_anchor,
    historical_var,
    in_window,
    instrument_days,
    portfolio_result,
    value_series,
)
from ironbook.operators.parametric import round_cents
from ironbook.operators.portfolio import PORTFOLIO, TOTAL, join_portfolio
from ironbook.operators.pricing import join_instruments
from ironbook.operators.quality import OUTLIER_THRESHOLD
from ironbook.session import materialize


def stressed_var(held: DataFrame, prices: DataFrame, start: dt.date | str, end: dt.date | str,
                 confidence: float = 0.99) -> DataFrame:
    """Historical VaR of the holdings over the quote dates from ``start`` to ``end``, both included."""
    first, last = (F.to_date(F.lit(str(x))) for x in (start, end))
    window = prices.where(F.col("price_date").between(first, last))
    pnl = daily_pnl(value_series(held, window, lookback_days=None))
    stats = pnl.groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"), (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var"))
    out = portfolio_result(stats, held, instrument_days(window), ("var",))
    return out.select(*PORTFOLIO, first.alias("stress_start"), last.alias("stress_end"),
                      F.lit(float(confidence)).alias("confidence"), "n_obs", "var", "status")


def tail_loss(pnl: Column, confidence: float) -> Column:
    """Average loss over the worst 1 - confidence of all P&Ls, the last one counted by the fraction that is left.

    With a tail of less than one P&L it is the largest loss.
    """
    ascending = F.array_sort(F.collect_list(pnl))
    size = F.greatest(F.count(pnl) * (1.0 - confidence), F.lit(1.0))
    weighted = F.transform(ascending, lambda x, i: x * F.greatest(F.least(size - i, F.lit(1.0)), F.lit(0.0)))
    return -F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x) / size


def expected_shortfall(held: DataFrame, prices: DataFrame, confidence: float = 0.99,
                       lookback_days: int = 365) -> DataFrame:
    """Average loss of each portfolio in the tail beyond its historical VaR; at most lookback + 1 P&Ls each."""
    anchor = history_anchor(prices)
    pnl = daily_pnl(value_series(held, prices, lookback_days, anchor))
    stats = pnl.groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"), (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var"),
        tail_loss(F.col("pnl"), confidence).alias("expected_shortfall"))
    days = in_window(instrument_days(prices), anchor, lookback_days)
    out = portfolio_result(stats, held, days, ("var", "expected_shortfall"))
    return out.select(*PORTFOLIO, "n_obs", "var", "expected_shortfall", "status")


def pnl_explain(held: DataFrame, prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Each instrument's part of its portfolio's P&L between two fully priced dates.

    A portfolio's dates are fully priced, so every instrument has a quote on
    each of them, and the previous one is found per instrument: the whole book
    never meets in one task.
    """
    dates = value_series(held, prices, lookback_days).select(*PORTFOLIO, "price_date")
    quotes = instrument_days(prices).select(*INSTRUMENT, "price_date", F.col("mt_quote").alias("quote"))
    rows = join_portfolio(held.select(*PORTFOLIO, *INSTRUMENT, F.col("net_volume").alias("net_tons")), dates)
    order = Window.partitionBy(*PORTFOLIO, *INSTRUMENT).orderBy("price_date")
    moves = rows.join(quotes, [*INSTRUMENT, "price_date"]).withColumns({
        "prev_date": F.lag("price_date").over(order), "prev_quote": F.lag("quote").over(order)})
    return moves.where(F.col("prev_date").isNotNull()).select(
        *PORTFOLIO, "price_date", "prev_date", *INSTRUMENT, "net_tons", "prev_quote", "quote",
        round_cents(F.col("net_tons") * (F.col("quote") - F.col("prev_quote"))).alias("pnl"))


def _sums_by_day(held: DataFrame, days: DataFrame) -> DataFrame:
    """Value and number of priced position rows of each portfolio on every quoted date."""
    return held.join(days.where("n_quotes > 0"), list(INSTRUMENT)).groupBy(*PORTFOLIO, "price_date").agg(
        F.sum(F.col("net_volume") * F.col("mt_quote")).alias("value"), F.sum("n_positions").alias("n_priced"))


def _sums(held: DataFrame, days: DataFrame) -> DataFrame:
    """Position rows of each portfolio, and those of them in instruments with a doubled quote."""
    twice = days.where("n_rows >= 2").select(*INSTRUMENT).distinct().withColumn("twice", F.lit(True))
    return held.join(twice, list(INSTRUMENT), "left").groupBy(*PORTFOLIO).agg(
        F.sum("n_positions").alias("n_positions"), F.sum(F.when(F.col("twice"), F.col("n_positions")).otherwise(0)).alias("n_doubled"))


def series_without_members(held: DataFrame, prices: DataFrame, levels: Sequence[str], lookback_days: int = 365) -> DataFrame:
    """The value of the whole book less each member of the levels, on the dates on which all that is left is priced.

    ``held`` must cover ``Total`` and the levels. Values, priced rows and
    doubled rows are sums over positions, so those of the rest are the book's
    less the member's: it takes a row per member and date, and never the book's
    instruments for each member. Where a doubled quote or nothing at all is
    left, there are no rows.
    """
    days = materialize(in_window(instrument_days(prices), history_anchor(prices), lookback_days))
    by_day, sums = _sums_by_day(held, days), _sums(held, days)
    is_total = F.col("level") == TOTAL
    book = sums.where(is_total)
    members = sums.where(F.col("level").isin(*levels)).select(
        *PORTFOLIO, *[(book.agg(F.max(c)).scalar() - F.col(c)).alias(c) for c in ("n_positions", "n_doubled")])
    # At most one entry for each date of the window.
    dates = by_day.where(is_total).agg(F.collect_list(F.struct("price_date", "value", "n_priced"))).scalar()
    rest = members.where("n_positions > 0 and n_doubled = 0").select(*PORTFOLIO, "n_positions", F.inline(dates))
    own = by_day.where(F.col("level").isin(*levels)).select(
        *PORTFOLIO, "price_date", F.col("value").alias("own_value"), F.col("n_priced").alias("own_priced"))
    out = join_portfolio(rest, own, "left", ["price_date"]).withColumns({
        "value": F.col("value") - F.coalesce("own_value", F.lit(0.0)), "n_priced": F.col("n_priced") - F.coalesce("own_priced", F.lit(0))})
    return out.where("n_priced = n_positions").select(*PORTFOLIO, "price_date", "value", "n_positions")


def incremental_var(held: DataFrame, prices: DataFrame, levels: Sequence[str], confidence: float = 0.99,
                    lookback_days: int = 365) -> DataFrame:
    """What each member adds to the whole book's VaR: that VaR less the VaR of the book without the member."""
    alone = historical_var(held, prices, confidence=confidence, lookback_days=lookback_days)
    rest = daily_pnl(series_without_members(held, prices, levels, lookback_days)).groupBy(*PORTFOLIO).agg(
        (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var_without"))
    total = alone.where(F.col("level") == TOTAL).agg(F.max("var")).scalar()
    members = alone.where(F.col("level").isin(*levels)).select(*PORTFOLIO, F.col("var").alias("standalone_var"))
    return join_portfolio(members, rest, "left").select(
        *PORTFOLIO, total.alias("total_var"), "standalone_var", "var_without",
        round_cents(total - F.col("var_without")).alias("incremental_var"))


def position_size_outliers(positions: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Positions whose tons lie more than ``threshold`` standard deviations from their instrument's mean."""
    usual = positions.groupBy(*INSTRUMENT).agg(F.avg("mt_volume").alias("mean"), F.stddev_pop("mt_volume").alias("deviation"))
    sized = join_instruments(positions, usual.where("deviation > 0"), "inner")
    return sized.withColumn("z", (F.col("mt_volume") - F.col("mean")) / F.col("deviation")).where(
        F.abs("z") > threshold).select(*CLEAN_POSITION_COLUMNS, "z")
