"""Historical Value-at-Risk: today's holdings revalued on each fully priced past date.

Plan shape (one plan for every portfolio of every level):

1. quotes are aggregated to one row per instrument and date inside the
   lookback window (bounded by instruments x window dates);
2. netted holdings join those rows on the instrument key, and the products
   are summed per portfolio and date, together with the number of position
   rows that found a quote, so a date is kept only when every row is priced;
3. the P&L is a ``lag`` over each portfolio's kept dates, and VaR is the exact
   interpolated quantile per portfolio. Both see at most ``lookback + 1`` rows
   per portfolio, so no group grows with the number of positions.

The window is anchored on the newest quote date of the whole history, not on
today, and each portfolio keeps its own calendar: a date that one portfolio
cannot price is skipped for that portfolio only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.sqltext import with_views
from ironbook.operators.cleaning import INSTRUMENT, POSITION_VIEWS, PRICE_VIEWS
from ironbook.operators.portfolio import (
    DEFAULT_LEVELS,
    PORTFOLIO,
    PORTFOLIO_LIST_VIEW,
    join_portfolio,
    portfolio_rows_view,
    portfolios,
)

RESULT_COLUMNS = ("method", "level", "member", "confidence", "lookback_days", "horizon_days", "n_obs", "var", "status")


def history_anchor(prices: DataFrame) -> Column:
    """Newest quote date of the whole history, as a scalar subquery."""
    return prices.agg(F.max("price_date")).scalar()


def instrument_days(prices: DataFrame) -> DataFrame:
    """Per instrument and date: quote rows, rows with a quote, and the quote itself."""
    return prices.groupBy(*INSTRUMENT, "price_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("mt_quote").alias("n_quotes"),
        F.max("mt_quote").alias("mt_quote"),
    )


def in_window(df: DataFrame, anchor: Column, lookback_days: int) -> DataFrame:
    """Rows whose ``price_date`` lies from ``anchor - lookback`` to ``anchor``, both included."""
    return df.where((F.col("price_date") >= F.date_sub(anchor, lookback_days)) & (F.col("price_date") <= anchor))


def duplicate_portfolios(held: DataFrame, days: DataFrame) -> DataFrame:
    """Portfolios holding an instrument with two quote rows on one of the given dates."""
    doubled = days.where(F.col("n_rows") >= 2).select(*INSTRUMENT).distinct()
    return held.join(doubled, list(INSTRUMENT), "left_semi").select(*PORTFOLIO).distinct()


def value_series(held: DataFrame, prices: DataFrame, lookback_days: int | None = 365,
                 anchor: Column | None = None, drop_duplicates: bool = True) -> DataFrame:
    """Value of each portfolio on every window date on which all its rows are priced.

    Portfolios with a doubled quote in the window have no rows, unless
    ``drop_duplicates`` is false. ``lookback_days=None`` uses all history.
    """
    days = instrument_days(prices)
    if lookback_days is not None:
        anchor = history_anchor(prices) if anchor is None else anchor
        days = in_window(days, anchor, lookback_days)
    quoted = days.where(F.col("n_quotes") > 0).select(*INSTRUMENT, "price_date", "mt_quote")
    marks = held.join(quoted, list(INSTRUMENT), "inner")
    per_day = marks.groupBy(*PORTFOLIO, "price_date").agg(
        F.sum(F.col("net_volume") * F.col("mt_quote")).alias("value"),
        F.sum("n_positions").alias("n_priced"),
    )
    sizes = portfolios(held)
    complete = join_portfolio(per_day, sizes).where(F.col("n_priced") == F.col("n_positions"))
    if drop_duplicates:
        complete = join_portfolio(complete, duplicate_portfolios(held, days), "left_anti")
    return complete.select(*PORTFOLIO, "price_date", "value", "n_positions")


def window_dates(prices: DataFrame, lookback_days: int = 365) -> Column:
    """Sorted distinct quote dates of the window, as one array (at most lookback + 1 dates)."""
    days = in_window(prices.select("price_date").distinct(), history_anchor(prices), lookback_days)
    return days.agg(F.array_sort(F.collect_set("price_date"))).scalar()


def missing_price_counts(held: DataFrame, prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Per portfolio and window date: its position rows and those without a quote that day."""
    anchor = history_anchor(prices)
    days = in_window(instrument_days(prices), anchor, lookback_days)
    quoted = days.where(F.col("n_quotes") > 0).select(*INSTRUMENT, "price_date")
    priced = held.join(quoted, list(INSTRUMENT)).groupBy(*PORTFOLIO, "price_date").agg(
        F.sum("n_positions").alias("n_priced"))
    grid = portfolios(held).select(*PORTFOLIO, "n_positions",
                                   F.explode(window_dates(prices, lookback_days)).alias("price_date"))
    out = join_portfolio(grid, priced, "left", ["price_date"])
    n_missing = (F.col("n_positions") - F.coalesce(F.col("n_priced"), F.lit(0))).cast("bigint")
    return out.select(*PORTFOLIO, "price_date", F.col("n_positions").cast("bigint"), n_missing.alias("n_missing"),
                      (n_missing == 0).alias("complete"))


def daily_pnl(series: DataFrame) -> DataFrame:
    """Change in value since the portfolio's previous kept date; the first date has none."""
    w = Window.partitionBy(*PORTFOLIO).orderBy("price_date")
    out = series.withColumns({
        "prev_date": F.lag("price_date").over(w),
        "pnl": F.col("value") - F.lag("value").over(w),
    })
    return out.where(F.col("prev_date").isNotNull()).select(*PORTFOLIO, "price_date", "prev_date", "pnl")


def worst_pnl_days(pnl: DataFrame, k: int = 5) -> DataFrame:
    """Each portfolio's k largest losses, rank 1 the lowest P&L, ties by earlier date."""
    w = Window.partitionBy(*PORTFOLIO).orderBy("pnl", "price_date")
    ranked = pnl.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*PORTFOLIO, "rank", "price_date", "pnl")


def pct_returns(series: DataFrame) -> DataFrame:
    """(v - p) / |p| between consecutive kept dates; 0 -> 0 is 0, 0 -> other is left out."""
    w = Window.partitionBy(*PORTFOLIO).orderBy("price_date")
    prev = F.lag("value").over(w)
    out = series.withColumns({"p": prev, "has_prev": F.lag("price_date").over(w).isNotNull()})
    ret = (F.when(F.col("p") == 0, F.when(F.col("value") == 0, F.lit(0.0)))
           .otherwise((F.col("value") - F.col("p")) / F.abs("p")))
    out = out.where(F.col("has_prev")).withColumn("ret", ret).where(F.col("ret").isNotNull())
    return out.select(*PORTFOLIO, "price_date", "ret", "value")


def status_of(n_obs: Column, duplicate: Column) -> Column:
    return (F.when(duplicate, F.lit("duplicate_prices"))
            .when(F.coalesce(n_obs, F.lit(0)) == 0, F.lit("no_data"))
            .otherwise(F.lit("ok")))


def portfolio_result(stats: DataFrame, held: DataFrame, days: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """One row per portfolio of ``held`` with n_obs and status; amounts are NULL unless the status is ok."""
    groups = portfolios(held).select(*PORTFOLIO)
    dup = duplicate_portfolios(held, days).withColumn("duplicate", F.lit(True))
    out = join_portfolio(join_portfolio(groups, stats, "left"), dup, "left")
    duplicate = F.coalesce(F.col("duplicate"), F.lit(False))
    n_obs = F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")
    status = status_of(n_obs, duplicate)
    return out.select(*PORTFOLIO, F.when(~duplicate, n_obs).alias("n_obs"),
                      *[F.when(status == "ok", F.col(c)).alias(c) for c in amounts], status.alias("status"))


def _result(stats: DataFrame, held: DataFrame, days: DataFrame, method: str, confidence: float,
            lookback_days: int, horizon_days: int) -> DataFrame:
    return portfolio_result(stats, held, days, ("var",)).select(
        F.lit(method).alias("method"), *PORTFOLIO,
        F.lit(float(confidence)).alias("confidence"),
        F.lit(int(lookback_days)).alias("lookback_days"),
        F.lit(int(horizon_days)).alias("horizon_days"),
        "n_obs", "var", "status",
    )


def historical_var(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                   lookback_days: int = 365) -> DataFrame:
    """One-day historical VaR per portfolio: minus the (1 - confidence) quantile of P&L.

    The quantile interpolates linearly between order statistics; the result is
    neither rounded nor floored at zero, so a book that gains every day has a
    negative VaR.
    """
    anchor = history_anchor(prices)
    days = in_window(instrument_days(prices), anchor, lookback_days)
    pnl = daily_pnl(value_series(held, prices, lookback_days, anchor))
    stats = pnl.groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"),
        (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var"),
    )
    return _result(stats, held, days, "historical", confidence, lookback_days, 1)


def portfolio_days(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Per portfolio and quote date: value, position rows with a quote, and whether an instrument is quoted twice.

    Dates don't depend on each other, so a stored result can be renewed for changed dates alone.
    """
    marks = held.join(instrument_days(prices), list(INSTRUMENT))
    return marks.groupBy(*PORTFOLIO, "price_date").agg(
        F.sum(F.col("net_volume") * F.col("mt_quote")).alias("value"),
        F.coalesce(F.sum(F.when(F.col("n_quotes") > 0, F.col("n_positions"))), F.lit(0)).cast("bigint").alias("n_priced"),
        F.bool_or(F.col("n_rows") >= 2).alias("doubled"))


def historical_var_from_days(held: DataFrame, days: DataFrame, anchor: Column, *, confidence: float = 0.99,
                             lookback_days: int = 365) -> DataFrame:
    """The result of ``historical_var`` from ``portfolio_days``; ``anchor`` is the newest quote date of the history."""
    days = in_window(days, anchor, lookback_days)
    sizes = portfolios(held)
    series = join_portfolio(days, sizes).where(F.col("n_priced") == F.col("n_positions"))
    stats = daily_pnl(series).groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"), (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var"))
    doubled = days.groupBy(*PORTFOLIO).agg(F.bool_or("doubled").alias("duplicate"))
    out = join_portfolio(join_portfolio(sizes.select(*PORTFOLIO), stats, "left"), doubled, "left")
    duplicate, n_obs = F.coalesce("duplicate", F.lit(False)), F.coalesce("n_obs", F.lit(0)).cast("bigint")
    status = status_of(n_obs, duplicate)
    return out.select(
        F.lit("historical").alias("method"), *PORTFOLIO, F.lit(float(confidence)).alias("confidence"),
        F.lit(int(lookback_days)).alias("lookback_days"), F.lit(1).alias("horizon_days"),
        F.when(~duplicate, n_obs).alias("n_obs"), F.when(status == "ok", F.col("var")).alias("var"), status.alias("status"))


def historical_var_pct(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                       lookback_days: int = 365) -> DataFrame:
    """VaR from the quantile of percentage returns, scaled by the latest absolute value."""
    anchor = history_anchor(prices)
    days = in_window(instrument_days(prices), anchor, lookback_days)
    rets = pct_returns(value_series(held, prices, lookback_days, anchor))
    stats = rets.groupBy(*PORTFOLIO).agg(
        F.count("ret").alias("n_obs"),
        F.percentile("ret", F.lit(1.0 - confidence)).alias("q"),
        F.max_by("value", "price_date").alias("value"),
    )
    groups = portfolios(held).select(*PORTFOLIO)
    dup = duplicate_portfolios(held, days).withColumn("duplicate", F.lit(True))
    out = join_portfolio(join_portfolio(groups, stats, "left"), dup, "left")
    n_obs = F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")
    status = status_of(n_obs, F.coalesce(F.col("duplicate"), F.lit(False)))
    out = out.withColumns({"status": status, "n_obs": n_obs})
    return out.select(
        *PORTFOLIO, "n_obs", "value",
        F.when(F.col("status") == "ok", -F.col("q") * F.abs("value")).alias("var"),
        "status",
    )


def approx_historical_var(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                          lookback_days: int = 365, accuracy: int = 10000) -> DataFrame:
    """As ``historical_var`` with a sketch quantile: one of the P&L values near the exact rank.

    ``percentile_approx`` keeps a bounded summary per group instead of sorting
    all values, for breakdowns with very many members.
    """
    anchor = history_anchor(prices)
    days = in_window(instrument_days(prices), anchor, lookback_days)
    pnl = daily_pnl(value_series(held, prices, lookback_days, anchor))
    stats = pnl.groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"),
        (-F.percentile_approx("pnl", 1.0 - confidence, accuracy)).alias("var"),
    )
    return _result(stats, held, days, "historical", confidence, lookback_days, 1)


def approx_pnl_quantiles(pnl: DataFrame, qs: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles of each portfolio's P&L at several levels, one row per level."""
    stats = pnl.groupBy(*PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"),
        F.percentile_approx("pnl", [float(q) for q in qs], accuracy).alias("vals"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("v"))
    out = stats.select(*PORTFOLIO, "n_obs", F.explode(pairs).alias("z"))
    return out.select(*PORTFOLIO, F.col("z.q").alias("q"), "n_obs", F.col("z.v").alias("pnl_q"))


def rolling_historical_var(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                           lookback_days: int = 365) -> DataFrame:
    """Historical VaR as of every past quote date at least one lookback after the first.

    Kept dates and P&Ls do not depend on the anchor, so each portfolio has one
    array of P&Ls in date order, and a window is a slice of it. Where a slice
    starts and ends is a running count of kept dates, so no P&L is copied to
    the anchors that it counts for.
    """
    first = prices.agg(F.min("price_date")).scalar()
    anchors = (prices.select("price_date").distinct()
               .where(F.col("price_date") >= F.date_add(first, lookback_days))
               .select(F.col("price_date").alias("anchor_date")))
    series = value_series(held, prices, lookback_days=None, drop_duplicates=False)
    grid = _anchor_grid(portfolios(held).select(*PORTFOLIO), anchors)
    # The last day of each window, and the last one before it.
    edges = F.array(F.struct(F.col("anchor_date").alias("day"), F.lit(True).alias("ends")),
                    F.struct(F.date_sub("anchor_date", lookback_days + 1).alias("day"), F.lit(False).alias("ends")))
    rows = series.select(*PORTFOLIO, F.col("price_date").alias("day"), "value").unionByName(
        grid.select(*PORTFOLIO, "anchor_date", F.inline(edges)), allowMissingColumns=True)
    order = Window.partitionBy(*PORTFOLIO).orderBy("day")
    rows = rows.withColumns({
        "kept": F.count("value").over(order.rangeBetween(Window.unboundedPreceding, 0)),
        "pnl": F.col("value") - F.last("value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))})

    def listed(which: Column, *columns: str) -> Column:
        return F.array_sort(F.collect_list(F.when(which, F.struct(*columns))))

    lines = rows.groupBy(*PORTFOLIO).agg(
        listed(F.col("pnl").isNotNull(), "day", "pnl")["pnl"].alias("pnls"),
        F.zip_with(listed(F.col("ends"), "anchor_date", "kept"), listed(~F.col("ends"), "anchor_date", "kept"), lambda end, start: F.struct(
            end["anchor_date"].alias("anchor_date"), start["kept"].alias("before"), end["kept"].alias("until"))).alias("windows"))
    doubled = instrument_days(prices).where(F.col("n_rows") >= 2).select(*INSTRUMENT, "price_date")
    doubled = held.join(doubled, list(INSTRUMENT)).groupBy(*PORTFOLIO).agg(F.collect_set("price_date").alias("doubled"))

    def of_window(window: Column) -> Column:
        # A window's first kept date has no P&L of its own.
        n_obs = F.greatest(window["until"] - window["before"] - 1, F.lit(0))
        pnls = F.sort_array(F.slice("pnls", (window["before"] + 1).cast("int"), n_obs.cast("int")))
        return F.struct(
            window["anchor_date"].alias("anchor_date"), n_obs.alias("n_obs"), (-sorted_quantile(pnls, 1.0 - confidence)).alias("var"),
            F.exists("doubled", lambda day: day.between(F.date_sub(window["anchor_date"], lookback_days), window["anchor_date"])).alias("duplicate"))

    out = join_portfolio(lines, doubled, "left").select(*PORTFOLIO, F.inline(F.transform("windows", of_window)))
    duplicate = F.coalesce("duplicate", F.lit(False))
    out = out.withColumns({"status": status_of(F.col("n_obs"), duplicate), "n_obs": F.when(~duplicate, F.col("n_obs"))})
    return out.select(
        "anchor_date", *PORTFOLIO, "n_obs",
        F.when(F.col("status") == "ok", F.col("var")).alias("var"), "status",
    )


def sorted_quantile(values: Column, q: float) -> Column:
    """The quantile of an ascending array, between two values in proportion to its place; NULL if it is empty."""
    def of(x: Column) -> Column:
        place = (F.size(x) - 1) * q
        low, high = F.floor(place), F.ceil(place)
        between = (high - place) * F.get(x, low.cast("int")) + (place - low) * F.get(x, high.cast("int"))
        return F.when(low == high, F.get(x, low.cast("int"))).otherwise(between)

    # As the variable of a lambda, the array is made once.
    return F.get(F.transform(F.array(values), of), F.lit(0))


def _anchor_grid(groups: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every portfolio paired with every anchor date: the shape of the rolling result.

    The anchor list is one date per quote day of the history (a few hundred
    per year whatever the scale), passed as one bounded array.
    """
    dates = anchors.agg(F.array_sort(F.collect_set("anchor_date"))).scalar()
    return groups.select(*PORTFOLIO, F.explode(dates).alias("anchor_date"))


# Reference SQL (DuckDB) for the historical path, written directly from the
# definitions: explode per level, price every row per window date, keep fully
# priced dates, difference, interpolated quantile.

def historical_views(levels: Sequence[str] = DEFAULT_LEVELS, lookback_days: int = 365) -> list[tuple[str, str]]:
    n = int(lookback_days)
    return [
        *POSITION_VIEWS, *PRICE_VIEWS, portfolio_rows_view(levels), PORTFOLIO_LIST_VIEW,
        ("held_rows", """
SELECT pid, metal, maturity_month, exchange, sum(net_volume) AS net, count(*) AS n
FROM portfolio_rows GROUP BY ALL"""),
        ("window_days", f"""
SELECT metal, maturity_month, exchange, price_date, count(*) AS n_rows, count(mt_quote) AS n_quotes,
       max(mt_quote) AS q
FROM clean_prices WHERE price_date BETWEEN (SELECT max(price_date) FROM clean_prices) - {n}
                                       AND (SELECT max(price_date) FROM clean_prices)
GROUP BY ALL"""),
        ("doubled", """
SELECT DISTINCT h.pid FROM held_rows h JOIN window_days d USING (metal, maturity_month, exchange)
WHERE d.n_rows >= 2"""),
        ("kept", """
SELECT v.pid, v.price_date, v.value FROM (
  SELECT h.pid, d.price_date, sum(h.net * d.q) AS value, sum(h.n) AS n_priced
  FROM held_rows h JOIN window_days d USING (metal, maturity_month, exchange)
  WHERE d.n_quotes > 0 GROUP BY ALL) v
JOIN portfolio_list p USING (pid)
WHERE v.n_priced = p.n_positions AND v.pid NOT IN (SELECT pid FROM doubled)"""),
        ("pnl", """
SELECT pid, price_date, lag(price_date) OVER w AS prev_date, value - lag(value) OVER w AS pnl
FROM kept WINDOW w AS (PARTITION BY pid ORDER BY price_date)"""),
    ]


def historical_var_sql(levels: Sequence[str] = DEFAULT_LEVELS, confidence: float = 0.99,
                       lookback_days: int = 365) -> str:
    q = repr(1.0 - float(confidence))
    return with_views(*historical_views(levels, lookback_days)) + f"""
SELECT 'historical' AS method, p.level, p.member, CAST({float(confidence)!r} AS DOUBLE) AS confidence,
       CAST({int(lookback_days)} AS INTEGER) AS lookback_days, CAST(1 AS INTEGER) AS horizon_days,
       CASE WHEN d.pid IS NULL THEN coalesce(s.n_obs, 0) END AS n_obs,
       CASE WHEN d.pid IS NULL AND coalesce(s.n_obs, 0) > 0 THEN s.var END AS var,
       CASE WHEN d.pid IS NOT NULL THEN 'duplicate_prices' WHEN coalesce(s.n_obs, 0) = 0 THEN 'no_data'
            ELSE 'ok' END AS status
FROM portfolio_list p
LEFT JOIN (SELECT pid, count(*) AS n_obs, -quantile_cont(pnl, CAST({q} AS DOUBLE)) AS var
           FROM pnl WHERE prev_date IS NOT NULL GROUP BY pid) s ON s.pid = p.pid
LEFT JOIN doubled d ON d.pid = p.pid"""


HISTORICAL_VAR_BY_LEVEL_SQL = historical_var_sql()
PORTFOLIO_VALUE_SERIES_SQL = with_views(*historical_views()) + """
SELECT p.level, p.member, k.price_date, k.value, p.n_positions FROM kept k JOIN portfolio_list p USING (pid)"""
DAILY_PNL_BY_LEVEL_SQL = with_views(*historical_views()) + """
SELECT p.level, p.member, x.price_date, x.prev_date, x.pnl
FROM pnl x JOIN portfolio_list p USING (pid) WHERE x.prev_date IS NOT NULL"""
WORST_PNL_DAYS_SQL = with_views(*historical_views()) + """
SELECT level, member, CAST(rank AS INTEGER) AS rank, price_date, pnl FROM (
  SELECT p.level, p.member, x.price_date, x.pnl,
         row_number() OVER (PARTITION BY x.pid ORDER BY x.pnl, x.price_date) AS rank
  FROM pnl x JOIN portfolio_list p USING (pid) WHERE x.prev_date IS NOT NULL) r
WHERE rank <= 5"""
MISSING_PRICE_COUNTS_SQL = with_views(*historical_views()) + """
SELECT p.level, p.member, d.price_date, p.n_positions, p.n_positions - coalesce(x.n_priced, 0) AS n_missing,
       p.n_positions - coalesce(x.n_priced, 0) = 0 AS complete
FROM portfolio_list p CROSS JOIN (SELECT DISTINCT price_date FROM window_days) d
LEFT JOIN (SELECT h.pid, w.price_date, sum(h.n) AS n_priced
           FROM held_rows h JOIN window_days w USING (metal, maturity_month, exchange)
           WHERE w.n_quotes > 0 GROUP BY ALL) x ON x.pid = p.pid AND x.price_date = d.price_date"""
_PCT_VIEW = ("pct", """
SELECT pid, price_date, value, ret FROM (
  SELECT pid, price_date, value,
         CASE WHEN p = 0 THEN CASE WHEN value = 0 THEN 0.0 END ELSE (value - p) / abs(p) END AS ret, pd
  FROM (SELECT pid, price_date, value, lag(value) OVER w AS p, lag(price_date) OVER w AS pd
        FROM kept WINDOW w AS (PARTITION BY pid ORDER BY price_date)) l) r
WHERE pd IS NOT NULL AND ret IS NOT NULL""")
PORTFOLIO_PCT_RETURNS_SQL = with_views(*historical_views(), _PCT_VIEW) + """
SELECT p.level, p.member, x.price_date, x.ret FROM pct x JOIN portfolio_list p USING (pid)"""
HISTORICAL_VAR_PCT_SQL = with_views(*historical_views(), _PCT_VIEW) + """
SELECT p.level, p.member, coalesce(s.n_obs, 0) AS n_obs, s.value,
       CASE WHEN d.pid IS NULL AND coalesce(s.n_obs, 0) > 0 THEN -s.q * abs(s.value) END AS var,
       CASE WHEN d.pid IS NOT NULL THEN 'duplicate_prices' WHEN coalesce(s.n_obs, 0) = 0 THEN 'no_data'
            ELSE 'ok' END AS status
FROM portfolio_list p
LEFT JOIN (SELECT pid, count(*) AS n_obs, quantile_cont(ret, CAST(0.010000000000000009 AS DOUBLE)) AS q,
                  arg_max(value, price_date) AS value FROM pct GROUP BY pid) s ON s.pid = p.pid
LEFT JOIN doubled d ON d.pid = p.pid"""
VAR_ANALYSIS_SQL = historical_var_sql(("Total", "business_line"))
