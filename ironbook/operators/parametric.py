"""Parametric (variance-covariance) Value-at-Risk at latest exposures.

For one portfolio with gross value V, signed weights w and the filled return
panel r, VaR = V x z x sqrt(w' S w), S the sample covariance of r. Because
the trimmed panel is complete, w' S w equals the sample variance of the
portfolio return sum_i w_i r_i over dates, so the default path never builds
the instrument-by-instrument matrix: it is linear in instruments x dates.
The matrix form remains available (``return_covariance``,
``parametric_var_matrix_form``) for users who want the matrix itself.

History is per portfolio: the quotes of its own instruments, anchored on the
newest of them, over the dates on which any of them is quoted. Each
instrument's last quote is carried forward, dates before every instrument
has started are dropped, and returns start on the second remaining date.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.sqltext import with_views
from ironbook.session import materialize
from ironbook.operators.cleaning import INSTRUMENT, POSITION_VIEWS, PRICE_VIEWS
from ironbook.operators.historical import instrument_days
from ironbook.operators.portfolio import (
    DEFAULT_LEVELS,
    PORTFOLIO,
    PORTFOLIO_LIST_VIEW,
    asset_weights,
    exposure_totals,
    join_portfolio,
    priced_holdings,
    portfolio_rows_view,
)


#: The instruments of a portfolio are spread over so many groups where they need its calendar.
_SLOTS = 64
#: Return vectors that are multiplied with as many others at once.
_BLOCK = 256
_COVARIANCE = ("level string, member string, metal_a string, maturity_month_a date, exchange_a string, "
               "metal_b string, maturity_month_b date, exchange_b string, n_obs long, cov double")


def z_score(confidence: float) -> float:
    """Standard normal quantile at the confidence level."""
    return NormalDist().inv_cdf(confidence)


def round_cents(x: Column) -> Column:
    """Round to cents, half to even on the binary value (scale, rint, unscale)."""
    return F.rint(x * 100.0) / 100.0


def portfolio_history(held: DataFrame, prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Window quotes of each portfolio's instruments, with the portfolio's anchor.

    Rows: (level, member, instrument, price_date, mt_quote, n_rows, anchor_date).
    ``n_rows`` counts every quote row of the instrument that day, quoted or
    not, so doubled dates stay visible.
    """
    days = instrument_days(prices)
    book = held.select(*PORTFOLIO, *INSTRUMENT).distinct()
    last = days.where(F.col("n_quotes") > 0).groupBy(*INSTRUMENT).agg(F.max("price_date").alias("last_date"))
    anchors = book.join(last, list(INSTRUMENT)).groupBy(*PORTFOLIO).agg(F.max("last_date").alias("anchor_date"))
    hist = join_portfolio(book, anchors).join(days, list(INSTRUMENT))
    return hist.where(
        (F.col("price_date") >= F.date_sub("anchor_date", lookback_days)) & (F.col("price_date") <= F.col("anchor_date"))
    )


def filled_panel(history: DataFrame) -> DataFrame:
    """Complete, forward-filled price panel per portfolio with daily returns.

    Output rows: (level, member, instrument, price_date, price, ret, prev_price).
    The calendar of a portfolio is the set of dates on which any of its
    instruments has a quote, one array of at most lookback + 1 dates. The
    instruments of a portfolio are dealt to slots, and each slot in use gets a
    copy of the calendar. So a portfolio of very many instruments gets its grid
    in many tasks, and a small one has one copy.
    """
    quoted = history.where(F.col("n_quotes") > 0).withColumn("slot", F.pmod(F.xxhash64(*INSTRUMENT), F.lit(_SLOTS)))
    used = quoted.groupBy(*PORTFOLIO, "slot", *INSTRUMENT).agg(F.min("price_date").alias("first_date"))
    calendar = quoted.groupBy(*PORTFOLIO).agg(F.collect_set("price_date").alias("dates"), F.collect_set("slot").alias("slots"))
    start = used.groupBy(*PORTFOLIO).agg(F.max("first_date").alias("start_date"))
    calendar = join_portfolio(calendar, start).select(*PORTFOLIO, "dates", "start_date", F.explode("slots").alias("slot"))
    grid = join_portfolio(used.select(*PORTFOLIO, "slot", *INSTRUMENT), calendar, extra=["slot"]).select(
        *PORTFOLIO, *INSTRUMENT, "start_date", F.explode("dates").alias("price_date"))
    quotes = quoted.select(*PORTFOLIO, *INSTRUMENT, "price_date", "mt_quote")
    grid = join_portfolio(grid, quotes, "left", [*INSTRUMENT, "price_date"])
    line = Window.partitionBy(*PORTFOLIO, *INSTRUMENT).orderBy("price_date")
    filled = grid.withColumn(
        "price", F.last("mt_quote", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    )
    filled = filled.where(F.col("price_date") >= F.col("start_date"))
    prev = F.lag("price").over(line)
    filled = filled.withColumn("prev_price", prev)
    ret = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1.0)
    return filled.select(*PORTFOLIO, *INSTRUMENT, "price_date", "price", ret.alias("ret"), "prev_price")


def _doubled(history: DataFrame) -> DataFrame:
    return history.where(F.col("n_rows") >= 2).select(*PORTFOLIO).distinct().withColumn("duplicate", F.lit(True))


def baskets(held: DataFrame) -> DataFrame:
    """(level, member, basket): portfolios that hold the same instruments have the same basket."""
    def total(salt: int) -> Column:
        return F.sum(F.xxhash64(F.lit(salt), *INSTRUMENT).cast("decimal(38,0)"))

    instruments = held.select(*PORTFOLIO, *INSTRUMENT).distinct()
    return instruments.groupBy(*PORTFOLIO).agg(F.concat_ws(" ", F.count(F.lit(1)), total(0), total(1)).alias("basket"))


def _weighted_returns(held: DataFrame, prices: DataFrame, lookback_days: int):
    """Shared steps of parametric VaR: totals, weighted panel rows, per-portfolio statistics and flags.

    Returns (totals, weighted, port, assembled): ``weighted`` holds each
    instrument's return with its weight on return dates, ``port`` the weighted
    portfolio return per date, and ``assembled`` one row per portfolio with
    everything the status and VaR need.
    """
    named = materialize(baskets(held))
    # Histories and panels depend on the instruments only, so each distinct set is filled once, as a portfolio of its own.
    sets = join_portfolio(held.select(*PORTFOLIO, *INSTRUMENT), named).select(
        F.lit("basket").alias("level"), F.col("basket").alias("member"), *INSTRUMENT).distinct()
    history = materialize(portfolio_history(sets, prices, lookback_days))
    panel = filled_panel(history).where(F.col("prev_price").isNotNull()).select(
        F.col("member").alias("basket"), *INSTRUMENT, "price_date", "ret", "prev_price")
    priced = priced_holdings(held, prices)
    totals = exposure_totals(held, priced=priced)
    weights = asset_weights(held, priced=priced, totals=totals).select(*PORTFOLIO, *INSTRUMENT, "weight")
    weighted = join_portfolio(weights, named).join(panel, ["basket", *INSTRUMENT]).drop("basket")
    port = weighted.groupBy(*PORTFOLIO, "price_date").agg(
        F.sum(F.col("weight") * F.col("ret")).alias("port_ret"),
        F.max(F.when(F.col("prev_price") == 0, F.lit(1)).otherwise(F.lit(0))).alias("zero_prev"),
    )
    stats = port.groupBy(*PORTFOLIO).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.stddev_samp("port_ret").alias("sigma"),
        F.max("zero_prev").alias("zero_price"),
    )
    doubled = named.join(_doubled(history).select(F.col("member").alias("basket"), "duplicate"), "basket").drop("basket")
    assembled = join_portfolio(join_portfolio(totals, stats, "left"), doubled, "left")
    return totals, weighted, port, assembled


def parametric_var(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99, lookback_days: int = 365,
                   horizon_days: int = 1) -> DataFrame:
    """Variance-covariance VaR per portfolio, rounded to cents and scaled by sqrt(horizon)."""
    _, _, _, assembled = _weighted_returns(held, prices, lookback_days)
    return _parametric_result(assembled, confidence, lookback_days, horizon_days)


def _parametric_result(out: DataFrame, confidence: float, lookback_days: int, horizon_days: int) -> DataFrame:
    z = z_score(confidence)
    duplicate = F.coalesce(F.col("duplicate"), F.lit(False))
    n_obs = F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")
    gross = F.coalesce(F.col("gross_value"), F.lit(0.0))
    denom = F.coalesce(F.col("denominator"), F.lit(0.0))
    n_priced = F.coalesce(F.col("n_priced"), F.lit(0))
    status = (F.when(duplicate, F.lit("duplicate_prices"))
              .when((gross == 0) | (denom == 0), F.lit("zero_gross"))
              .when(F.coalesce(F.col("zero_price"), F.lit(0)) == 1, F.lit("zero_price"))
              .when((n_obs < 2) | (n_priced == 0), F.lit("no_data"))
              .otherwise(F.lit("ok")))
    var = round_cents(gross * F.lit(z) * F.col("sigma")) * F.lit(math.sqrt(horizon_days))
    out = out.withColumns({"status": status, "n_obs_out": F.when(~duplicate, n_obs)})
    return out.select(
        F.lit("parametric").alias("method"), *PORTFOLIO,
        F.lit(float(confidence)).alias("confidence"),
        F.lit(int(lookback_days)).alias("lookback_days"),
        F.lit(int(horizon_days)).alias("horizon_days"),
        F.col("n_obs_out").alias("n_obs"),
        F.when(F.col("status") == "ok", var).alias("var"),
        "status",
    )


def filled_return_panel(held: DataFrame, prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """The filled panel and returns parametric VaR uses; doubled-date portfolios have no rows."""
    history = portfolio_history(held, prices, lookback_days)
    panel = filled_panel(history)
    panel = join_portfolio(panel, _doubled(history), "left_anti")
    return panel.select(*PORTFOLIO, *INSTRUMENT, "price_date", "price", "ret")


def _pairwise_covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covariances of all vectors in ``rows`` with all in ``others``, over the dates on which both have a return."""
    for batch in batches:
        for i in range(batch.num_rows):
            sides, shifted, known = [], [], []
            for name in ("rows", "others"):
                vectors = batch.column(name)[i].values
                returns = vectors.field("returns")
                flat = returns.flatten()
                mask = flat.is_valid().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)
                values = flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(mask.shape)
                # Covariances don't depend on a constant, and are more exact for values around zero.
                mean = values.sum(axis=1, keepdims=True) / np.maximum(mask.sum(axis=1, keepdims=True), 1)
                sides.append(vectors)
                shifted.append((values - mean) * mask)
                known.append(mask)
            n_obs = known[0] @ known[1].T
            sums = (shifted[0] @ known[1].T) * (known[0] @ shifted[1].T)
            with np.errstate(divide="ignore", invalid="ignore"):
                cov = (shifted[0] @ shifted[1].T - sums / n_obs) / (n_obs - 1)
            a, b = (pa.array(x.ravel()) for x in np.indices(n_obs.shape))
            keys = [side.field(c).take(at) for side, at in zip(sides, (a, b)) for c in INSTRUMENT]
            names = [pa.repeat(batch.column(c)[i], n_obs.size) for c in PORTFOLIO]
            yield pa.RecordBatch.from_arrays(
                [*names, *keys, pa.array(n_obs.ravel().astype(np.int64)), pa.array(cov.ravel(), mask=n_obs.ravel() < 2)],
                [*PORTFOLIO, *[f"{c}_{x}" for x in "ab" for c in INSTRUMENT], "n_obs", "cov"])


def return_covariance(panel: DataFrame) -> DataFrame:
    """Sample covariance of returns for every ordered instrument pair of each portfolio.

    The panel is complete, so an instrument's returns are one vector over the
    portfolio's dates. Vectors are multiplied in blocks, each pair of blocks by
    itself: there is a row for each pair of instruments, as the result has, but
    none for their single dates. Null and missing returns count for no pair.
    """
    ordered = F.array_sort(F.collect_list(F.struct("price_date", "ret")))
    vectors = panel.groupBy(*PORTFOLIO, *INSTRUMENT).agg(ordered["ret"].alias("returns"))
    # Only the names of a portfolio's instruments are numbered together.
    number = F.row_number().over(Window.partitionBy(*PORTFOLIO).orderBy(*INSTRUMENT)) - 1
    numbered = panel.select(*PORTFOLIO, *INSTRUMENT).distinct().withColumn("block", F.floor(number / _BLOCK))
    last = numbered.groupBy(*PORTFOLIO).agg(F.max("block").alias("last"))
    blocks = materialize(join_portfolio(vectors, numbered, extra=INSTRUMENT).groupBy(*PORTFOLIO, "block").agg(
        F.collect_list(F.struct(*INSTRUMENT, "returns")).alias("rows")))
    left = join_portfolio(blocks, last).select(*PORTFOLIO, "rows", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))
    pairs = join_portfolio(left, blocks.withColumnRenamed("rows", "others"), extra=["block"])
    return pairs.select(*PORTFOLIO, "rows", "others").mapInArrow(_pairwise_covariance, _COVARIANCE)


def parametric_var_matrix_form(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                               lookback_days: int = 365, horizon_days: int = 1) -> DataFrame:
    """Parametric VaR through the explicit matrix: V x z x sqrt(max(0, sum_a sum_b w_a S_ab w_b))."""
    history = portfolio_history(held, prices, lookback_days)
    panel = filled_panel(history)
    cov = return_covariance(panel)
    priced = priced_holdings(held, prices)
    totals = exposure_totals(held, priced=priced)
    weights = asset_weights(held, priced=priced, totals=totals).select(*PORTFOLIO, *INSTRUMENT, "weight")
    wa = weights.select(*PORTFOLIO, *[F.col(c).alias(f"{c}_a") for c in INSTRUMENT], F.col("weight").alias("w_a"))
    wb = weights.select(*PORTFOLIO, *[F.col(c).alias(f"{c}_b") for c in INSTRUMENT], F.col("weight").alias("w_b"))
    terms = join_portfolio(cov, wa, "left", [f"{c}_a" for c in INSTRUMENT])
    terms = join_portfolio(terms, wb, "left", [f"{c}_b" for c in INSTRUMENT])
    quad = terms.groupBy(*PORTFOLIO).agg(
        F.sum(F.coalesce(F.col("w_a"), F.lit(0.0)) * F.col("cov") * F.coalesce(F.col("w_b"), F.lit(0.0)))
        .alias("quad")
    )
    daily = panel.groupBy(*PORTFOLIO, "price_date").agg(
        F.max(F.when(F.col("prev_price").isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("has_prev"),
        F.max(F.when(F.col("prev_price") == 0, F.lit(1)).otherwise(F.lit(0))).alias("zero_prev"),
    ).where(F.col("has_prev") == 1)
    stats = daily.groupBy(*PORTFOLIO).agg(F.count(F.lit(1)).alias("n_obs"), F.max("zero_prev").alias("zero_price"))
    stats = join_portfolio(stats, quad, "left").withColumn(
        "sigma", F.sqrt(F.when(F.col("quad") < 0, F.lit(0.0)).otherwise(F.col("quad")))
    )
    out = join_portfolio(totals, stats, "left")
    out = join_portfolio(out, _doubled(history), "left")
    return _parametric_result(out, confidence, lookback_days, horizon_days)


def parametric_history_summary(held: DataFrame, prices: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Anchor, return span and used/ignored instruments behind each portfolio's parametric VaR."""
    history = portfolio_history(held, prices, lookback_days)
    panel = filled_panel(history)
    spans = panel.where(F.col("prev_price").isNotNull()).groupBy(*PORTFOLIO).agg(
        F.min("price_date").alias("first_return_date"),
        F.max("price_date").alias("last_return_date"),
        F.count_distinct("price_date").alias("n_returns"),
    )
    used = history.where(F.col("n_quotes") > 0).groupBy(*PORTFOLIO).agg(
        F.max("anchor_date").alias("anchor_date"),
        F.count_distinct(*INSTRUMENT).alias("n_used"),
    )
    held_n = held.groupBy(*PORTFOLIO).agg(F.count(F.lit(1)).alias("n_held"))
    out = join_portfolio(join_portfolio(held_n, used, "left"), spans, "left")
    n_used = F.coalesce(F.col("n_used"), F.lit(0)).cast("bigint")
    return out.select(
        *PORTFOLIO, "anchor_date", "first_return_date", "last_return_date",
        F.coalesce(F.col("n_returns"), F.lit(0)).cast("bigint").alias("n_returns"),
        F.col("n_held").cast("bigint").alias("n_held"), n_used.alias("n_used"),
        (F.col("n_held") - n_used).cast("bigint").alias("n_ignored"),
    )


def _labelled_quotes(prices: DataFrame) -> DataFrame:
    """(label, price_date, mt_quote): each instrument's quote of the day, of several contracts that of the latest maturity."""
    from ironbook.functions.parsing import instrument_label

    per_day = prices.where(F.col("mt_quote").isNotNull()).groupBy(*INSTRUMENT, "price_date").agg(
        F.max_by("mt_quote", F.struct("maturity", "mt_quote")).alias("mt_quote"))
    return per_day.select(instrument_label(*INSTRUMENT).alias("label"), "price_date", "mt_quote")


def price_panel_wide(prices: DataFrame) -> DataFrame:
    """Quote history as a date-by-instrument matrix: one row per date, one column per instrument label.

    Spark finds the labels itself before pivoting, and takes up to 10,000. For
    more instruments there is ``price_panel_blocks``.
    """
    return _labelled_quotes(prices).groupBy("price_date").pivot("label").agg(F.first("mt_quote"))


def price_panel_blocks(prices: DataFrame, width: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``price_panel_wide`` for any number of instruments, as (catalog, blocks).

    The catalog says in which block a label is, and at which place there:
    (label, block, place). A row of ``blocks`` has the quotes of one date for up
    to ``width`` labels, in the order of their places, NULL where a label has none:
    (price_date, block, quotes).
    """
    quotes = materialize(_labelled_quotes(prices))
    number = F.row_number().over(Window.orderBy("label")) - 1
    catalog = materialize(quotes.select("label").distinct().select(
        "label", F.floor(number / width).alias("block"), (number % width).alias("place")))
    sizes = catalog.groupBy("block").agg(F.count(F.lit(1)).cast("int").alias("size"))
    rows = quotes.join(catalog, "label").groupBy("price_date", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "mt_quote"))).alias("by_place"))
    blocks = rows.join(sizes, "block").select("price_date", "block", F.transform(
        F.sequence(F.lit(0), F.col("size") - 1), lambda place: F.element_at("by_place", place)).alias("quotes"))
    return catalog, blocks


def var_contributions(held: DataFrame, prices: DataFrame, *, confidence: float = 0.99,
                      lookback_days: int = 365) -> DataFrame:
    """Each instrument's share of its portfolio's one-day parametric VaR (Euler allocation).

    contribution_i = V x z x w_i x cov(r_i, r_p) / sigma_p, with r_p the
    weighted portfolio return. The covariance with the portfolio return needs
    only a join of each instrument's returns to the portfolio's, so the cost is
    linear in instruments x dates; contributions sum to the unrounded VaR.
    Portfolios whose parametric status is not ``ok`` have no rows.
    """
    z = z_score(confidence)
    _, weighted, port, assembled = _weighted_returns(held, prices, lookback_days)
    ok = _parametric_result(assembled, confidence, lookback_days, 1).where(F.col("status") == "ok")
    scale = join_portfolio(assembled.select(*PORTFOLIO, "gross_value", "sigma"), ok.select(*PORTFOLIO))
    paired = join_portfolio(weighted, port.select(*PORTFOLIO, "price_date", "port_ret"), "inner", ["price_date"])
    cov = paired.groupBy(*PORTFOLIO, *INSTRUMENT).agg(
        F.first("weight").alias("weight"), F.covar_samp("ret", "port_ret").alias("cov_with_portfolio"))
    out = join_portfolio(cov, scale)
    # A fully hedged book has no deviation, and nothing contributes to it.
    contribution = F.when(F.col("sigma") == 0, F.lit(0.0)).otherwise(
        F.col("gross_value") * F.lit(z) * F.col("weight") * F.col("cov_with_portfolio") / F.col("sigma"))
    out = out.withColumn("contribution", contribution)
    total = F.sum("contribution").over(Window.partitionBy(*PORTFOLIO))
    return out.select(*PORTFOLIO, *INSTRUMENT, "weight", "contribution",
                      F.when(total != 0, F.col("contribution") / total).alias("share"))

# Reference SQL (DuckDB) for the parametric path: latest marks, weights, the
# per-portfolio filled panel, and the sample deviation of the weighted return.

_K = "metal, maturity_month, exchange"
_ON_K = "{a}.metal = {b}.metal AND {a}.maturity_month = {b}.maturity_month AND {a}.exchange = {b}.exchange"


def parametric_views(levels: Sequence[str] = DEFAULT_LEVELS, lookback_days: int = 365) -> list[tuple[str, str]]:
    n = int(lookback_days)
    return [
        *POSITION_VIEWS, *PRICE_VIEWS, portfolio_rows_view(levels), PORTFOLIO_LIST_VIEW,
        ("latest_quote", f"""
SELECT {_K}, mt_quote FROM (
  SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY price_date DESC, maturity DESC, mt_quote DESC) AS rn
  FROM clean_prices WHERE mt_quote IS NOT NULL) r WHERE rn = 1"""),
        ("exposure", f"""
SELECT e.pid, coalesce(sum(abs(e.net_volume) * l.mt_quote), 0) AS v, coalesce(sum(abs(e.net_volume * l.mt_quote)), 0) AS d,
       count(l.mt_quote) AS n_priced
FROM portfolio_rows e LEFT JOIN latest_quote l USING ({_K}) GROUP BY e.pid"""),
        ("weights", f"""
SELECT w.pid, w.metal, w.maturity_month, w.exchange, w.net_value,
       CASE WHEN x.d <> 0 THEN w.net_value / x.d END AS weight
FROM (SELECT e.pid, e.metal, e.maturity_month, e.exchange, sum(e.net_volume * l.mt_quote) AS net_value
      FROM portfolio_rows e JOIN latest_quote l USING ({_K}) GROUP BY ALL) w
JOIN exposure x USING (pid)"""),
        ("held_days", f"""
SELECT h.pid, c.metal, c.maturity_month, c.exchange, c.price_date, count(*) AS n_rows,
       count(c.mt_quote) AS nq, max(c.mt_quote) AS q
FROM (SELECT DISTINCT pid, {_K} FROM portfolio_rows) h JOIN clean_prices c USING ({_K})
GROUP BY ALL"""),
        ("anchors", """
SELECT pid, max(price_date) FILTER (WHERE nq > 0) AS anchor_date FROM held_days GROUP BY pid"""),
        ("window_history", f"""
SELECT h.*, a.anchor_date FROM held_days h JOIN anchors a USING (pid)
WHERE h.price_date BETWEEN a.anchor_date - {n} AND a.anchor_date"""),
        ("doubled_p", "SELECT DISTINCT pid FROM window_history WHERE n_rows >= 2"),
        ("used", f"""
SELECT pid, {_K}, min(price_date) AS first_date FROM window_history WHERE nq > 0 GROUP BY ALL"""),
        ("panel", f"""
SELECT g.*, lag(price) OVER (PARTITION BY pid, {_K} ORDER BY price_date) AS prev FROM (
  SELECT f.* FROM (
    SELECT u.pid, u.metal, u.maturity_month, u.exchange, c.price_date,
           last_value(h.q IGNORE NULLS) OVER (PARTITION BY u.pid, u.metal, u.maturity_month, u.exchange
               ORDER BY c.price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
    FROM used u
    JOIN (SELECT DISTINCT pid, price_date FROM window_history WHERE nq > 0) c ON c.pid = u.pid
    LEFT JOIN window_history h ON h.pid = u.pid AND {_ON_K.format(a="h", b="u")}
                                AND h.price_date = c.price_date AND h.nq > 0) f
  JOIN (SELECT pid, max(first_date) AS s FROM used GROUP BY pid) st ON st.pid = f.pid
  WHERE f.price_date >= st.s) g"""),
        ("port_returns", f"""
SELECT r.pid, r.price_date,
       sum(w.weight * CASE WHEN r.prev <> 0 THEN r.price / r.prev - 1 END) AS pr,
       max(CASE WHEN r.prev = 0 THEN 1 ELSE 0 END) AS zp
FROM panel r LEFT JOIN weights w ON w.pid = r.pid AND {_ON_K.format(a="w", b="r")}
WHERE r.prev IS NOT NULL GROUP BY ALL"""),
    ]


def parametric_var_sql(levels: Sequence[str] = DEFAULT_LEVELS, confidence: float = 0.99, lookback_days: int = 365,
                       horizon_days: int = 1) -> str:
    z = repr(z_score(confidence))
    t = repr(math.sqrt(horizon_days))
    return with_views(*parametric_views(levels, lookback_days)) + f"""
SELECT 'parametric' AS method, level, member, CAST({float(confidence)!r} AS DOUBLE) AS confidence,
       CAST({int(lookback_days)} AS INTEGER) AS lookback_days, CAST({int(horizon_days)} AS INTEGER) AS horizon_days,
       n_obs, CASE WHEN status = 'ok' THEN round_even(v * CAST({z} AS DOUBLE) * sigma * 100, 0) / 100
                                              * CAST({t} AS DOUBLE) END AS var, status
FROM (
  SELECT p.level, p.member, x.v, s.sigma,
         CASE WHEN d.pid IS NULL THEN coalesce(s.n_obs, 0) END AS n_obs,
         CASE WHEN d.pid IS NOT NULL THEN 'duplicate_prices'
              WHEN coalesce(x.v, 0) = 0 OR coalesce(x.d, 0) = 0 THEN 'zero_gross'
              WHEN coalesce(s.zp, 0) = 1 THEN 'zero_price'
              WHEN coalesce(s.n_obs, 0) < 2 OR coalesce(x.n_priced, 0) = 0 THEN 'no_data'
              ELSE 'ok' END AS status
  FROM portfolio_list p
  LEFT JOIN exposure x ON x.pid = p.pid
  LEFT JOIN (SELECT pid, count(*) AS n_obs, stddev_samp(pr) AS sigma, max(zp) AS zp
             FROM port_returns GROUP BY pid) s ON s.pid = p.pid
  LEFT JOIN doubled_p d ON d.pid = p.pid) r"""


PARAMETRIC_VAR_BY_LEVEL_SQL = parametric_var_sql()
FILLED_RETURN_PANEL_SQL = with_views(*parametric_views(("Total",))) + """
SELECT p.level, p.member, r.metal, r.maturity_month, r.exchange, r.price_date, r.price,
       CASE WHEN r.prev <> 0 THEN r.price / r.prev - 1 END AS ret
FROM panel r JOIN portfolio_list p USING (pid) WHERE r.pid NOT IN (SELECT pid FROM doubled_p)"""
RETURN_COVARIANCE_SQL = with_views(*parametric_views(("Total",))) + f"""
, rets AS (
  SELECT pid, {_K}, price_date, CASE WHEN prev <> 0 THEN price / prev - 1 END AS ret
  FROM panel WHERE pid NOT IN (SELECT pid FROM doubled_p)),
inst AS (SELECT DISTINCT pid, {_K} FROM rets),
cov AS (
  SELECT a.pid, a.metal AS ma, a.maturity_month AS mma, a.exchange AS ea,
         b.metal AS mb, b.maturity_month AS mmb, b.exchange AS eb,
         count(*) AS n_obs, covar_samp(a.ret, b.ret) AS c
  FROM rets a JOIN rets b ON a.pid = b.pid AND a.price_date = b.price_date
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY ALL)
SELECT p.level, p.member, a.metal AS metal_a, a.maturity_month AS maturity_month_a, a.exchange AS exchange_a,
       b.metal AS metal_b, b.maturity_month AS maturity_month_b, b.exchange AS exchange_b,
       coalesce(c.n_obs, 0) AS n_obs, CASE WHEN coalesce(c.n_obs, 0) >= 2 THEN c.c END AS cov
FROM inst a JOIN inst b ON a.pid = b.pid
JOIN portfolio_list p ON p.pid = a.pid
LEFT JOIN cov c ON c.pid = a.pid AND c.ma = a.metal AND c.mma = a.maturity_month AND c.ea = a.exchange
               AND c.mb = b.metal AND c.mmb = b.maturity_month AND c.eb = b.exchange"""
