"""Runnable jobs: each reads the staged tables of one data set folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, ...)`` where ``base_dir``
holds ``raw_positions.parquet``, ``raw_prices.parquet`` and
``var_requests.parquet``. Jobs that write tables take an output folder, or
use a stable folder of their own under the session's output root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ironbook.operators import book_changes, cleaning, hedging, historical, parametric, portfolio, position_history, pricing, quality, scenarios
from ironbook.operators.portfolio import DEFAULT_LEVELS, EVERY_TEXT_LEVEL, TOTAL
from ironbook.plans import analysis, requests
from ironbook.session import materialize, output_dir
from ironbook.sources import report, staging
from ironbook.sources.tables import (
    files_version,
    read_raw_position_history,
    read_raw_positions,
    read_raw_prices,
    read_var_requests,
)


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean prices, computed where they are used."""
    return cleaning.clean_prices(read_raw_prices(spark, base_dir))


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean positions, computed where they are used."""
    return cleaning.clean_positions(read_raw_positions(spark, base_dir))


def clean_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean positions, and clean prices computed once for jobs that use them several times."""
    return positions(spark, base_dir), materialize(quotes(spark, base_dir))


def book(spark: SparkSession, base_dir: str, levels: Sequence[str]) -> DataFrame:
    """Holdings per portfolio and instrument, netted from the staged rows in one pass."""
    return materialize(portfolio.staged_holdings(read_raw_positions(spark, base_dir), levels))


def held_inputs(spark: SparkSession, base_dir: str, levels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Holdings of the levels, and clean prices computed once."""
    return book(spark, base_dir, levels), materialize(quotes(spark, base_dir))


# Cleaning and quarantine ------------------------------------------------------------

def clean_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid positions, typed, trimmed, in signed metric tons with their maturity month.

    Rows that fail validation are written to the positions quarantine of this data set.
    """
    quarantine_positions(spark, base_dir).write.mode("overwrite").parquet(
        output_dir(spark, "positions_quarantine", base_dir))
    return positions(spark, base_dir)


def quarantine_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged position rows that fail validation, unchanged, with the first reason."""
    return cleaning.quarantine_positions(read_raw_positions(spark, base_dir))


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quote per contract and quote date (latest receipt), in USD per metric ton.

    Dropped rows are written to the prices quarantine of this data set.
    """
    quarantine_prices(spark, base_dir).write.mode("overwrite").parquet(output_dir(spark, "prices_quarantine", base_dir))
    return quotes(spark, base_dir)


def quarantine_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged quote rows dropped for an unusable date or key, with the first reason."""
    return cleaning.quarantine_prices(read_raw_prices(spark, base_dir))


def prepare_inputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean tables and quarantines, and count rows per table and stage."""
    out_dir = out_dir or output_dir(spark, "prepared", base_dir)
    staging.write_prepared(read_raw_positions(spark, base_dir), read_raw_prices(spark, base_dir), out_dir)
    return staging.stage_counts(spark, base_dir, out_dir)


# Pricing ------------------------------------------------------------------------------

def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instrument's latest per-ton quote, its date, and the date of its latest row."""
    return pricing.latest_prices(quotes(spark, base_dir))


def mark_to_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position at its instrument's latest quote, with signed and gross value."""
    return pricing.mark_to_market(positions(spark, base_dir), quotes(spark, base_dir))


def latest_price_exact_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position at the latest quote of its exact contract day, in the quote's unit."""
    return pricing.latest_price_exact_maturity(positions(spark, base_dir), quotes(spark, base_dir))


def positions_priced_on_date(spark: SparkSession, base_dir: str, on: str = "2025-06-30") -> DataFrame:
    """Every position priced on one date only; no fallback to earlier quotes."""
    return pricing.positions_priced_on_date(positions(spark, base_dir), quotes(spark, base_dir), on=on)


def unpriced_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose instrument was never quoted: left out of parametric VaR."""
    return pricing.unpriced_positions(positions(spark, base_dir), quotes(spark, base_dir))


def held_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote history of instruments the book holds."""
    return pricing.held_price_history(positions(spark, base_dir), quotes(spark, base_dir))


def duplicate_price_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instrument dates quoted more than once, and whether the book holds them."""
    return pricing.duplicate_price_keys(quotes(spark, base_dir), positions(spark, base_dir))


def instrument_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quoted instrument with its label, history span, counts and holding flag."""
    return pricing.instrument_catalog(quotes(spark, base_dir), positions(spark, base_dir))


def stale_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions marked at a quote older than the newest quote date, and by how many days."""
    return pricing.stale_marks(*clean_inputs(spark, base_dir))


# Quality ------------------------------------------------------------------------------

def flag_price_outliers(spark: SparkSession, base_dir: str, threshold: float = 4.0) -> DataFrame:
    """z-score of every quote within its instrument; flags beyond the threshold."""
    return quality.flag_price_outliers(quotes(spark, base_dir), threshold)


def outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged quotes per instrument."""
    return quality.outlier_counts(quality.flag_price_outliers(quotes(spark, base_dir)))


def price_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instrument: raw, clean, NULL, superseded, late, outlier and doubled-date counts."""
    raw = read_raw_prices(spark, base_dir)
    return quality.price_quality_report(raw, cleaning.clean_prices(raw))


def late_quote_report(spark: SparkSession, base_dir: str, allowed_days: int = 1) -> DataFrame:
    """Quote rows received more than the allowed days after their date, and whether superseded."""
    raw = read_raw_prices(spark, base_dir)
    return quality.late_quote_report(raw, cleaning.clean_prices(raw), allowed_days)


def position_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book: valid rows, failures by reason, repeats and unusual unit or side labels."""
    return quality.position_quality_report(read_raw_positions(spark, base_dir))


# Portfolios and exposure ------------------------------------------------------------------

def level_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of every breakdown level with their position counts."""
    return portfolio.level_members(positions(spark, base_dir))


def approx_level_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct members per position column."""
    return portfolio.approx_level_cardinality(positions(spark, base_dir))


def net_exposure_by_instrument(spark: SparkSession, base_dir: str,
                               levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Long, short and net tons per portfolio and instrument, valued at latest quotes."""
    return portfolio.net_exposure_by_instrument(*held_inputs(spark, base_dir, levels))


def gross_value_by_level(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Gross market value per portfolio, with priced and unpriced row counts."""
    return portfolio.gross_value_by_level(*held_inputs(spark, base_dir, levels))


def asset_weights_by_level(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Signed exposure weight per portfolio and instrument, as parametric VaR uses it."""
    return portfolio.asset_weights(*held_inputs(spark, base_dir, levels))


def maturity_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net tons per metal and maturity month, split by exchange."""
    return portfolio.maturity_ladder(positions(spark, base_dir))


def book_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business lines written in each book file, with each one's share of the book."""
    return portfolio.book_line_reconciliation(positions(spark, base_dir))


# Historical series and VaR ----------------------------------------------------------------

def missing_price_counts(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                         lookback_days: int = 365) -> DataFrame:
    """Per portfolio and window date: position rows without a quote that day."""
    return historical.missing_price_counts(*held_inputs(spark, base_dir, levels), lookback_days)


def portfolio_value_series(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                           lookback_days: int = 365) -> DataFrame:
    """Value of today's holdings on every fully priced window date."""
    return historical.value_series(*held_inputs(spark, base_dir, levels), lookback_days)


def daily_pnl_by_level(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                       lookback_days: int = 365) -> DataFrame:
    """P&L between consecutive fully priced dates of each portfolio."""
    return historical.daily_pnl(portfolio_value_series(spark, base_dir, levels, lookback_days))


def worst_pnl_days(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k largest losses of each portfolio's window."""
    return historical.worst_pnl_days(daily_pnl_by_level(spark, base_dir), k)


def portfolio_pct_returns(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Percentage change of each portfolio's value between consecutive kept dates."""
    series = portfolio_value_series(spark, base_dir, levels)
    return historical.pct_returns(series).select("level", "member", "price_date", "ret")


def historical_var_by_level(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                            confidence: float = 0.99, lookback_days: int = 365) -> DataFrame:
    """One-day historical VaR for the total and every member of each level."""
    return var_analysis(spark, base_dir, method="historical", levels=levels, confidence=confidence,
                        lookback_days=lookback_days)


def historical_var_pct(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Historical VaR from the quantile of percentage returns times the latest value."""
    return historical.historical_var_pct(*held_inputs(spark, base_dir, levels))


def approx_historical_var(spark: SparkSession, base_dir: str, levels: Sequence[str] = EVERY_TEXT_LEVEL) -> DataFrame:
    """Historical VaR with a sketch quantile, for very wide breakdowns."""
    return historical.approx_historical_var(*held_inputs(spark, base_dir, levels))


def approx_pnl_quantiles(spark: SparkSession, base_dir: str, levels: Sequence[str] = EVERY_TEXT_LEVEL) -> DataFrame:
    """Sketch P&L quantiles per portfolio at tail and central levels."""
    return historical.approx_pnl_quantiles(daily_pnl_by_level(spark, base_dir, levels))


def rolling_historical_var(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Historical VaR as of every past quote date with a full lookback behind it."""
    return historical.rolling_historical_var(*held_inputs(spark, base_dir, levels))


def stressed_var(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                 start: str = "2025-01-01", end: str = "2025-06-30") -> DataFrame:
    """Historical VaR of today's holdings over a fixed stress window."""
    return scenarios.stressed_var(*held_inputs(spark, base_dir, levels), start, end)


def expected_shortfall(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Average loss in the tail beyond historical VaR."""
    return scenarios.expected_shortfall(*held_inputs(spark, base_dir, levels))


def pnl_explain(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Each portfolio's daily P&L split into the price moves of its instruments."""
    return scenarios.pnl_explain(*held_inputs(spark, base_dir, levels))


def incremental_var(spark: SparkSession, base_dir: str, levels: Sequence[str] = ("business_line", "metal")) -> DataFrame:
    """What each member adds to the whole book's historical VaR, or takes from it as a hedge."""
    return scenarios.incremental_var(*held_inputs(spark, base_dir, (TOTAL, *levels)), levels)


def position_size_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose size is far from what is usual in their instrument."""
    return scenarios.position_size_outliers(positions(spark, base_dir))


# Dated positions ------------------------------------------------------------------------------

def build_position_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated history of all daily position files and its quarantine, and read the history.

    The tables are a function of all files, so loading a file again changes nothing.
    """
    out_dir = out_dir or output_dir(spark, "position_history", base_dir)
    history, rejected = position_history.build_position_history(read_raw_position_history(spark, base_dir))
    history.write.mode("overwrite").parquet(f"{out_dir}/positions")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/positions")


def dated_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Holdings of every day of the position history, and clean prices computed once."""
    history, _ = position_history.build_position_history(read_raw_position_history(spark, base_dir))
    return position_history.dated_holdings(history), materialize(quotes(spark, base_dir))


def var_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical VaR for every day, from that day's holdings and the quotes up to it."""
    return position_history.var_history(*dated_inputs(spark, base_dir))


def var_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a portfolio lost more than its VaR of the day before, against the number expected."""
    return position_history.var_backtest(*dated_inputs(spark, base_dir))


def var_change_explain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each portfolio's VaR moved since the previous day: new quotes, or changed positions."""
    return position_history.var_change_explain(*dated_inputs(spark, base_dir))


def hedge_proposals(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                    lookback_days: int = 365) -> DataFrame:
    """The trade in each quoted instrument that would steady a portfolio's daily P&L most."""
    pnl = materialize(daily_pnl_by_level(spark, base_dir, levels, lookback_days))
    return hedging.hedge_proposals(pnl, materialize(quotes(spark, base_dir)))


def position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each book traded from one of its daily files to the next."""
    return book_changes.position_changes(read_raw_position_history(spark, base_dir))


def book_pnl_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each portfolio gained or lost day by day while its holdings changed."""
    return book_changes.book_pnl_history(*dated_inputs(spark, base_dir))


# Parametric -----------------------------------------------------------------------------------

def parametric_var_by_level(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS,
                            confidence: float = 0.99, lookback_days: int = 365, horizon_days: int = 1) -> DataFrame:
    """Variance-covariance VaR at latest exposures, scaled to the holding period."""
    return var_analysis(spark, base_dir, method="parametric", levels=levels, confidence=confidence,
                        lookback_days=lookback_days, horizon_days=horizon_days)


def filled_return_panel(spark: SparkSession, base_dir: str, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Each portfolio's forward-filled price panel and daily returns."""
    return parametric.filled_return_panel(*held_inputs(spark, base_dir, levels))


def return_covariance(spark: SparkSession, base_dir: str, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Sample covariance of instrument returns per portfolio, in long form."""
    return parametric.return_covariance(filled_return_panel(spark, base_dir, levels))


def parametric_var_matrix_form(spark: SparkSession, base_dir: str, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Parametric VaR through the explicit covariance matrix and aligned weights."""
    return parametric.parametric_var_matrix_form(*held_inputs(spark, base_dir, levels))


def parametric_history_summary(spark: SparkSession, base_dir: str,
                               levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Anchor, return span and used or ignored instruments behind parametric VaR."""
    return parametric.parametric_history_summary(*held_inputs(spark, base_dir, levels))


def var_contributions(spark: SparkSession, base_dir: str, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Each instrument's contribution to its portfolio's parametric VaR."""
    return parametric.var_contributions(*held_inputs(spark, base_dir, levels))


def price_panel_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote history as a date-by-instrument matrix."""
    return parametric.price_panel_wide(quotes(spark, base_dir))


# Runs ----------------------------------------------------------------------------------------------

def var_analysis(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Historical or parametric VaR with keyword parameters (those of ``VarConfig``), as one tidy table.

    Level names may be written as in the position files, in any case.
    """
    config = analysis.VarConfig(**params).validated()
    return analysis.run_config(*held_inputs(spark, base_dir, config.levels), config)


def var_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Write the report of ``var_analysis`` (one table per level) and return its rows."""
    out_dir = out_dir or output_dir(spark, "var_report", base_dir)
    report.write_var_report(var_analysis(spark, base_dir, **params), out_dir)
    return report.read_var_report(spark, out_dir)


def var_report_files(spark: SparkSession, base_dir: str, levels: Sequence[str] = (TOTAL, "BUSINESS LINE", "METAL"),
                     out_dir: str | None = None) -> DataFrame:
    """Write the VaR report as CSV tables, for levels spelled as in the position files, and read it back."""
    out_dir = out_dir or output_dir(spark, "var_report_files", base_dir)
    report.write_csv_report(var_analysis(spark, base_dir, levels=levels), levels, out_dir)
    return report.read_csv_report(spark, out_dir)


def daily_var_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and quarantine, count outliers, and report one-day 99% historical VaR.

    Later steps read the written clean tables, so the VaR does not recompute
    cleaning and a rerun replaces every output.
    """
    out_dir = out_dir or output_dir(spark, "daily_var_run", base_dir)
    prepared = f"{out_dir}/prepared"
    staging.write_prepared(read_raw_positions(spark, base_dir), read_raw_prices(spark, base_dir), prepared)
    positions, prices = staging.read_prepared(spark, prepared)
    quality.outlier_counts(quality.flag_price_outliers(prices)).write.mode("overwrite").parquet(
        f"{out_dir}/outlier_counts")
    result = analysis.var_analysis(positions, prices, method="historical", levels=DEFAULT_LEVELS)
    report.write_var_report(result, f"{out_dir}/report")
    return report.read_var_report(spark, f"{out_dir}/report").drop("var_usd")


def validate_var_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored VaR requests, normalised, with defaults and a status each."""
    return requests.validate_var_requests(read_var_requests(spark, base_dir))


def var_request_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored VaR request run once, results kept per request; a rerun skips finished ones."""
    out_dir = out_dir or output_dir(spark, "var_request_batch", base_dir)
    return requests.run_request_batch(
        spark, lambda levels: held_inputs(spark, base_dir, levels), read_var_requests(spark, base_dir), out_dir,
        version=files_version(spark, base_dir, "raw_positions", "raw_prices"))


def var_by_every_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both methods for every member of every position column."""
    return analysis.var_by_every_column(*held_inputs(spark, base_dir, EVERY_TEXT_LEVEL))


def var_parameter_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """VaR for every method, confidence and lookback combination."""
    return analysis.var_parameter_grid(*held_inputs(spark, base_dir, DEFAULT_LEVELS))


def var_method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical and parametric VaR side by side per portfolio."""
    return analysis.var_method_comparison(*held_inputs(spark, base_dir, DEFAULT_LEVELS))
