"""The books' daily position files as one dated history, and risk as of every past day.

Risk as of a day uses the holdings of that day and the quotes up to it. All
days are computed together: holdings carry their day as a further key next to
the portfolio, and each is valued on the quote dates of its own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few
from ironbook.functions.parsing import clean_text
from ironbook.operators.cleaning import INSTRUMENT, clean_positions, quarantine_positions
from ironbook.operators.historical import instrument_days, status_of
from ironbook.operators.parametric import round_cents
from ironbook.operators.portfolio import DEFAULT_LEVELS, PORTFOLIO, holdings, join_portfolio
from ironbook.session import materialize

FILE_COLUMNS = ("as_of_date", "received_at")
#: Holdings of ``as_of_date``, valued with the quotes up to ``until``.
_DAYS = ("as_of_date", "until")


def latest_files(raw: DataFrame) -> DataFrame:
    """The rows of the file received last for each day and book; earlier files are left out whole."""
    book = clean_text("source_book")
    files = raw.groupBy(F.col("as_of_date").alias("day"), book.alias("book")).agg(F.max("received_at").alias("last"))
    same = (F.col("as_of_date") == F.col("day")) & book.eqNullSafe(F.col("book")) & (F.col("received_at") == F.col("last"))
    return raw.join(broadcast_if_few(materialize(files)), same).select(*raw.columns)


def build_position_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, quarantine): the valid rows of the latest files in clean form, and the others with their reason."""
    kept = latest_files(raw)
    history = clean_positions(kept, keep=FILE_COLUMNS)
    return history.select(*FILE_COLUMNS, *[c for c in history.columns if c not in FILE_COLUMNS]), quarantine_positions(kept)


def dated_holdings(history: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Holdings per day, portfolio and instrument, to be valued with the quotes up to that day."""
    return materialize(holdings(history, levels, by=("as_of_date",)).withColumn("until", F.col("as_of_date")))


def _fully_priced(held: DataFrame, marks: DataFrame) -> DataFrame:
    """Values on the dates on which every position row of a portfolio has a quote."""
    sizes = held.groupBy(*_DAYS, *PORTFOLIO).agg(F.sum("n_positions").alias("n_positions"))
    values = marks.groupBy(*_DAYS, *PORTFOLIO, "price_date").agg(
        F.sum(F.col("net_volume") * F.col("mt_quote")).alias("value"), F.sum("n_positions").alias("n_priced"))
    return join_portfolio(values, sizes, extra=_DAYS).where("n_priced = n_positions").select(
        *_DAYS, *PORTFOLIO, "price_date", "value")


def _anchors(held: DataFrame, prices: DataFrame) -> DataFrame:
    """(until, anchor): for each calendar day from the first quote on, the latest quote date up to it."""
    dates = prices.select(F.col("price_date").alias("anchor")).distinct()
    following = F.lead("anchor").over(Window.orderBy("anchor"))
    last = F.greatest(held.agg(F.max("until")).scalar(), F.col("anchor"))
    spans = dates.withColumn("end", F.coalesce(F.date_sub(following, 1), last))
    return spans.select("anchor", F.explode(F.sequence("anchor", "end")).alias("until"))


def dated_var(held: DataFrame, prices: DataFrame, confidences: Sequence[float] = (0.99,),
              lookback_days: int = 365) -> DataFrame:
    """Historical VaR of dated holdings: one row per day and portfolio, ``var`` an array by confidence.

    The window of a row ends at the latest quote date up to ``until``.
    ``last_value`` is the portfolio's value on the last fully priced date.
    """
    anchored = held.join(F.broadcast(_anchors(held, prices)), "until", "left")
    days = instrument_days(prices)
    inside = F.col("price_date").between(F.date_sub("anchor", lookback_days), F.col("anchor"))
    marks = anchored.join(days.where("n_quotes > 0"), list(INSTRUMENT)).where(inside)
    order = Window.partitionBy(*_DAYS, *PORTFOLIO).orderBy("price_date")
    moves = _fully_priced(held, marks).withColumn("pnl", F.col("value") - F.lag("value").over(order))
    stats = moves.groupBy(*_DAYS, *PORTFOLIO).agg(
        F.count("pnl").alias("n_obs"), F.max_by("value", "price_date").alias("last_value"),
        F.array(*[-F.percentile("pnl", F.lit(1.0 - c)) for c in confidences]).alias("var"))
    doubled = (anchored.join(days.where("n_rows >= 2").select(*INSTRUMENT, "price_date"), list(INSTRUMENT)).where(inside)
               .select(*_DAYS, *PORTFOLIO).distinct().withColumn("duplicate", F.lit(True)))
    everyone = held.select(*_DAYS, *PORTFOLIO).distinct()
    out = join_portfolio(join_portfolio(everyone, stats, "left", _DAYS), doubled, "left", _DAYS)
    duplicate = F.coalesce("duplicate", F.lit(False))
    status = status_of(F.col("n_obs"), duplicate)
    return out.select(*_DAYS, *PORTFOLIO, F.when(~duplicate, F.coalesce("n_obs", F.lit(0))).alias("n_obs"),
                      F.when(status == "ok", F.col("var")).alias("var"), status.alias("status"), "last_value")


def var_history(held: DataFrame, prices: DataFrame) -> DataFrame:
    """VaR of every day's own holdings with the quotes up to that day."""
    return dated_var(held, prices).select("as_of_date", *PORTFOLIO, "n_obs", F.get("var", F.lit(0)).alias("var"), "status")


def var_backtest(held: DataFrame, prices: DataFrame, confidences: Sequence[float] = (0.95, 0.99)) -> DataFrame:
    """How often a portfolio lost more than its VaR by the next fully priced date, against how often it should have."""
    days = materialize(instrument_days(prices))
    later = held.join(days.where("n_quotes > 0"), list(INSTRUMENT)).where(F.col("price_date") > F.col("until"))
    following = _fully_priced(held, later).groupBy(*_DAYS, *PORTFOLIO).agg(
        F.min("price_date").alias("next_date"), F.min_by("value", "price_date").alias("next_value"))
    doubled = (held.join(days.where("n_rows >= 2").select(*INSTRUMENT, F.col("price_date").alias("next_date")), list(INSTRUMENT))
               .select(*_DAYS, *PORTFOLIO, "next_date").distinct().withColumn("doubled", F.lit(True)))
    days_tested = join_portfolio(dated_var(held, prices, confidences), following, "left", _DAYS)
    days_tested = join_portfolio(days_tested, doubled, "left", [*_DAYS, "next_date"])
    tested = (F.col("status") == "ok") & F.col("next_date").isNotNull() & F.col("doubled").isNull()
    levels = F.arrays_zip(F.array(*[F.lit(float(c)) for c in confidences]).alias("confidence"),
                          F.coalesce("var", F.array(*[F.lit(None).cast("double") for _ in confidences])).alias("var"))
    rows = days_tested.withColumn("tested", tested).select(
        *PORTFOLIO, "tested", (F.col("last_value") - F.col("next_value")).alias("loss"), F.inline(levels))
    return rows.groupBy(*PORTFOLIO, "confidence").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("tested").alias("n_tested"),
        F.count_if(F.col("tested") & (F.col("loss") > F.col("var"))).alias("n_exceeded")).withColumn(
        "n_expected", F.col("n_tested") * (1 - F.col("confidence")))


def var_change_explain(held: DataFrame, prices: DataFrame) -> DataFrame:
    """The change of each portfolio's VaR since the previous day: by new quotes, then by changed positions."""
    days = materialize(held.select("as_of_date").distinct())
    step = days.withColumn("next_date", F.lead("as_of_date").over(Window.orderBy("as_of_date"))).dropna()
    carried = held.join(F.broadcast(step), "as_of_date").withColumn("until", F.col("next_date")).drop("next_date")
    found = materialize(dated_var(held.unionByName(carried), prices).select(*_DAYS, *PORTFOLIO, F.get("var", F.lit(0)).alias("var")))
    dated = step.select(F.col("next_date").alias("day"), F.col("as_of_date").alias("prev_date"))

    def part(as_of: str, until: str, name: str) -> DataFrame:
        return (found.join(F.broadcast(dated), (F.col("as_of_date") == F.col(as_of)) & (F.col("until") == F.col(until)))
                .select(F.col("day").alias("as_of_date"), "prev_date", *PORTFOLIO,
                        *[(F.col("var") if x == name else F.lit(None).cast("double")).alias(x) for x in ("var_prev", "var_held", "var")]))

    parts = part("prev_date", "prev_date", "var_prev").unionByName(part("prev_date", "day", "var_held")).unionByName(
        part("day", "day", "var"))
    out = parts.groupBy("as_of_date", "prev_date", *PORTFOLIO).agg(*[F.max(x).alias(x) for x in ("var_prev", "var_held", "var")])
    return out.withColumns({"market_effect": round_cents(F.col("var_held") - F.col("var_prev")),
                            "position_effect": round_cents(F.col("var") - F.col("var_held"))})
