"""What happened to the books from day to day: trades, gains while holdings changed, and breaches of VaR limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.parsing import clean_text
from ironbook.operators.cleaning import CONTRACT, INSTRUMENT, clean_positions
from ironbook.operators.parametric import round_cents
from ironbook.operators.portfolio import PORTFOLIO
from ironbook.operators.position_history import latest_files

#: Tons under this amount come from rounding and count as none.
_LEAST_TONS = 1e-6


def position_changes(raw: DataFrame) -> DataFrame:
    """What each book traded between its daily files: one row per contract whose tons changed.

    Each file is compared with the book's file before it, so a day without a
    file closes nothing. A book's first file has no rows. A contract's tons
    count as "after" in their own file and as "before" in the next one, which
    takes one aggregation instead of a join of the history with itself.
    """
    kept = latest_files(raw)
    book = Window.partitionBy("source_book").orderBy("as_of_date")
    files = (kept.select("as_of_date", clean_text("source_book").alias("source_book")).distinct()
             .withColumns({"prev_date": F.lag("as_of_date").over(book), "next_date": F.lead("as_of_date").over(book)}))
    tons = (clean_positions(kept, keep=("as_of_date",)).groupBy("as_of_date", "source_book", *CONTRACT)
            .agg(F.sum("net_volume").alias("tons")))
    same_file = (F.col("t.as_of_date") == F.col("f.as_of_date")) & F.col("t.source_book").eqNullSafe(F.col("f.source_book"))
    dated = tons.alias("t").join(files.alias("f"), same_file).select("t.*", "prev_date", "next_date")
    none = F.lit(0.0)
    sides = F.inline(F.array(
        F.struct(F.col("as_of_date").alias("day"), F.col("prev_date").alias("before"), none.alias("b"), F.col("tons").alias("a")),
        F.struct(F.col("next_date").alias("day"), F.col("as_of_date").alias("before"), F.col("tons").alias("b"), none.alias("a"))))
    both = (dated.select("source_book", *CONTRACT, sides).where("day is not null and before is not null")
            .groupBy(F.col("day").alias("as_of_date"), F.col("before").alias("prev_date"), "source_book", *CONTRACT)
            .agg(*[F.when(F.abs(F.sum(x)) >= _LEAST_TONS, F.sum(x)).otherwise(0.0).alias(name)
                   for x, name in (("b", "tons_before"), ("a", "tons_after"))]))
    before, after = F.col("tons_before"), F.col("tons_after")
    kind = (F.when((after == 0) & (F.col("maturity") < F.col("as_of_date")), "expired").when(after == 0, "closed")
            .when(before == 0, "opened").when(F.signum(before) != F.signum(after), "reversed")
            .when(F.abs(after) > F.abs(before), "increased").otherwise("reduced"))
    return both.withColumn("change", after - before).where(F.abs("change") >= _LEAST_TONS).select(
        "as_of_date", "prev_date", "source_book", *CONTRACT, "tons_before", "tons_after", "change", kind.alias("kind"))


def _marks(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Each instrument's latest quote up to each of the days asked for in ``held`` (instrument, day)."""
    quotes = (prices.where("mt_quote is not null").groupBy(*INSTRUMENT, F.col("price_date").alias("day"))
              .agg(F.max(F.struct("maturity", "mt_quote"))["mt_quote"].alias("mark")))
    asked = held.select(*INSTRUMENT, "day", F.lit(None).cast("double").alias("mark")).distinct()
    rows = quotes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    # On a day with a quote, it stands before the row that asks for it.
    order = Window.partitionBy(*INSTRUMENT).orderBy("day", "asked")
    return rows.withColumn("mark", F.last("mark", ignorenulls=True).over(order)).where("asked").drop("asked")


def book_pnl_history(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Gains and losses of the holdings that each portfolio really had, day by day.

    ``held`` is a result of ``dated_holdings``. From one day to the next, the
    price result is that of the first day's holdings; the rest of the change
    in value comes from changed positions. Instruments without a quote so far
    are worth 0. ``drawdown`` is the fall of the running total from its peak.
    """
    dates = held.select("as_of_date").distinct()
    following = Window.orderBy("as_of_date")
    steps = dates.withColumns({"prev_date": F.lag("as_of_date").over(following), "next_date": F.lead("as_of_date").over(following)})
    dated = held.join(F.broadcast(steps), "as_of_date")
    marks = _marks(dated.select(*INSTRUMENT, F.explode(F.array("as_of_date", "next_date")).alias("day")).dropna(subset=["day"]), prices)
    now, later = (marks.withColumnsRenamed({"day": day, "mark": name}) for day, name in (("as_of_date", "now"), ("next_date", "later")))
    valued = dated.join(now, [*INSTRUMENT, "as_of_date"], "left").join(later, [*INSTRUMENT, "next_date"], "left")
    value, gain = F.col("net_volume") * F.col("now"), F.col("net_volume") * (F.col("later") - F.col("now"))
    none = F.lit(None).cast("double")
    sides = F.inline(F.array(
        F.struct(F.col("as_of_date").alias("day"), F.col("prev_date").alias("before"), none.alias("opening"), none.alias("gain"), value.alias("closing")),
        F.struct(F.col("next_date").alias("day"), F.col("as_of_date").alias("before"), value.alias("opening"), gain.alias("gain"), none.alias("closing"))))
    sums = (valued.select(*PORTFOLIO, sides).where("day is not null and before is not null").groupBy("day", "before", *PORTFOLIO)
            .agg(*[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in ("opening", "gain", "closing")]))
    order = Window.partitionBy(*PORTFOLIO).orderBy("day")
    totals = sums.withColumn("total", F.sum("gain").over(order)).withColumn("peak", F.greatest(F.max("total").over(order), F.lit(0.0)))
    return totals.select(
        F.col("day").alias("as_of_date"), F.col("before").alias("prev_date"), *PORTFOLIO, round_cents(F.col("opening")).alias("opening_value"),
        round_cents(F.col("gain")).alias("price_pnl"),
        round_cents(F.col("closing") - F.col("opening") - F.col("gain")).alias("position_effect"),
        round_cents(F.col("closing")).alias("closing_value"), round_cents(F.col("total")).alias("total_pnl"),
        round_cents(F.col("peak") - F.col("total")).alias("drawdown"))


def limit_breaches(history: DataFrame, limits: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a portfolio's VaR was over its limit.

    ``history`` is a result of ``var_history``; days without a VaR neither end
    nor lengthen a breach. ``limits`` has level, member, valid_from and
    limit_usd; a limit is in force until the portfolio's next one. A breach
    shows the limit of its peak day, and is open if it includes the last day.
    """
    days = history.where("status = 'ok'").select(*PORTFOLIO, "as_of_date", "var", F.lit(None).cast("double").alias("limit_usd"))
    starts = limits.select(*PORTFOLIO, F.col("valid_from").alias("as_of_date"), F.lit(None).cast("double").alias("var"), "limit_usd")
    # A limit counts from its first day on, so it stands before that day's VaR.
    order = Window.partitionBy(*PORTFOLIO).orderBy("as_of_date", F.col("var").isNotNull())
    known = days.unionByName(starts).withColumn("limit_usd", F.last("limit_usd", ignorenulls=True).over(order)).where("var is not null")
    over = F.coalesce(F.col("var") > F.col("limit_usd"), F.lit(False))
    by_day = Window.partitionBy(*PORTFOLIO).orderBy("as_of_date")
    runs = known.withColumns({"over": over, "run": F.count_if(~over).over(by_day), "is_last": F.lead("as_of_date").over(by_day).isNull()})
    found = runs.where("over").groupBy(*PORTFOLIO, "run").agg(
        F.min("as_of_date").alias("start_date"), F.max("as_of_date").alias("end_date"), F.count("*").alias("n_days"),
        F.max_by("limit_usd", "var").alias("limit_usd"), F.max("var").alias("peak_var"), F.bool_or("is_last").alias("is_open"))
    usage = F.when(F.col("limit_usd") != 0, F.col("peak_var") / F.col("limit_usd"))
    return found.select(*PORTFOLIO, "start_date", "end_date", "n_days", "limit_usd", "peak_var", usage.alias("peak_usage"), "is_open")
