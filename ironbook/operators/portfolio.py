"""Portfolios (breakdown levels and their members) and per-instrument exposures.

A portfolio is (level, member): level ``Total`` holds every position with
member ``Total``; any other level is a position column, and each of its
values (NULL too) is a member holding the rows with that value. Levels are
independent groupings, not a roll-up, so one position belongs to one
portfolio per requested level.

All portfolios are computed in one pass: each position is exploded into one
row per level and aggregated by (level, member, instrument). Spark combines
map-side before the shuffle, so the shuffle carries one row per portfolio and
instrument per task, however many positions one hot instrument or book holds.
Volumes are additive, so everything after this step works on netted rows:
O(portfolios x instruments), not O(positions).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironbook.functions.parsing import parse_decimal
from ironbook.functions.sqltext import with_views
from ironbook.operators.cleaning import (
    CLEAN_POSITION_COLUMNS,
    INSTRUMENT,
    POSITION_TEXT_COLUMNS,
    POSITION_VIEWS,
    RAW_POSITION_COLUMNS,
    clean_positions,
)
from ironbook.operators.pricing import PRICING_VIEWS, latest_prices

TOTAL = "Total"
PORTFOLIO = ("level", "member")
DEFAULT_LEVELS = (TOTAL, "business_line", "metal")
EVERY_TEXT_LEVEL = (TOTAL, *POSITION_TEXT_COLUMNS)


def check_levels(levels: Sequence[str], columns: Sequence[str] = CLEAN_POSITION_COLUMNS) -> list[str]:
    """Requested levels, in order without repeats; an unknown level is an error."""
    out: list[str] = []
    for level in levels:
        if level != TOTAL and level not in columns:
            raise ValueError(f"unknown breakdown level: {level!r}")
        if level not in out:
            out.append(level)
    if not out:
        raise ValueError("no breakdown level requested")
    return out


def level_name(level: str) -> str:
    """A level as the tables name it, from its spelling in the position files (``BUSINESS LINE``)."""
    name = level.strip().lower()
    return TOTAL if name == TOTAL.lower() else name.replace(" ", "_")


def member_of(level: str) -> Column:
    """Member value of a position under one level, as text (dates as yyyy-MM-dd)."""
    return F.lit(TOTAL) if level == TOTAL else F.col(level).cast("string")


def explode_levels(positions: DataFrame, levels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per position and requested level: ``level``, ``member`` and the kept columns."""
    levels = check_levels(levels, positions.columns)
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), member_of(lv).alias("member")) for lv in levels])
    return positions.select(F.explode(pairs).alias("_p"), *keep).select("_p.level", "_p.member", *keep)


_MEASURES = ("n_positions", "net_volume", "abs_volume", "long_tons", "short_tons")


def _net(rows: DataFrame, levels: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sum rows with the measures ``sum_*`` by level columns and instrument, then per level.

    Every measure is a sum, so rows are first netted by the requested level
    columns and the instrument (one aggregation, combined map-side), and only
    those netted rows are exploded into one row per level.
    """
    columns = [c for c in levels if c != TOTAL and c not in INSTRUMENT]
    sums = [f"sum_{m}" for m in _MEASURES]
    netted = rows.groupBy(*by, *columns, *INSTRUMENT).agg(*[F.sum(c).alias(c) for c in sums])
    out = explode_levels(netted, levels, [*by, *INSTRUMENT, *sums]).groupBy(*by, *PORTFOLIO, *INSTRUMENT).agg(
        *[F.sum(c).alias(m) for c, m in zip(sums, _MEASURES)])
    return out.withColumns({m: F.coalesce(m, F.lit(0.0)) for m in ("long_tons", "short_tons")})


def holdings(positions: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS, by: Sequence[str] = ()) -> DataFrame:
    """Positions netted per portfolio and instrument (and the columns ``by``), with the sums later steps need.

    ``abs_volume`` (sum of |net volume| over rows) is accumulated before netting,
    because gross value and the weight denominator are defined over rows.
    """
    levels = check_levels(levels, positions.columns)
    long_side = F.coalesce(F.col("long_short") == "L", F.lit(False))
    return _net(positions.withColumns({
        "sum_n_positions": F.lit(1),
        "sum_net_volume": F.col("net_volume"),
        "sum_abs_volume": F.abs("net_volume"),
        "sum_long_tons": F.when(long_side, F.col("mt_volume")),
        "sum_short_tons": F.when(~long_side, F.col("mt_volume")),
    }), levels, by)


def staged_holdings(raw: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """``holdings`` of the clean positions in ``raw``, netting staged rows before dates and labels are parsed.

    Rows with the same text differ in volume only, and volumes add up. So each
    distinct text is parsed once, however many positions carry it. A level
    that is itself a volume needs the single rows.
    """
    levels = check_levels(levels)
    if {"volume", "mt_volume", "net_volume"} & set(levels):
        return holdings(clean_positions(raw), levels)
    text = dict.fromkeys(["maturity", "metal", "exchange", "long_short", "unit",
                          *[c for c in levels if c in POSITION_TEXT_COLUMNS]])
    rows = (raw.select(*text, parse_decimal("volume").alias("parsed")).groupBy(*text)
            .agg(F.count("parsed").alias("n"), F.sum("parsed").alias("sum"), F.sum(F.abs("parsed")).alias("size"))
            .where("n > 0"))
    # A volume of 1 in these rows' unit and side turns into the factor for their sums.
    one = rows.withColumns({c: F.lit(None).cast("string") for c in RAW_POSITION_COLUMNS if c not in text} | {"volume": F.lit("1")})
    clean = clean_positions(one, keep=("n", "sum", "size"))
    long_side = F.coalesce(F.col("long_short") == "L", F.lit(False))
    return _net(clean.withColumns({
        "sum_n_positions": F.col("n"),
        "sum_net_volume": F.col("net_volume") * F.col("sum"),
        "sum_abs_volume": F.abs("net_volume") * F.col("size"),
        "sum_long_tons": F.when(long_side, F.col("mt_volume") * F.col("sum")),
        "sum_short_tons": F.when(~long_side, F.col("mt_volume") * F.col("sum")),
    }), levels)


def portfolios(held: DataFrame) -> DataFrame:
    """Every portfolio with its number of position rows."""
    return held.groupBy(*PORTFOLIO).agg(F.sum("n_positions").alias("n_positions"))


def join_portfolio(left: DataFrame, right: DataFrame, how: str = "inner", extra: Sequence[str] = ()) -> DataFrame:
    """Join on (level, member, *extra) where a NULL member matches a NULL member.

    Only ``member`` can be NULL (level and the extra keys never are), so only
    it is compared NULL-safely; the other keys stay plain equi-join keys.
    """
    keys = [*PORTFOLIO, *extra]
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [
        left[k].eqNullSafe(renamed[f"_r_{k}"]) if k == "member" else left[k] == renamed[f"_r_{k}"] for k in keys
    ])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def level_members(positions: DataFrame, levels: Sequence[str] = EVERY_TEXT_LEVEL) -> DataFrame:
    """Members of every level with their position counts; NULL is a member of its own."""
    rows = explode_levels(positions, levels, [])
    return rows.groupBy(*PORTFOLIO).agg(F.count(F.lit(1)).alias("n_positions"))


def priced_holdings(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings with their instrument's latest per-ton quote (NULL when never quoted)."""
    latest = latest_prices(prices).select(*INSTRUMENT, "mt_quote")
    return held.join(latest, list(INSTRUMENT), "left")


def net_exposure_by_instrument(held: DataFrame, prices: DataFrame) -> DataFrame:
    """Long, short and net tons per portfolio and instrument, valued at the latest quote."""
    priced = priced_holdings(held, prices)
    return priced.select(
        *PORTFOLIO, *INSTRUMENT, "n_positions", "long_tons", "short_tons",
        F.col("net_volume").alias("net_tons"), "mt_quote",
        (F.col("net_volume") * F.col("mt_quote")).alias("net_value"),
    )


def exposure_totals(held: DataFrame, prices: DataFrame | None = None, *, priced: DataFrame | None = None) -> DataFrame:
    """Per portfolio: gross value V, weight denominator D and priced/unpriced row counts.

    V = sum over priced rows of |net volume| x quote; D = sum of |net volume x
    quote|. They differ only for negative quotes. ``priced`` (holdings with
    their latest quote) may be passed when it is already at hand.
    """
    priced = priced_holdings(held, prices) if priced is None else priced
    has_quote = F.col("mt_quote").isNotNull()
    return priced.groupBy(*PORTFOLIO).agg(
        F.coalesce(F.sum(F.when(has_quote, F.col("abs_volume") * F.col("mt_quote"))), F.lit(0.0)).alias("gross_value"),
        F.coalesce(F.sum(F.when(has_quote, F.col("abs_volume") * F.abs("mt_quote"))), F.lit(0.0)).alias("denominator"),
        F.coalesce(F.sum(F.when(has_quote, F.col("n_positions"))), F.lit(0)).alias("n_priced"),
        F.coalesce(F.sum(F.when(~has_quote, F.col("n_positions"))), F.lit(0)).alias("n_unpriced"),
    )


def gross_value_by_level(held: DataFrame, prices: DataFrame) -> DataFrame:
    return exposure_totals(held, prices).select(*PORTFOLIO, "gross_value", "n_priced", "n_unpriced")


def asset_weights(held: DataFrame, prices: DataFrame | None = None, *, priced: DataFrame | None = None,
                  totals: DataFrame | None = None) -> DataFrame:
    """Signed exposure weight per portfolio and priced instrument: net value / D (NULL when D = 0)."""
    priced = priced_holdings(held, prices) if priced is None else priced
    totals = exposure_totals(held, priced=priced) if totals is None else totals
    marked = priced.where(F.col("mt_quote").isNotNull())
    marked = marked.withColumn("net_value", F.col("net_volume") * F.col("mt_quote"))
    out = join_portfolio(marked, totals.select(*PORTFOLIO, "denominator"))
    return out.select(
        *PORTFOLIO, *INSTRUMENT, "net_value",
        F.when(F.col("denominator") != 0, F.col("net_value") / F.col("denominator")).alias("weight"),
    )


def maturity_ladder(positions: DataFrame) -> DataFrame:
    """Net tons per metal and maturity month, split by exchange, so hedges net visibly."""
    def net_on(exchange: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("exchange") == exchange, F.col("net_volume"))), F.lit(0.0))

    return positions.groupBy("metal", "maturity_month").agg(
        F.count(F.lit(1)).alias("n_positions"),
        net_on("LME").alias("lme_net_tons"),
        net_on("CMX").alias("cmx_net_tons"),
        F.sum("net_volume").alias("net_tons"),
        F.sum("mt_volume").alias("gross_tons"),
    )


def book_line_reconciliation(positions: DataFrame) -> DataFrame:
    """Business lines written inside each book file, with each one's share of the book."""
    from pyspark.sql import Window

    counts = positions.groupBy("source_book", "business_line").agg(F.count(F.lit(1)).alias("n_positions"))
    book = Window.partitionBy("source_book")
    return counts.withColumn("share", F.col("n_positions") / F.sum("n_positions").over(book))


def approx_level_cardinality(positions: DataFrame, levels: Sequence[str] = POSITION_TEXT_COLUMNS,
                             rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL members per level, in one pass over positions."""
    aggs = [F.approx_count_distinct(F.col(lv).cast("string"), rsd).alias(lv) for lv in levels]
    wide = positions.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("approx_members"))
                                for lv in levels]))
    return wide.select(stack.alias("s")).select("s.level", F.col("s.approx_members").cast("bigint").alias("approx_members"))


def portfolio_rows_view(levels: Sequence[str] = DEFAULT_LEVELS) -> tuple[str, str]:
    """Reference SQL view ``portfolio_rows``: clean positions exploded per level, with a NULL-free key ``pid``."""
    parts = []
    for lv in check_levels(levels):
        member = "'Total'" if lv == TOTAL else f"CAST({lv} AS VARCHAR)"
        parts.append(f"SELECT '{lv}' AS level, {member} AS member, * FROM clean_positions")
    union = "\nUNION ALL ".join(parts)
    body = f"SELECT *, dense_rank() OVER (ORDER BY level, member NULLS LAST) AS pid FROM (\n{union}) u"
    return "portfolio_rows", body


PORTFOLIO_LIST_VIEW = ("portfolio_list", """
SELECT pid, any_value(level) AS level, any_value(member) AS member, count(*) AS n_positions
FROM portfolio_rows GROUP BY pid""")


# Reference SQL (DuckDB) for the portfolio views.

_K = "metal, maturity_month, exchange"


def _by_level(levels: Sequence[str]) -> list[tuple[str, str]]:
    return [*PRICING_VIEWS, portfolio_rows_view(levels), PORTFOLIO_LIST_VIEW]


LEVEL_MEMBERS_SQL = with_views(*POSITION_VIEWS, portfolio_rows_view(EVERY_TEXT_LEVEL)) + """
SELECT level, member, count(*) AS n_positions FROM portfolio_rows GROUP BY ALL"""
MATURITY_LADDER_SQL = with_views(*POSITION_VIEWS) + """
SELECT metal, maturity_month, count(*) AS n_positions,
       coalesce(sum(net_volume) FILTER (WHERE exchange = 'LME'), 0) AS lme_net_tons,
       coalesce(sum(net_volume) FILTER (WHERE exchange = 'CMX'), 0) AS cmx_net_tons,
       sum(net_volume) AS net_tons, sum(mt_volume) AS gross_tons
FROM clean_positions GROUP BY ALL"""
BOOK_LINE_RECONCILIATION_SQL = with_views(*POSITION_VIEWS) + """
SELECT source_book, business_line, n_positions, n_positions / sum(n_positions) OVER (PARTITION BY source_book) AS share
FROM (SELECT source_book, business_line, count(*) AS n_positions FROM clean_positions GROUP BY ALL) c"""
NET_EXPOSURE_BY_INSTRUMENT_SQL = with_views(*_by_level(DEFAULT_LEVELS)) + f"""
SELECT e.level, e.member, e.metal, e.maturity_month, e.exchange, count(*) AS n_positions,
       coalesce(sum(CASE WHEN e.long_short = 'L' THEN e.mt_volume END), 0) AS long_tons,
       coalesce(sum(CASE WHEN e.long_short = 'L' THEN NULL ELSE e.mt_volume END), 0) AS short_tons,
       sum(e.net_volume) AS net_tons, any_value(l.mt_quote) AS mt_quote,
       sum(e.net_volume) * any_value(l.mt_quote) AS net_value
FROM portfolio_rows e LEFT JOIN latest_prices l USING ({_K})
GROUP BY e.pid, e.level, e.member, e.metal, e.maturity_month, e.exchange"""
GROSS_VALUE_BY_LEVEL_SQL = with_views(*_by_level(DEFAULT_LEVELS)) + f"""
SELECT e.level, e.member, coalesce(sum(abs(e.net_volume) * l.mt_quote), 0) AS gross_value,
       count(l.mt_quote) AS n_priced, count(*) - count(l.mt_quote) AS n_unpriced
FROM portfolio_rows e LEFT JOIN latest_prices l USING ({_K}) GROUP BY e.pid, e.level, e.member"""
ASSET_WEIGHTS_BY_LEVEL_SQL = with_views(*_by_level(DEFAULT_LEVELS)) + f"""
SELECT w.level, w.member, w.metal, w.maturity_month, w.exchange, w.net_value,
       CASE WHEN d.d <> 0 THEN w.net_value / d.d END AS weight
FROM (SELECT e.pid, e.level, e.member, e.metal, e.maturity_month, e.exchange,
             sum(e.net_volume * l.mt_quote) AS net_value
      FROM portfolio_rows e JOIN latest_prices l USING ({_K}) WHERE l.mt_quote IS NOT NULL GROUP BY ALL) w
JOIN (SELECT e.pid, sum(abs(e.net_volume * l.mt_quote)) AS d
      FROM portfolio_rows e JOIN latest_prices l USING ({_K}) WHERE l.mt_quote IS NOT NULL GROUP BY e.pid) d
  ON d.pid = w.pid"""
