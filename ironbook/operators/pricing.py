"""Marking positions to market and views of the quote history per instrument.

An instrument is (metal, maturity month, exchange); a contract is (metal, exact
maturity day, exchange). Every operator aggregates the quote history to one
row per instrument (or contract) before it meets the positions, so the join
side that comes from prices is bounded by the number of instruments, never by
the number of quotes, and the planner (with adaptive execution) can broadcast
it when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few
from ironbook.functions.parsing import instrument_label
from ironbook.functions.sqltext import with_views
from ironbook.operators.cleaning import CLEAN_POSITION_COLUMNS, CONTRACT, INSTRUMENT, POSITION_VIEWS, PRICE_VIEWS
from ironbook.session import materialize


def join_instruments(positions: DataFrame, table: DataFrame, how: str = "left",
                     keys: tuple[str, ...] = INSTRUMENT) -> DataFrame:
    """Join positions with a table of instruments, or of contracts.

    One contract can hold a large share of all positions, so the table is
    computed first and sent to all tasks while it is small; positions are
    shuffled only when it isn't.
    """
    return positions.join(broadcast_if_few(materialize(table)), list(keys), how)


def latest_prices(prices: DataFrame) -> DataFrame:
    """Latest per-ton quote of each instrument over all history.

    ``latest_date`` is the instrument's last quote date whether or not that row
    has a quote; ``mt_quote`` and ``quote_date`` come from the latest row with a
    quote, so the quote can be older than ``latest_date``. Two contracts of the
    month on one date: the later maturity wins, then the higher quote.
    """
    quoted = F.when(F.col("mt_quote").isNotNull(), F.struct("price_date", "maturity", "mt_quote"))
    agg = prices.groupBy(*INSTRUMENT).agg(
        F.max("price_date").alias("latest_date"),
        F.max(quoted).alias("q"),
    )
    return agg.select(
        *INSTRUMENT, "latest_date",
        F.col("q.price_date").alias("quote_date"),
        F.col("q.mt_quote").alias("mt_quote"),
    )


def mark_to_market(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every position with its instrument's latest quote, signed value and gross value."""
    return mark_at(positions, latest_prices(prices))


def mark_at(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Every position marked at the quotes of a table like that of ``latest_prices``."""
    latest = latest.select(*INSTRUMENT, "mt_quote", F.col("latest_date").alias("price_date"))
    marked = join_instruments(positions, latest)
    return marked.select(
        *CLEAN_POSITION_COLUMNS, "mt_quote", "price_date",
        (F.col("net_volume") * F.col("mt_quote")).alias("value"),
        (F.abs("net_volume") * F.col("mt_quote")).alias("gross_value"),
    )


def latest_contract_rows(prices: DataFrame) -> DataFrame:
    """The row with the largest quote date of each contract (its quote may be NULL)."""
    last = prices.groupBy(*CONTRACT).agg(F.max(F.struct("price_date", "quote")).alias("r"))
    return last.select(*CONTRACT, F.col("r.quote").alias("quote"), F.col("r.price_date").alias("price_date"))


def latest_price_exact_maturity(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions priced at the latest quote of their exact contract, in the quote's own unit."""
    last = latest_contract_rows(prices)
    return join_instruments(positions, last, keys=CONTRACT).select(*CLEAN_POSITION_COLUMNS, "quote", "price_date")


def positions_priced_on_date(positions: DataFrame, prices: DataFrame, on: dt.date | str = "2025-06-30") -> DataFrame:
    """Positions priced on one date only; each contract of the month quoted that day gives a row."""
    day = F.to_date(F.lit(str(on)))
    quotes = prices.where(F.col("price_date") == day).select(*INSTRUMENT, "mt_quote")
    priced = join_instruments(positions, quotes)
    return priced.select(
        *CLEAN_POSITION_COLUMNS, day.alias("price_date"), "mt_quote",
        (F.col("net_volume") * F.col("mt_quote")).alias("value"),
    )


def quoted_instruments(prices: DataFrame) -> DataFrame:
    """Instruments with at least one usable per-ton quote."""
    return prices.where(F.col("mt_quote").isNotNull()).select(*INSTRUMENT).distinct()


def unpriced_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions whose instrument never had a usable quote."""
    return join_instruments(positions, quoted_instruments(prices), "left_anti").select(*CLEAN_POSITION_COLUMNS)


def held_instruments(positions: DataFrame) -> DataFrame:
    return positions.select(*INSTRUMENT).distinct()


def held_price_history(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Quote history of instruments held by at least one position, netting to zero or not."""
    return prices.join(held_instruments(positions), list(INSTRUMENT), "left_semi").select(*prices.columns)


def _with_held(df: DataFrame, positions: DataFrame) -> DataFrame:
    held = held_instruments(positions).withColumn("held", F.lit(True))
    out = df.join(held, list(INSTRUMENT), "left")
    return out.withColumn("held", F.coalesce("held", F.lit(False)))


def duplicate_price_keys(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Instrument dates quoted more than once, typically two maturity days of one month."""
    counts = prices.groupBy(*INSTRUMENT, "price_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("maturity").alias("n_maturities"),
    ).where(F.col("n_rows") >= 2)
    out = _with_held(counts, positions)
    return out.select(*INSTRUMENT, "price_date", "n_rows", "n_maturities", "held")


def instrument_catalog(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Every quoted instrument with its label, history span, counts and whether it is held."""
    spans = prices.groupBy(*INSTRUMENT).agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("mt_quote").alias("n_quotes"),
        F.count_distinct("maturity").alias("n_maturities"),
    )
    out = _with_held(spans, positions).withColumn("label", instrument_label(*INSTRUMENT))
    return out.select(*INSTRUMENT, "label", "first_date", "last_date", "n_rows", "n_quotes", "n_maturities", "held")


def stale_marks(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions marked at a quote older than the newest quote date of the whole history."""
    anchor = prices.agg(F.max("price_date")).scalar()
    latest = latest_prices(prices).select(*INSTRUMENT, "quote_date")
    marked = join_instruments(positions, latest)
    stale = marked.where(F.col("quote_date").isNull() | (F.col("quote_date") < anchor))
    return stale.select(
        *CLEAN_POSITION_COLUMNS, "quote_date",
        F.datediff(anchor, F.col("quote_date")).alias("stale_days"),
    )


# Reference SQL (DuckDB) for the pricing views.

_K = "metal, maturity_month, exchange"
LATEST_PRICES_VIEW = ("latest_prices", f"""
SELECT l.metal, l.maturity_month, l.exchange, l.latest_date, q.price_date AS quote_date, q.mt_quote
FROM (SELECT {_K}, max(price_date) AS latest_date FROM clean_prices GROUP BY ALL) l
LEFT JOIN (
  SELECT * FROM (
    SELECT {_K}, price_date, mt_quote,
           row_number() OVER (PARTITION BY {_K} ORDER BY price_date DESC, maturity DESC, mt_quote DESC) AS rn
    FROM clean_prices WHERE mt_quote IS NOT NULL) r WHERE rn = 1) q USING ({_K})""")
HELD_VIEW = ("held_instruments", f"SELECT DISTINCT {_K}, true AS held FROM clean_positions")
PRICING_VIEWS = (*POSITION_VIEWS, *PRICE_VIEWS, LATEST_PRICES_VIEW, HELD_VIEW)

LATEST_PRICES_SQL = with_views(*PRICING_VIEWS) + "SELECT * FROM latest_prices"
MARK_TO_MARKET_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT p.*, l.mt_quote, l.latest_date AS price_date, p.net_volume * l.mt_quote AS value,
       abs(p.net_volume) * l.mt_quote AS gross_value
FROM clean_positions p LEFT JOIN latest_prices l USING ({_K})"""
LATEST_PRICE_EXACT_MATURITY_SQL = with_views(*PRICING_VIEWS) + """
SELECT p.*, c.quote, c.price_date FROM clean_positions p LEFT JOIN (
  SELECT metal, maturity, exchange, quote, price_date FROM (
    SELECT *, row_number() OVER (PARTITION BY metal, maturity, exchange ORDER BY price_date DESC) AS rn
    FROM clean_prices) r WHERE rn = 1) c USING (metal, maturity, exchange)"""
POSITIONS_PRICED_ON_DATE_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT p.*, DATE '2025-06-30' AS price_date, c.mt_quote, p.net_volume * c.mt_quote AS value
FROM clean_positions p
LEFT JOIN (SELECT {_K}, mt_quote FROM clean_prices WHERE price_date = DATE '2025-06-30') c USING ({_K})"""
UNPRICED_POSITIONS_SQL = with_views(*PRICING_VIEWS) + """
SELECT p.* FROM clean_positions p WHERE NOT EXISTS (
  SELECT 1 FROM clean_prices c WHERE c.metal = p.metal AND c.maturity_month = p.maturity_month
                                 AND c.exchange = p.exchange AND c.mt_quote IS NOT NULL)"""
HELD_PRICE_HISTORY_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT c.* FROM clean_prices c WHERE ({_K}) IN (SELECT ({_K}) FROM held_instruments)"""
DUPLICATE_PRICE_KEYS_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT d.*, coalesce(h.held, false) AS held FROM (
  SELECT {_K}, price_date, count(*) AS n_rows, count(DISTINCT maturity) AS n_maturities
  FROM clean_prices GROUP BY ALL HAVING count(*) >= 2) d
LEFT JOIN held_instruments h USING ({_K})"""
INSTRUMENT_CATALOG_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT c.metal, c.maturity_month, c.exchange,
       c.metal || '_' || strftime(c.maturity_month, '%b-%Y') || '_' || c.exchange AS label,
       c.first_date, c.last_date, c.n_rows, c.n_quotes, c.n_maturities, coalesce(h.held, false) AS held
FROM (SELECT {_K}, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS n_rows,
             count(mt_quote) AS n_quotes, count(DISTINCT maturity) AS n_maturities
      FROM clean_prices GROUP BY ALL) c
LEFT JOIN held_instruments h USING ({_K})"""
STALE_MARKS_SQL = with_views(*PRICING_VIEWS) + f"""
SELECT p.*, l.quote_date, CAST(a.anchor - l.quote_date AS INTEGER) AS stale_days
FROM clean_positions p LEFT JOIN latest_prices l USING ({_K})
CROSS JOIN (SELECT max(price_date) AS anchor FROM clean_prices) a
WHERE l.quote_date IS NULL OR l.quote_date < a.anchor"""
