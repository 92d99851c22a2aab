"""Typing, validation and normalisation of the staged position and quote tables.

The staged tables hold text exactly as delivered. Cleaning is one projection
per table (no shuffle) except for quotes, where re-sent rows and corrections
are resolved by keeping the latest receipt of each contract and quote date;
that is a single hash aggregation with map-side combine, so a burst of
corrections for one hot contract is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironbook.functions.parsing import (
    DATE_FORMATS,
    clean_text,
    month_start,
    parse_date,
    parse_decimal,
    quote_factor,
    signed,
    tons_factor,
)
from ironbook.functions.sqltext import POUND_SQL, date_sql, decimal_sql, trim_sql, with_views

RAW_POSITION_COLUMNS = (
    "maturity", "contract_type", "business_line", "strategy", "metal", "exchange",
    "currency", "long_short", "volume", "unit", "source_book",
)
RAW_PRICE_COLUMNS = ("price_date", "maturity", "quote_value", "metal", "exchange", "unit", "received_at")

# Text columns of a clean position; each one can serve as a breakdown level.
POSITION_TEXT_COLUMNS = (
    "contract_type", "business_line", "strategy", "metal", "exchange",
    "currency", "long_short", "unit", "source_book",
)
CLEAN_POSITION_COLUMNS = (
    "maturity", "contract_type", "business_line", "strategy", "metal", "exchange", "currency",
    "long_short", "volume", "unit", "source_book", "mt_volume", "net_volume", "maturity_month",
)
CLEAN_PRICE_COLUMNS = (
    "metal", "maturity", "exchange", "price_date", "maturity_month", "unit", "quote", "mt_quote", "received_at",
)
INSTRUMENT = ("metal", "maturity_month", "exchange")
CONTRACT = ("metal", "maturity", "exchange")

POSITION_REASONS = ("bad_maturity", "bad_volume", "no_metal", "no_exchange")
PRICE_REASONS = ("bad_price_date", "bad_maturity", "no_metal", "no_exchange")


def coerce_columns(df: DataFrame, types: dict[str, str],
                   date_formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> DataFrame:
    """Type the text columns of a file in any layout, by Spark type: ``date``, ``double`` or ``string``.

    Dates are read with the given layouts only, numbers lose their thousands
    separators, and text is trimmed; what can't be read becomes NULL. Columns
    that the file lacks are skipped, columns without a type pass through.
    """
    readers = {"date": lambda c: parse_date(c, date_formats), "double": parse_decimal, "string": clean_text}
    unknown = set(types.values()) - set(readers)
    if unknown:
        raise ValueError(f"can't read text as {sorted(unknown)}")
    return df.withColumns({c: readers[t](c) for c, t in types.items() if c in df.columns})


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or NULL when every check passes."""
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def parsed_once(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Add parsed columns, evaluated once per row even when later filtered on.

    A filter on a computed column is normally pushed below the projection and
    the expression inlined, so each value would be parsed twice (once to test
    validity, once to output it). Producing the columns through a one-element
    ``inline`` keeps the filter above them. The other columns pass beside the
    generator, so columns a query does not use are still pruned from the scan.
    """
    fields = [expr.alias(name) for name, expr in parsed.items()]
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(*fields))))


def typed_positions(raw: DataFrame) -> DataFrame:
    """Raw columns plus their typed forms (prefixed ``t_``) and the failure reason."""
    typed = parsed_once(raw, {
        "t_maturity": parse_date("maturity"),
        "t_volume": parse_decimal("volume"),
        "t_metal": clean_text("metal"),
        "t_exchange": clean_text("exchange"),
    })
    return typed.withColumn("reason", first_failure([
        ("bad_maturity", F.col("t_maturity").isNotNull()),
        ("bad_volume", F.col("t_volume").isNotNull()),
        ("no_metal", F.col("t_metal").isNotNull()),
        ("no_exchange", F.col("t_exchange").isNotNull()),
    ]))


def clean_positions(raw: DataFrame, *, unit_factors: dict[str, float] | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid positions, typed and normalised to signed metric tons.

    Repeated rows are real second positions and are kept. Volumes in ``LB``
    convert to tons; every other unit counts as tons. Only a side of exactly
    ``L`` is long. Further columns named in ``keep`` pass through unchanged.
    """
    typed = typed_positions(raw).where(F.col("reason").isNull())
    out = typed.select(
        F.col("t_maturity").alias("maturity"),
        *[clean_text(c).alias(c) for c in ("contract_type", "business_line", "strategy")],
        F.col("t_metal").alias("metal"),
        F.col("t_exchange").alias("exchange"),
        *[clean_text(c).alias(c) for c in ("currency", "long_short")],
        F.col("t_volume").alias("volume"),
        clean_text("unit").alias("unit"),
        clean_text("source_book").alias("source_book"), *keep,
    )
    out = out.withColumn("mt_volume", F.col("volume") * tons_factor("unit", unit_factors))
    return out.withColumns({
        "net_volume": signed("mt_volume", "long_short"),
        "maturity_month": month_start("maturity"),
    }).select(*CLEAN_POSITION_COLUMNS, *keep)


def quarantine_positions(raw: DataFrame) -> DataFrame:
    """Rejected position rows, unchanged, with the first reason each one fails."""
    typed = typed_positions(raw).where(F.col("reason").isNotNull())
    return typed.select(*RAW_POSITION_COLUMNS, "reason")


def typed_prices(raw: DataFrame) -> DataFrame:
    typed = parsed_once(raw, {
        "t_price_date": parse_date("price_date"),
        "t_maturity": parse_date("maturity"),
        "t_metal": clean_text("metal"),
        "t_exchange": clean_text("exchange"),
    })
    return typed.withColumn("reason", first_failure([
        ("bad_price_date", F.col("t_price_date").isNotNull()),
        ("bad_maturity", F.col("t_maturity").isNotNull()),
        ("no_metal", F.col("t_metal").isNotNull()),
        ("no_exchange", F.col("t_exchange").isNotNull()),
    ]))


def valid_price_rows(raw: DataFrame, *, unit_factors: dict[str, float] | None = None) -> DataFrame:
    """Every usable quote row, typed, before corrections are resolved (repeats kept)."""
    typed = typed_prices(raw).where(F.col("reason").isNull())
    out = typed.select(
        F.col("t_metal").alias("metal"),
        F.col("t_maturity").alias("maturity"),
        F.col("t_exchange").alias("exchange"),
        F.col("t_price_date").alias("price_date"),
        month_start("t_maturity").alias("maturity_month"),
        clean_text("unit").alias("unit"),
        parse_decimal("quote_value").alias("quote"),
        "received_at",
    )
    out = out.withColumn("mt_quote", F.col("quote") / quote_factor("unit", unit_factors))
    return out.select(*CLEAN_PRICE_COLUMNS)


def latest_receipt(rows: DataFrame, key: tuple[str, ...] = CONTRACT + ("price_date",)) -> DataFrame:
    """One row per key: the latest ``received_at``, then the larger quote (NULL lowest).

    Written as ``max`` over a struct so Spark plans a partial hash aggregate
    instead of a sort-based window; remaining fields only break exact ties.
    """
    rest = [c for c in rows.columns if c not in key and c not in ("received_at", "quote")]
    winner = F.max(F.struct("received_at", "quote", *rest)).alias("w")
    picked = rows.groupBy(*key).agg(winner)
    return picked.select(*key, *[F.col(f"w.{c}").alias(c) for c in ["received_at", "quote", *rest]]).select(
        *rows.columns
    )


def clean_prices(raw: DataFrame, *, unit_factors: dict[str, float] | None = None) -> DataFrame:
    """One row per contract and quote date, in USD per metric ton, latest receipt winning."""
    return latest_receipt(valid_price_rows(raw, unit_factors=unit_factors))


def quarantine_prices(raw: DataFrame) -> DataFrame:
    """Quote rows dropped for an unusable date or key, unchanged, with the first reason."""
    typed = typed_prices(raw).where(F.col("reason").isNotNull())
    return typed.select(*RAW_PRICE_COLUMNS, "reason")


# Reference SQL (DuckDB) for the cleaning rules above, as named views that
# later reference SQL builds on.

_POSITION_REASON_SQL = (
    "CASE WHEN t_maturity IS NULL THEN 'bad_maturity' WHEN t_volume IS NULL THEN 'bad_volume' "
    "WHEN t_metal IS NULL THEN 'no_metal' WHEN t_exchange IS NULL THEN 'no_exchange' END"
)
CHECKED_POSITIONS_VIEW = ("checked_positions", f"""
SELECT *, {_POSITION_REASON_SQL} AS reason FROM (
  SELECT *, {date_sql('maturity')} AS t_maturity, {decimal_sql('volume')} AS t_volume,
         {trim_sql('metal')} AS t_metal, {trim_sql('exchange')} AS t_exchange
  FROM raw_positions) typed""")
CLEAN_POSITIONS_VIEW = ("clean_positions", f"""
SELECT maturity, contract_type, business_line, strategy, metal, exchange, currency, long_short, volume, unit,
       source_book, mt_volume, CASE WHEN long_short = 'L' THEN mt_volume ELSE -mt_volume END AS net_volume,
       CAST(date_trunc('month', maturity) AS DATE) AS maturity_month
FROM (
  SELECT t_maturity AS maturity, {trim_sql('contract_type')} AS contract_type,
         {trim_sql('business_line')} AS business_line, {trim_sql('strategy')} AS strategy,
         t_metal AS metal, t_exchange AS exchange, {trim_sql('currency')} AS currency,
         {trim_sql('long_short')} AS long_short, t_volume AS volume, {trim_sql('unit')} AS unit,
         {trim_sql('source_book')} AS source_book,
         t_volume * CASE WHEN {trim_sql('unit')} = 'LB' THEN {POUND_SQL} ELSE 1.0 END AS mt_volume
  FROM checked_positions WHERE reason IS NULL) v""")

_PRICE_REASON_SQL = (
    "CASE WHEN t_price_date IS NULL THEN 'bad_price_date' WHEN t_maturity IS NULL THEN 'bad_maturity' "
    "WHEN t_metal IS NULL THEN 'no_metal' WHEN t_exchange IS NULL THEN 'no_exchange' END"
)
CHECKED_PRICES_VIEW = ("checked_prices", f"""
SELECT *, {_PRICE_REASON_SQL} AS reason FROM (
  SELECT *, {date_sql('price_date')} AS t_price_date, {date_sql('maturity')} AS t_maturity,
         {trim_sql('metal')} AS t_metal, {trim_sql('exchange')} AS t_exchange
  FROM raw_prices) typed""")
VALID_PRICES_VIEW = ("valid_prices", f"""
SELECT t_metal AS metal, t_maturity AS maturity, t_exchange AS exchange, t_price_date AS price_date,
       CAST(date_trunc('month', t_maturity) AS DATE) AS maturity_month, {trim_sql('unit')} AS unit,
       {decimal_sql('quote_value')} AS quote,
       {decimal_sql('quote_value')} / CASE WHEN {trim_sql('unit')} = 'USD/LB' THEN {POUND_SQL} ELSE 1.0 END AS mt_quote,
       received_at
FROM checked_prices WHERE reason IS NULL""")
CLEAN_PRICES_VIEW = ("clean_prices", """
SELECT metal, maturity, exchange, price_date, maturity_month, unit, quote, mt_quote, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY metal, maturity, exchange, price_date
      ORDER BY received_at DESC, quote DESC NULLS LAST, unit DESC NULLS LAST, mt_quote DESC NULLS LAST) AS rn
  FROM valid_prices) ranked
WHERE rn = 1""")

POSITION_VIEWS = (CHECKED_POSITIONS_VIEW, CLEAN_POSITIONS_VIEW)
PRICE_VIEWS = (CHECKED_PRICES_VIEW, VALID_PRICES_VIEW, CLEAN_PRICES_VIEW)

CLEAN_POSITIONS_SQL = with_views(*POSITION_VIEWS) + "SELECT * FROM clean_positions"
QUARANTINE_POSITIONS_SQL = with_views(CHECKED_POSITIONS_VIEW) + (
    "SELECT maturity, contract_type, business_line, strategy, metal, exchange, currency, long_short, "
    "volume, unit, source_book, reason FROM checked_positions WHERE reason IS NOT NULL")
CLEAN_PRICES_SQL = with_views(*PRICE_VIEWS) + "SELECT * FROM clean_prices"
QUARANTINE_PRICES_SQL = with_views(CHECKED_PRICES_VIEW) + (
    "SELECT price_date, maturity, quote_value, metal, exchange, unit, received_at, reason "
    "FROM checked_prices WHERE reason IS NOT NULL")
