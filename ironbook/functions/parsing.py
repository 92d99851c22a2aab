"""Column expressions that turn staged text into typed values.

Every function here returns a Spark ``Column`` built only from built-in
functions, so cleaning stays inside whole-stage code generation and needs no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted for maturities and quote dates, tried in this order:
# month-first without zero padding, then ISO. Each layout has the shape its
# text must have before it is parsed, so no lenient partial match slips in.
DATE_FORMATS = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
)

# Day-first dates, zero-padded or not, for files that use them throughout.
DAY_FIRST = (("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),)

# A plain decimal number once thousands separators are removed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# White space stripped from both ends of text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"

# Metric tons per pound, as used by the desk for LB volumes and USD/LB quotes.
TONS_PER_POUND = 0.0004536


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing white space (tabs included); empty text becomes NULL.

    Case is kept. Plain ``trim`` only removes spaces, so ``btrim`` is given the
    whole set of white-space characters (no regular expression per row).
    """
    return F.nullif(F.btrim(col_of(c).cast("string"), F.lit(WHITESPACE)), F.lit(""))


def parse_date(c: str | Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first matching layout; impossible dates give NULL."""
    text = clean_text(c)
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for fmt, shape in formats])


def parse_decimal(c: str | Column) -> Column:
    """Read a decimal number, ignoring thousands separators and padding.

    NULL, ``nan``, ``n/a`` and any other text that is not a plain decimal give
    NULL (a bare cast would turn ``nan`` into NaN, which poisons sums).
    """
    text = F.regexp_replace(clean_text(c), ",", "")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def tons_factor(unit: str | Column, factors: dict[str, float] | None = None) -> Column:
    """Tons per unit of volume: pounds convert, any other unit (or NULL) counts as tons."""
    factors = {"LB": TONS_PER_POUND} if factors is None else factors
    expr = F.lit(1.0)
    for name, factor in factors.items():
        expr = F.when(col_of(unit) == name, F.lit(float(factor))).otherwise(expr)
    return F.coalesce(expr, F.lit(1.0))


def quote_factor(unit: str | Column, factors: dict[str, float] | None = None) -> Column:
    """Divisor that turns a quote into USD per metric ton; other units pass unchanged."""
    factors = {"USD/LB": TONS_PER_POUND} if factors is None else factors
    return tons_factor(unit, factors)


def signed(volume: str | Column, side: str | Column) -> Column:
    """Positive for exactly ``L``; anything else, lower case and NULL included, is short."""
    return F.when(F.coalesce(col_of(side) == "L", F.lit(False)), col_of(volume)).otherwise(-col_of(volume))


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def month_label(c: str | Column) -> Column:
    """English month and year, for example ``Dec-2025``."""
    return F.date_format(col_of(c), "MMM-yyyy")


def instrument_label(metal: str | Column, month: str | Column, exchange: str | Column) -> Column:
    """Display label ``Copper_Dec-2025_LME``; NULL when any part is NULL."""
    return F.concat(col_of(metal), F.lit("_"), month_label(month), F.lit("_"), col_of(exchange))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def usd_text(amount: str | Column) -> Column:
    """``$1,234,567.89``; negative amounts read ``$-1,234.50``; NULL stays NULL."""
    return F.when(col_of(amount).isNotNull(), F.concat(F.lit("$"), F.format_number(col_of(amount), 2)))
