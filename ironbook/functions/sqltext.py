"""Building blocks for the reference SQL that states, in plain SQL, what queries return.

The SQL texts are independent checks of the DataFrame code: the tests run them
in DuckDB over the same tables and compare results. They mirror the parsing
rules of ``ironbook.functions.parsing`` expression by expression.
"""

from __future__ import annotations

from ironbook.functions.parsing import DECIMAL_PATTERN, TONS_PER_POUND

def trim_sql(col: str) -> str:
    return f"nullif(trim(CAST({col} AS VARCHAR), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')"


def date_sql(col: str) -> str:
    t = trim_sql(col)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def decimal_sql(col: str) -> str:
    t = f"replace({trim_sql(col)}, ',', '')"
    pattern = DECIMAL_PATTERN.lstrip("^").rstrip("$")
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END"


POUND_SQL = f"{TONS_PER_POUND:.7e}"


def with_views(*views: tuple[str, str]) -> str:
    """``WITH name AS (body), ...`` for a list of (name, body) pairs."""
    return "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in views) + "\n"
