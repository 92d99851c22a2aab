"""Result comparison for tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = ("raw_positions", "raw_prices", "var_requests")


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with the data set's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _split(row):
    key, nums = [], []
    for v in row:
        v = _plain(v)
        if isinstance(v, float):
            key.append("<f>")
            nums.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(nums)


def close(a: float, b: float, rel: float, abs_tol: float) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def rows_match(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Equal as multisets: exact on every non-float value, floats within tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    groups_l, groups_r = defaultdict(list), defaultdict(list)
    for r in left:
        k, n = _split(r)
        groups_l[k].append(n)
    for r in right:
        k, n = _split(r)
        groups_r[k].append(n)
    if groups_l.keys() != groups_r.keys():
        only_l = [k for k in groups_l if k not in groups_r][:3]
        only_r = [k for k in groups_r if k not in groups_l][:3]
        return False, f"keys differ; only left {only_l}, only right {only_r}"
    for k in groups_l:
        a, b = sorted(groups_l[k]), sorted(groups_r[k])
        if len(a) != len(b):
            return False, f"multiplicity differs for {k}"
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if (u is None) != (v is None):
                    return False, f"NULL differs for {k}: {x} vs {y}"
                if u is not None and not close(u, v, rel, abs_tol):
                    return False, f"value differs for {k}: {x} vs {y}"
    return True, ""
