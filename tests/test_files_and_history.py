"""Deliveries of books and quotes: what a later, repeated or differently ordered one does to the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from ironbook.plans import jobs
from ironbook.sources import report, staging

HEADER = ["MATURITY", "CONTRACTTYPE", "BUSINESS LINE", "STRATEGY", "METAL", "EXCHANGE", "CURRENCY", "LONGSHORT", " VOLUME ", " UNIT "]
ROW = ["12/31/2025", "Future", "Flow", "Directional, spot", "Copper", "LME", "USD", "L", "1,250", " MT "]


def write_book(path, header, rows):
    lines = [header, *rows]
    path.write_text("\r\n".join(",".join(f'"{x}"' for x in line) for line in lines) + "\r\n", encoding="utf-8")


def test_books_with_other_column_orders_stack_by_name(spark, tmp_path):
    write_book(tmp_path / "One.csv", HEADER, [ROW])
    write_book(tmp_path / "Two.csv", HEADER[::-1], [ROW[::-1], ROW[::-1]])
    for path in (str(tmp_path), f"file://{tmp_path}", f"file://{tmp_path}/*.csv"):
        rows = staging.read_book_files(spark, path).collect()
        assert sorted(tuple(r) for r in rows) == [(*ROW, "One"), (*ROW, "Two"), (*ROW, "Two")]
    with pytest.raises(FileNotFoundError):
        staging.read_book_files(spark, f"file://{tmp_path}/none/*.csv")


def test_a_book_without_rows_any_more_leaves_the_table(spark, tmp_path):
    staged = str(tmp_path / "staged")
    for rows in ([ROW], []):
        write_book(tmp_path / "One.csv", HEADER, rows)
        write_book(tmp_path / "Two.csv", HEADER, [ROW])
        staging.load_book_files(spark, [str(tmp_path / "One.csv"), str(tmp_path / "Two.csv")], staged)
    assert [r["source_book"] for r in staging.read_staged_positions(spark, staged).collect()] == ["Two"]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_csv_report_comes_back_as_written(spark, tmp_path, data_root, name):
    levels = ("Total", "BUSINESS LINE", " Metal")
    base = f"{data_root}/{name}"
    want = report.with_usd(jobs.var_analysis(spark, base, levels=levels)).select("level", "member", "var_usd", "status").collect()
    tables = {"Total": "Total_VaR", "business_line": "VaR_by_BUSINESS_LINE", "metal": "VaR_by_Metal"}
    got = jobs.var_report_files(spark, base, levels, str(tmp_path)).collect()
    assert sorted(map(str, ((r["table"], r["member"], r["var_usd"], r["status"]) for r in got))) == sorted(
        map(str, ((tables[r["level"]], r["member"], r["var_usd"], r["status"]) for r in want)))
    assert any(r["member"] is None for r in got)
