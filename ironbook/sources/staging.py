"""Staging: book CSV files and quote CSV files into staged tables, and the prepared tables.

The staged positions table is parted by ``source_book``, the staged prices table
by file. Loading a delivery of some books replaces only their parts, every other
book is left untouched, and loading the same delivery twice gives the same
table. Each load shows as a whole or not at all (see ``ironbook.sources.versions``).
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ironbook.functions.sqltext import with_views
from ironbook.operators import cleaning
from ironbook.operators.cleaning import POSITION_VIEWS, PRICE_VIEWS, RAW_POSITION_COLUMNS, RAW_PRICE_COLUMNS
from ironbook.sources.files import first_line, list_files
from ironbook.sources.tables import read_raw_positions, read_raw_prices
from ironbook.sources.versions import Tables

# Header names of the delivered files, after trimming, and the staged column each maps to.
POSITION_HEADER = {
    "MATURITY": "maturity",
    "CONTRACTTYPE": "contract_type",
    "BUSINESS LINE": "business_line",
    "STRATEGY": "strategy",
    "METAL": "metal",
    "EXCHANGE": "exchange",
    "CURRENCY": "currency",
    "LONGSHORT": "long_short",
    "VOLUME": "volume",
    "UNIT": "unit",
}
PRICE_HEADER = {
    "Price Date": "price_date",
    "Maturity": "maturity",
    "QuoteValue": "quote_value",
    "Metal": "metal",
    "Exchange": "exchange",
    "Unit": "unit",
    "received_at": "received_at",
}

POSITIONS_SCHEMA = ", ".join(f"{c} string" for c in RAW_POSITION_COLUMNS)
PRICES_SCHEMA = ("price_date string, maturity string, quote_value string, metal string, exchange string, "
                 "unit string, received_at timestamp")


def _column(header: str, known: dict[str, str]) -> str:
    """The staged column of a header name; a name that isn't known becomes a column in the same style."""
    name = header.strip()
    return known.get(name, "_".join(name.lower().split()))


def _read_by_header(spark: SparkSession, paths: str | list[str], known: dict[str, str], multiline: bool) -> DataFrame:
    """All rows of CSV files as text, each value in the column that its own file's header names, and ``_file``.

    A CSV scan takes its header from the first file and applies it by position
    to every file, so files are grouped by their own header line (one small
    read per file, on any file system) and each group is scanned once; the
    groups are stacked by column name, repeated rows kept. Columns that a file
    lacks are NULL in its rows.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in list_files(spark, paths):
        groups.setdefault(tuple(next(csv.reader([first_line(spark, path)]), ())), []).append(path)
    frames = []
    for header, files in groups.items():
        columns = [_column(name, known) for name in header]
        if len(set(columns)) < len(columns):
            raise ValueError(f"two columns of {files[0]} have one name: {header}")
        # Every field is text. Quotes inside fields are doubled.
        schema = StructType([StructField(c, StringType()) for c in columns])
        rows = spark.read.schema(schema).options(header=True, escape='"', multiLine=multiline).csv(files)
        frames.append(rows.select("*", F.col("_metadata.file_name").alias("_file")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _in_order(rows: DataFrame, first: Sequence[str]) -> DataFrame:
    """``first``, NULL where the rows lack them, then all further columns by name."""
    present = set(rows.columns)
    return rows.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in first],
                       *sorted(present - set(first)))


def read_book_files(spark: SparkSession, paths: str | list[str], multiline: bool = False) -> DataFrame:
    """Position rows of book files, each tagged with its book (the file name without ``.csv``).

    Files may order their columns differently, lack some, or have further ones,
    which follow those of ``RAW_POSITION_COLUMNS`` by name. ``multiline`` is
    needed only when text fields hold line breaks; it makes each file a single
    task.
    """
    rows = _read_by_header(spark, paths, POSITION_HEADER, multiline)
    book = F.regexp_replace("_file", r"\.[Cc][Ss][Vv]$", "")
    return _in_order(rows.withColumn("source_book", book).drop("_file"), RAW_POSITION_COLUMNS)


def read_price_file(spark: SparkSession, paths: str | list[str], multiline: bool = False) -> DataFrame:
    """Quote rows of the price file(s), by their own headers; every value stays text except ``received_at``."""
    return _price_rows(spark, paths, multiline).drop("_file")


def _price_rows(spark: SparkSession, paths: str | list[str], multiline: bool = False) -> DataFrame:
    rows = _in_order(_read_by_header(spark, paths, PRICE_HEADER, multiline), RAW_PRICE_COLUMNS)
    return rows.withColumn("received_at", F.to_timestamp("received_at"))


def _stage(rows: DataFrame, path: str, base: Sequence[str], part: str | None, replaced: Iterable[str] | None) -> None:
    """Write a staged table, or only the ``replaced`` parts of it and those in ``rows``, as one version."""
    tables = Tables(rows.sparkSession, path)
    further = {c for c in rows.columns if c not in base and c != "_file"}
    if replaced is None:
        tables.replace("rows", rows, F.col(part) if part else None)
    else:
        tables.replace_parts("rows", rows, F.col(part), gone=replaced)
        further |= set(tables.notes.get("further columns", []))
    tables.notes["further columns"] = sorted(further)
    tables.commit()


def _read_staged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    tables = Tables(spark, path)
    further = "".join(f", `{c}` string" for c in tables.notes.get("further columns", []))
    return tables.read("rows", schema + further)


def stage_positions(positions: DataFrame, path: str) -> None:
    """Replace the whole staged positions table, which is parted by book.

    Readers find the old table or the new one, wherever a write stops.
    """
    _stage(_in_order(positions, RAW_POSITION_COLUMNS), path, RAW_POSITION_COLUMNS, "source_book", None)


def restage_books(delivery: DataFrame, path: str, books: Iterable[str] = ()) -> None:
    """Replace only the delivered books in the staged positions table, so a repeated load is a no-op.

    ``books`` names books that were delivered, even if they have no rows any more.
    """
    _stage(_in_order(delivery, RAW_POSITION_COLUMNS), path, RAW_POSITION_COLUMNS, "source_book", books)


def read_staged_positions(spark: SparkSession, path: str) -> DataFrame:
    """The staged positions table: the columns of ``RAW_POSITION_COLUMNS``, then further ones that files brought."""
    return _read_staged(spark, path, POSITIONS_SCHEMA)


def stage_prices(prices: DataFrame, path: str) -> None:
    """Replace the whole staged prices table, in one step for its readers."""
    part = "_file" if "_file" in prices.columns else None
    _stage(prices, path, RAW_PRICE_COLUMNS, part, None)


def read_staged_prices(spark: SparkSession, path: str) -> DataFrame:
    return _read_staged(spark, path, PRICES_SCHEMA)


def load_book_files(spark: SparkSession, paths: list[str], path: str) -> None:
    """Load book files into the staged positions table; each replaces its own book."""
    books = [file.rpartition("/")[2].removesuffix(".csv").removesuffix(".CSV") for file in paths]
    restage_books(read_book_files(spark, paths), path, books)


def load_price_files(spark: SparkSession, paths: list[str], path: str) -> None:
    """Load price files into the staged prices table; a file sent again replaces its earlier rows."""
    _stage(_price_rows(spark, paths), path, RAW_PRICE_COLUMNS, "_file", [file.rpartition("/")[2] for file in paths])


def ingest_raw_files(spark: SparkSession, book_paths: str | list[str], price_paths: str | list[str],
                     staging_dir: str, multiline: bool = False) -> DataFrame:
    """Read the book files and the price files, replace both staged tables, count their rows."""
    stage_positions(read_book_files(spark, book_paths, multiline), f"{staging_dir}/raw_positions.parquet")
    stage_prices(_price_rows(spark, price_paths, multiline), f"{staging_dir}/raw_prices.parquet")
    return staged_counts(spark, staging_dir)


def staged_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    pos = read_staged_positions(spark, f"{staging_dir}/raw_positions.parquet")
    pri = read_staged_prices(spark, f"{staging_dir}/raw_prices.parquet")
    return pos.agg(F.lit("raw_positions").alias("table"), F.count(F.lit(1)).alias("rows")).unionByName(
        pri.agg(F.lit("raw_prices").alias("table"), F.count(F.lit(1)).alias("rows")))


def write_prepared(raw_positions: DataFrame, raw_prices: DataFrame, out_dir: str) -> None:
    """Write clean positions and prices and both quarantines, replacing earlier versions."""
    cleaning.clean_positions(raw_positions).write.mode("overwrite").parquet(f"{out_dir}/positions")
    cleaning.quarantine_positions(raw_positions).write.mode("overwrite").parquet(f"{out_dir}/positions_quarantine")
    cleaning.clean_prices(raw_prices).write.mode("overwrite").parquet(f"{out_dir}/prices")
    cleaning.quarantine_prices(raw_prices).write.mode("overwrite").parquet(f"{out_dir}/prices_quarantine")


def read_prepared(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean positions and prices as written by ``write_prepared``."""
    return spark.read.parquet(f"{out_dir}/positions"), spark.read.parquet(f"{out_dir}/prices")


def stage_counts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Rows per table and stage; superseded quote rows are the valid rows the clean table did not keep."""
    raw_pos = read_raw_positions(spark, base_dir)
    raw_pri = read_raw_prices(spark, base_dir)

    def count(df: DataFrame, table: str, stage: str) -> DataFrame:
        return df.agg(F.lit(table).alias("table"), F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"))

    clean_pos = spark.read.parquet(f"{out_dir}/positions")
    clean_pri = spark.read.parquet(f"{out_dir}/prices")
    parts = [
        count(raw_pos, "positions", "raw"),
        count(clean_pos, "positions", "clean"),
        count(spark.read.parquet(f"{out_dir}/positions_quarantine"), "positions", "quarantine"),
        count(raw_pri, "prices", "raw"),
        count(clean_pri, "prices", "clean"),
        count(spark.read.parquet(f"{out_dir}/prices_quarantine"), "prices", "quarantine"),
    ]
    valid = cleaning.valid_price_rows(raw_pri).agg(F.count(F.lit(1)).alias("n"))
    superseded = valid.select(
        F.lit("prices").alias("table"), F.lit("superseded").alias("stage"),
        (F.col("n") - clean_pri.agg(F.count(F.lit(1))).scalar()).alias("rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(superseded)


# Reference SQL (DuckDB): rows per table and stage of the prepared inputs.
PREPARE_INPUTS_SQL = with_views(*POSITION_VIEWS, *PRICE_VIEWS) + """
SELECT 'positions' AS "table", 'raw' AS stage, count(*) AS rows FROM raw_positions
UNION ALL SELECT 'positions', 'clean', count(*) FROM clean_positions
UNION ALL SELECT 'positions', 'quarantine', count(*) FROM checked_positions WHERE reason IS NOT NULL
UNION ALL SELECT 'prices', 'raw', count(*) FROM raw_prices
UNION ALL SELECT 'prices', 'clean', count(*) FROM clean_prices
UNION ALL SELECT 'prices', 'quarantine', count(*) FROM checked_prices WHERE reason IS NOT NULL
UNION ALL SELECT 'prices', 'superseded', (SELECT count(*) FROM valid_prices) - (SELECT count(*) FROM clean_prices)"""
