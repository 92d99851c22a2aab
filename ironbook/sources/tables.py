"""Readers for the staged tables and for the folder layout of one data set.

A data set folder holds one Parquet table per name (``raw_positions.parquet``,
``raw_prices.parquet``, ``var_requests.parquet``). Staged tables are all text
except timestamps, so they are read with an explicit schema where the layout
is known; Parquet keeps the column types, and column pruning and filters
reach the scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_positions")


def read_raw_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_prices")


def read_raw_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_position_history")


def files_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A digest of the files behind the tables: their paths, sizes and times of change."""
    files = []
    for name in names:
        meta = read_table(spark, base_dir, name).select("_metadata.file_path", "_metadata.file_size",
                                                        "_metadata.file_modification_time")
        files += sorted(str(tuple(row)) for row in meta.distinct().collect())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def read_var_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "var_requests")
