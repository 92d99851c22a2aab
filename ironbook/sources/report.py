"""The VaR report sink: the result rows with US-dollar text, one table per level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironbook.functions.parsing import usd_text
from ironbook.operators.historical import RESULT_COLUMNS
from ironbook.operators.portfolio import TOTAL, level_name

REPORT_COLUMNS = (*RESULT_COLUMNS, "var_usd")


def with_usd(result: DataFrame) -> DataFrame:
    """Add ``var_usd``: ``$`` and the amount with thousands separators, two decimals."""
    return result.withColumn("var_usd", usd_text("var")).select(*REPORT_COLUMNS)


def write_var_report(result: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Write the report as one table per level (``level=Total``, ``level=metal``, ...).

    The folder is replaced as a whole, so a rerun never leaves tables of an
    earlier report beside the new ones.
    """
    report = with_usd(result)
    writer = report.hint("rebalance", "level").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("level")
    if fmt == "csv":
        writer.option("header", True).csv(out_dir)
    else:
        writer.parquet(out_dir)


def read_var_report(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("method string, member string, confidence double, lookback_days int, horizon_days int, "
              "n_obs bigint, var double, status string, var_usd string, level string")
    return spark.read.schema(schema).parquet(out_dir).select(*REPORT_COLUMNS)


def read_level_table(spark: SparkSession, out_dir: str, level: str) -> DataFrame:
    """One level's report table."""
    return read_var_report(spark, out_dir).where(F.col("level") == level)


CSV_OPTIONS = {"header": True, "escape": '"', "quoteAll": True, "nullValue": "", "emptyValue": '""'}


def report_table(level: str) -> str:
    """The name of a level's CSV table: ``Total_VaR``, or ``VaR_by_`` and the level as it was given."""
    name = level.strip()
    return "Total_VaR" if name.lower() == TOTAL.lower() else f"VaR_by_{name.replace(' ', '_')}"


def write_csv_report(result: DataFrame, levels: Sequence[str], out_dir: str) -> None:
    """Write one CSV table per level (member, var_usd, status), replacing an earlier report.

    ``levels`` may be spelled as in the position files. Every field is quoted, so
    members with commas, quotes or line breaks come back unchanged.
    """
    tables = F.create_map(*[F.lit(x) for level in levels for x in (level_name(level), report_table(level))])
    rows = with_usd(result).withColumn("table", tables[F.col("level")])
    # No member is empty text, so an empty field stands for NULL.
    (rows.select("member", "var_usd", "status", "table").hint("rebalance", "table").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").options(**CSV_OPTIONS).partitionBy("table").csv(out_dir))


def read_csv_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """All tables of a CSV report: (table, member, var_usd, status)."""
    schema = "member string, var_usd string, status string, table string"
    # Written as two quotes, an empty field is read as empty text.
    return (spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": "", "multiLine": True}).csv(out_dir)
            .select("table", *[F.nullif(c, F.lit("")).alias(c) for c in ("member", "var_usd")], "status"))
