"""Helpers shared by the job entry points of the plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.config import MetricConfig
from sellerlens.functions.dates import month_dash
from sellerlens.operators.joins import with_week
from sellerlens.sources.tables import TableSet


def context(spark: SparkSession, tables_dir: str, as_of: date | None = None,
            **settings) -> tuple[TableSet, MetricConfig]:
    """Input tables and run configuration; ``as_of`` defaults to the calendar's today."""
    t = TableSet(spark, tables_dir)
    return t, MetricConfig(as_of=as_of or t.today(), **settings)


def with_period_columns(df: DataFrame, date_col: str, cal: DataFrame, out: str = "dt") -> DataFrame:
    """Add ``dt``, the bounds of its retail week and its ``yyyy-MM`` month."""
    d = df.withColumn(out, F.col(date_col)) if out != date_col else df
    d = with_week(d, out, cal)
    return d.withColumn("month", month_dash(out))


PERIOD_COLUMNS = ("dt", "week_start", "week_end", "month")


def cast_all(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast selected output columns so results have stable types."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def nn(col: str) -> Column:
    return F.col(col).isNotNull()
