"""Conversion of the study's CSV exports to typed Parquet tables, with a report of what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.sources import STUDY_SCHEMAS, csv_to_parquet, write_table
from panelspark.study import SOURCES

REPORT = "source string, column_name string, rows bigint, non_null bigint, characters bigint"


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, values present and, for texts, their total length in code points."""

    def entry(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if text else F.lit(None)
        return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(field.name).alias("non_null"), characters.cast("long").alias("characters"))

    columns = table.agg(F.array(*map(entry, table.schema)).alias("columns"))
    return columns.select(F.lit(name).alias("source"), F.inline("columns"))


def convert_exports(spark: SparkSession, csv_dir: str, parquet_dir: str, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Convert each ``<source>.csv`` of ``csv_dir`` to ``<source>.parquet`` and report every column of the converted tables.

    No row is lost and no text altered; only empty texts and NaN become null,
    and so does a cell that doesn't fit its type. Exports that don't exist are
    skipped and listed in the table ``absent`` below ``parquet_dir``.
    """
    converted = csv_to_parquet(spark, csv_dir, parquet_dir, sources, STUDY_SCHEMAS)
    absent = [(name,) for name in sources if name not in converted]
    write_table(spark.createDataFrame(absent, "source string"), f"{parquet_dir}/absent")
    reports = [column_report(spark.read.parquet(f"{parquet_dir}/{name}.parquet"), name) for name in converted]
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], REPORT))
