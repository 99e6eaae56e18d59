"""Readers and writers: CSV and Parquet copies read alike; shaping helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from panelspark.operators.shaping import coerce_numeric, downcast_numeric, project_available, sort_panel, union_parts
from panelspark.sources import STUDY_SCHEMAS, StudyTables, prune_text_columns, read_source, write_table
from panelspark.sources.writers import csv_to_parquet, table_exists


def test_csv_copy_reads_like_parquet_and_converts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="csv-")
    reports = StudyTables(spark, sf0001, nan_as_null=False)["daily_reports"]
    write_table(reports, os.path.join(work, "daily_reports.csv"), fmt="csv")
    from_csv = read_source(spark, os.path.join(work, "daily_reports.parquet"), schema=STUDY_SCHEMAS["daily_reports"])
    from_parquet = StudyTables(spark, sf0001)["daily_reports"]
    assert from_csv.schema == from_parquet.schema
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
    out = os.path.join(work, "parquet")
    assert csv_to_parquet(spark, work, out, ["daily_reports", "absent"], STUDY_SCHEMAS) == ["daily_reports"]
    assert table_exists(spark, os.path.join(out, "daily_reports.parquet"))


def test_missing_source_raises(spark):
    with pytest.raises(FileNotFoundError):
        read_source(spark, os.path.join(tempfile.mkdtemp(), "nothing.parquet"))


def test_pruned_reader_drops_free_text(spark, sf0001):
    pruned = prune_text_columns(StudyTables(spark, sf0001)["exercise_sessions"])
    assert "description" not in pruned.columns and "activity_name" in pruned.columns


def test_shaping_helpers(spark):
    df = spark.createDataFrame(
        [(1, 2, "3.5", "x", 1.25), (2, 1, "NaN", "7", None)], "id long, day_in_study int, a string, b string, c double"
    )
    c = coerce_numeric(df).collect()
    assert c[0].a == 3.5 and c[1].a is None and c[0].b is None and c[1].b == 7.0
    d = downcast_numeric(df)
    assert dict(d.dtypes)["id"] == "tinyint" and dict(d.dtypes)["c"] == "float"
    assert project_available(df, ["c", "zz"]).columns == ["id", "day_in_study", "c"]
    assert project_available(df).columns == ["id", "day_in_study", "c"]
    assert [r.day_in_study for r in sort_panel(df, ("day_in_study",)).collect()] == [1, 2]
    assert union_parts([df, df]).count() == 4
    assert math.isclose(d.first().c, 1.25)
