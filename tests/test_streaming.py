"""Streaming jobs: uploads in several batches equal one batch; reruns add nothing."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows

from panelspark.streaming.glucose import daily_glucose_stats, run_glucose_stream


def _split_uploads(spark, df, column, folder, parts=3):
    """Write ``df`` as ``parts`` upload files cut by ``column`` order."""
    ordered = df.orderBy(column).collect()
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"upload_{i}.parquet"))


def test_glucose_stream_in_batches_equals_batch_and_resumes(spark, sf0001):
    from panelspark.sources import StudyTables

    readings = StudyTables(spark, sf0001)["glucose_readings"]
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "uploads")
    _split_uploads(spark, readings, "synced_at", source)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run_glucose_stream(spark, os.path.join(source, "*.parquet"), table, ckpt, files_per_batch=1)
    first = spark.read.parquet(table).toPandas()
    expected = daily_glucose_stats(readings).toPandas()
    assert_same_rows(first.sort_values(["id", "day_in_study"]), expected[first.columns].sort_values(["id", "day_in_study"]))
    run_glucose_stream(spark, os.path.join(source, "*.parquet"), table, ckpt, files_per_batch=1)
    assert_same_rows(spark.read.parquet(table).toPandas(), first)
