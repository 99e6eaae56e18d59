"""Readings within time spans: the same pairs however many tasks share the readings."""

from __future__ import annotations

from panelspark.operators import intervals


def test_more_readings_are_shared_by_more_tasks(spark, monkeypatch):
    # Made-up readings every ten minutes, each of them twice.
    readings = spark.range(2000).selectExpr("id % 2 as id", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 10 * cast(id div 4 as int)) as at")
    spans = spark.sql("select 1L as id, timestamp_ntz'2024-01-01 05:00:00' as low, timestamp_ntz'2024-01-01 07:30:00' as high")
    monkeypatch.setattr(intervals, "TASK_READINGS", 20)
    distinct = intervals.distinct_readings(readings, "at")
    assert distinct.rdd.getNumPartitions() == 100
    assert distinct.count() == 1000
    assert intervals.readings_within(spans, distinct, "low", "high", "at").count() == 15
