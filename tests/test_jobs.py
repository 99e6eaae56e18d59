"""Laws of the study jobs whose output is not fixed by a statement:
approximate sketches against exact counts, split sizes, written tables,
resumable stages and failure rules."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from panelspark.plans import coverage, panel, sampling
from panelspark.sources import StudyTables


def test_approximate_quantiles_are_within_rank_tolerance(spark, sf001):
    got = {r.id: r for r in panel.approx_glucose_quantiles(spark, sf001).collect()}
    values = (
        spark.read.parquet(f"{sf001}/glucose_readings.parquet")
        .where("glucose_value IS NOT NULL")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("glucose_value")).alias("v"))
        .collect()
    )
    for r in values:
        v, n = r.v, len(r.v)
        assert got[r.id].n == n
        for q, p in ((0.5, got[r.id].p50), (0.9, got[r.id].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_approximate_distinct_days_within_five_percent(spark, sf001):
    got = {r.id: r for r in panel.approx_distinct_days(spark, sf001).collect()}
    exact = spark.read.parquet(f"{sf001}/glucose_readings.parquet").groupBy("id").agg(
        F.count_distinct("day_in_study").alias("d"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert abs(got[r.id].days - r.d) <= 0.05 * r.d and got[r.id].readings == r.n


def test_sampling_jobs_laws(spark, sf001):
    top = sampling.top_entities(spark, sf001, k=3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3] and top[0].readings >= top[1].readings >= top[2].readings
    kept_ids = {r.id for r in top}
    readings = sampling.top_entities_readings(spark, sf001, k=3)
    assert {r.id for r in readings.select("id").distinct().collect()} == kept_ids


def test_load_sources_fails_on_missing_required_and_reports_optional(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="sources-")
    for name in ("daily_reports", "sleep_episodes", "stress_scores"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = {r.source: r for r in coverage.load_sources(spark, folder).collect()}
    assert rows["glucose_readings"].status == "MISSING" and rows["glucose_readings"].records == 0
    assert rows["daily_reports"].status == "OK"
    os.remove(os.path.join(folder, "stress_scores.parquet"))
    with pytest.raises(FileNotFoundError, match="stress_scores"):
        coverage.load_sources(spark, folder)


def test_quarantine_partitions_every_row(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarantine-")
    summary = coverage.validate_and_quarantine(spark, sf001, out_dir=out).collect()
    for source in ("daily_reports", "glucose_readings", "sleep_episodes", "resting_heart_rate"):
        written = spark.read.parquet(os.path.join(out, source))
        raw = StudyTables(spark, sf001, nan_as_null=False)[source].count()
        assert written.count() == raw
        bad = written.where("status = 'quarantined'")
        assert bad.where(F.size("failed_rules") == 0).count() == 0
        for r in summary:
            if r.source == source:
                assert r.checked == raw
                assert bad.where(F.array_contains("failed_rules", r.rule)).count() == r.failed


def test_clean_sources_writes_restricted_copies(spark, sf001):
    out = tempfile.mkdtemp(prefix="clean-")
    audit = {r.source: r for r in coverage.clean_sources(spark, sf001, out_dir=out).collect()}
    restricted = spark.read.parquet(os.path.join(out, "sources", "glucose_readings"))
    assert restricted.count() == audit["glucose_readings"].records_after
    main = StudyTables(spark, sf001)["daily_reports"].select("id").distinct()
    assert restricted.join(main, "id", "left_anti").count() == 0
