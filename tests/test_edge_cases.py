"""Late uploads, new participants, stopped writes, empty sources and tiny fractions keep results whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from panelspark.operators.audits import consistency_report, restriction_audit
from panelspark.operators.sampling import drawn_entities
from panelspark.sources import STUDY_SCHEMAS
from panelspark.streaming.glucose import daily_glucose_stats, run_glucose_stream


def test_stream_keeps_an_upload_that_is_months_old(spark, tmp_path):
    start = dt.datetime(2023, 1, 2, 8)
    uploads = [(day, start + dt.timedelta(days=synced)) for day, synced in ((1, 0), (90, 90), (180, 180), (2, 1))]
    source, table, state = (str(tmp_path / name) for name in ("uploads", "table", "state"))
    for number, (day, synced) in enumerate(uploads):
        row = {"id": 1, "day_in_study": day, "reading_time": start + dt.timedelta(days=day - 1), "glucose_value": 5.0, "synced_at": synced}
        schema = STUDY_SCHEMAS["glucose_readings"]
        spark.createDataFrame([tuple(row.get(field) for field in schema.fieldNames())], schema).coalesce(1).write.parquet(os.path.join(source, f"upload_{number}.parquet"))
        run_glucose_stream(spark, os.path.join(source, "*.parquet"), table, state, files_per_batch=1)
    readings = spark.read.schema(STUDY_SCHEMAS["glucose_readings"]).parquet(os.path.join(source, "*.parquet"))
    assert sorted(spark.read.parquet(table).collect()) == sorted(daily_glucose_stats(readings).collect())
    assert spark.read.parquet(table).count() == 4


def test_present_but_empty_sources_are_reported(spark):
    main = spark.range(3).toDF("id")
    sources = {"full": main, "empty": main.limit(0)}
    report = {row.file: (row.status, row.patients, row.records) for row in consistency_report(spark, main, sources).collect()}
    assert report == {"full": ("OK", 3, 3), "empty": ("OK", 0, 0)}
    audit = {row.source: (row.records, row.removed_percent, row.missing_patients) for row in restriction_audit(main, sources).collect()}
    assert audit["empty"] == (0, 0.0, 3)


def test_drawn_entities_do_not_depend_on_the_row_cap(spark):
    rows = spark.range(200).selectExpr("id % 20 as id")
    assert drawn_entities(rows, 5).count() == 16
    assert drawn_entities(rows, 500).count() == 20
