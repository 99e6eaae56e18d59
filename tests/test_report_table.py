"""The stored table of current reports: late and repeated sheets, reruns, restarts and late exports.

All answers are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from conftest import assert_same_rows

from panelspark.plans.report_table import apply_open_dates, latest_version, merge_reports, version_path
from panelspark.sources import STUDY_SCHEMAS, StudyTables


def reports_of(spark, rows):
    """Reports from (id, day, submission time, lh, notes); other answers are null."""
    names = ("id", "day_in_study", "submitted_at", "lh", "notes")
    schema = STUDY_SCHEMAS["daily_reports"]
    return spark.createDataFrame([tuple(dict(zip(names, row, strict=True)).get(field.name) for field in schema) for row in rows], schema)


ROWS = [
    (1, 1, datetime(2023, 1, 2, 20), 1.0, "first"),
    (1, 1, datetime(2023, 1, 5, 9), 2.0, None),
    (1, 1, datetime(2023, 1, 5, 9), 2.0, None),
    (1, 2, datetime(2023, 1, 3, 20), 3.0, "on time"),
    (2, 1, datetime(2023, 1, 3, 21), None, "late\nbut long"),
    (2, 1, datetime(2023, 1, 3, 8), 5.0, "same day, earlier"),
]


def table(spark, folder):
    return spark.read.parquet(f"{version_path(folder, latest_version(spark, folder))}/table")


def test_latest_sheet_wins_with_all_its_answers(spark, tmp_path):
    folder = str(tmp_path / "t")
    assert apply_open_dates(spark, reports_of(spark, ROWS), folder, dates_per_merge=1) == 3
    found = {(r.id, r.day_in_study): (r.lh, r.notes, len(r.submission_times)) for r in table(spark, folder).collect()}
    assert found == {(1, 1): (2.0, None, 2), (1, 2): (3.0, "on time", 1), (2, 1): (None, "late\nbut long", 2)}
    assert set(table(spark, folder).columns) == {*STUDY_SCHEMAS["daily_reports"].names, "submission_times"}


def test_rerun_changes_nothing_and_restart_goes_on_at_the_first_open_date(spark, tmp_path):
    reports, folder, stopped = reports_of(spark, ROWS), str(tmp_path / "a"), str(tmp_path / "b")
    version = apply_open_dates(spark, reports, folder)
    assert apply_open_dates(spark, reports, folder) == version
    assert apply_open_dates(spark, reports, stopped, dates_per_merge=1, merges=1) == 1
    # A version whose list of dates is missing was cut off, and is written anew.
    merge_reports(reports.limit(1)).write.parquet(f"{version_path(stopped, 2)}/table")
    assert apply_open_dates(spark, reports, stopped, dates_per_merge=1) == 3
    assert_same_rows(table(spark, stopped).toPandas(), table(spark, folder).toPandas())


def test_rows_that_arrive_after_their_date_was_applied_are_merged(spark, tmp_path):
    folder = str(tmp_path / "t")
    apply_open_dates(spark, reports_of(spark, ROWS[:3]), folder)
    apply_open_dates(spark, reports_of(spark, [*ROWS[:3], (7, 1, datetime(2023, 1, 2, 22), 4.0, None)]), folder)
    assert {(r.id, len(r.submission_times)) for r in table(spark, folder).collect()} == {(1, 2), (7, 1)}


def test_no_reports_give_an_empty_table(spark, tmp_path):
    assert apply_open_dates(spark, reports_of(spark, []), str(tmp_path / "t")) == 1
    assert table(spark, str(tmp_path / "t")).count() == 0


def test_many_merges_equal_one(spark, sf0001, tmp_path):
    reports = StudyTables(spark, sf0001)["daily_reports"]
    apply_open_dates(spark, reports, str(tmp_path / "t"), dates_per_merge=50)
    assert_same_rows(table(spark, str(tmp_path / "t")).toPandas(), merge_reports(reports).toPandas())
