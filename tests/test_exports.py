"""CSV exports with quoted line breaks: nothing is lost, however the files are cut into blocks.

All cells are made up for the tests.
"""

from __future__ import annotations

import csv
import random
from datetime import datetime

import pytest

from panelspark.plans.exports import convert_exports
from panelspark.sources import STUDY_SCHEMAS, read_csv
from panelspark.sources.quoted_csv import records

TEXTS = ["plain", "two\nlines", 'a "quoted" word', "back\\slash", " outer space ", "n/a", "null", "é🙂, comma", "\n\n", "dos\r\nbreak", '"', "x" * 300, None, ""]


@pytest.fixture
def small_blocks(spark):
    """Cut files every 200 bytes, so that most records meet a cut."""
    for key, value in (("spark.sql.files.maxPartitionBytes", "200"), ("spark.sql.files.openCostInBytes", "0")):
        spark.conf.set(key, value)
    yield
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(key)


def write_survey(path, rows, header=None):
    with open(path, "w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(header or STUDY_SCHEMAS["cycle_survey"].names)
        writer.writerows(rows)


def test_every_text_survives_any_cut(spark, tmp_path, small_blocks):
    draw = random.Random(2)
    rows = [(at, *draw.choices(TEXTS, k=2), at % 9, draw.choice(TEXTS)) for at in range(200)]
    write_survey(tmp_path / "cycle_survey.csv", rows)
    found = read_csv(spark, str(tmp_path / "cycle_survey.csv"), STUDY_SCHEMAS["cycle_survey"])
    assert found.rdd.getNumPartitions() > 20
    expected = [tuple(value if value != "" else None for value in row) for row in rows]
    assert sorted(map(tuple, found.collect())) == expected


def test_a_cell_over_many_blocks_is_one_record(spark, tmp_path, small_blocks):
    long = "\n".join(f"line {at}" for at in range(300))
    write_survey(tmp_path / "a.csv", [(1, "1", long, 1, None), (2, "2", "b", 2, long)])
    assert records(spark, str(tmp_path / "a.csv")).count() == 2
    found = read_csv(spark, str(tmp_path / "a.csv"), STUDY_SCHEMAS["cycle_survey"]).orderBy("response_id").collect()
    assert (found[0].regular_cycle, found[1].comments) == (long, long)


def test_bad_cells_and_missing_columns_become_null(spark, tmp_path):
    write_survey(tmp_path / "a.csv", [("7", "seven", "yes", "x"), ("8", "2", "no", "y")], ["response_id", "answered_day", "regular_cycle", "extra"])
    found = [tuple(r) for r in read_csv(spark, str(tmp_path / "a.csv"), STUDY_SCHEMAS["cycle_survey"]).orderBy("response_id").collect()]
    assert found == [(7, None, "yes", None, None), (8, None, "no", 2, None)]


def test_conversion_reports_columns_and_absent_exports(spark, tmp_path):
    write_survey(tmp_path / "cycle_survey.csv", [(1, "1", "yes", 1, "é\n🙂"), (1, "1", "yes", 1, "é\n🙂"), (2, "2", "", 3, None)])
    (tmp_path / "resting_heart_rate.csv").write_text("id,day_in_study,value,error\n1,1,NaN,0.5\n1,two,61.25,\n")
    out = str(tmp_path / "parquet")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in convert_exports(spark, str(tmp_path), out).collect()}
    assert report["cycle_survey", "comments"] == (3, 2, 6) and report["cycle_survey", "regular_cycle"] == (3, 2, 6)
    assert report["resting_heart_rate", "value"] == (2, 1, None) and report["resting_heart_rate", "day_in_study"] == (2, 1, None)
    assert len(report) == 9 and spark.read.parquet(f"{out}/absent").count() == 10


def test_timestamps_keep_microseconds(spark, tmp_path):
    (tmp_path / "glucose_readings.csv").write_text("id,day_in_study,reading_time,glucose_value,synced_at\n1,1,2023-01-02 03:04:05.000006,5.1,2023-01-02T03:04:05\n")
    convert_exports(spark, str(tmp_path), str(tmp_path / "parquet"))
    row = spark.read.parquet(str(tmp_path / "parquet" / "glucose_readings.parquet")).first()
    assert (row.reading_time, row.synced_at) == (datetime(2023, 1, 2, 3, 4, 5, 6), datetime(2023, 1, 2, 3, 4, 5))
