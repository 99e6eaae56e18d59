"""The end-to-end model jobs with few trees: who is scored, what is written, what fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from panelspark.sources import read_csv
from panelspark.sources.schemas import STUDY_SCHEMAS


def test_large_sensor_file_is_read_in_parallel_and_text_keeps_its_line_breaks(spark, tmp_path):
    # Made-up readings.
    sensor = tmp_path / "resting_heart_rate.csv"
    sensor.write_text("id,day_in_study,value,error\n" + "".join(f"{i % 50},{i},61.5,0.5\n" for i in range(400_000)))
    read = read_csv(spark, str(sensor), STUDY_SCHEMAS["resting_heart_rate"])
    assert read.count() == 400_000 and read.rdd.getNumPartitions() > 1
    survey = tmp_path / "cycle_survey.csv"
    survey.write_text('response_id,participant_id,regular_cycle,answered_day,comments\n1,7,yes,3,"two\nlines"\n')
    row = read_csv(spark, str(survey), STUDY_SCHEMAS["cycle_survey"]).where(F.col("response_id") == 1).collect()
    assert [r["comments"] for r in row] == ["two\nlines"]
