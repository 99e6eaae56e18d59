"""Cycles, missing days, sleep and glucose trends on hand-worked cases.

All readings and answers are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from panelspark.functions import minutes_since_noon
from panelspark.operators import cycles as cyc
from panelspark.plans import adherence, physiology
from panelspark.plans import cycles as cycle_jobs
from panelspark.sources import STUDY_SCHEMAS

REPORTS = "id long, day_in_study int, cycle_day int, lh double"


def starts(spark, rows):
    found = cyc.with_cycles(spark.createDataFrame(rows, REPORTS))
    return {(r.id, r.day_in_study): r.cycle_start for r in found.collect()}


def test_first_cycle_may_start_before_the_study_and_gaps_stay_in_their_cycle(spark):
    rows = [(1, 1, 10, None), (1, 2, 11, None), (1, 15, 24, None), (1, 20, 1, None), (1, 40, 21, None), (2, 3, 3, None)]
    assert starts(spark, rows) == {(1, 1): -8, (1, 2): -8, (1, 15): -8, (1, 20): 20, (1, 40): 20, (2, 3): 1}


def test_wrong_cycle_days_do_not_open_a_cycle(spark):
    # Day 6 is reported as cycle day 4 (start 3, not after day 5); days 7 and 8 lack a usable cycle day.
    rows = [(1, 5, 5, None), (1, 6, 4, None), (1, 7, None, None), (1, 8, 0, None), (1, 9, 9, None)]
    assert starts(spark, rows) == {(1, 5): 1, (1, 6): 1, (1, 9): 1}


def test_peaks_take_the_earliest_day_and_lengths_need_a_following_cycle(spark):
    rows = [(1, 1, 1, 2.0), (1, 12, 12, 9.0), (1, 14, 14, 9.0), (1, 29, 1, None), (1, 60, 2, 4.0), (2, 1, 20, None)]
    cycles = cyc.with_cycles(spark.createDataFrame(rows, REPORTS))
    peaks = {(r.id, r.cycle_start): tuple(r)[2:] for r in cyc.cycle_peaks(cycles, "lh").collect()}
    assert peaks == {(1, 1): (3, 12, 12, 9.0, True), (1, 59): (1, 60, 2, 4.0, False)}
    lengths = {r.id: tuple(r)[1:] for r in cyc.cycle_lengths(cycles).collect()}
    assert lengths == {1: (3, 28, 30, 29.0), 2: (1, None, None, None)}


def test_a_day_near_two_events_counts_twice(spark):
    daily = spark.createDataFrame([(1, 10, 1.0), (1, 15, 2.0), (1, 40, 3.0), (2, 10, 4.0)], "id long, day_in_study int, v double")
    events = spark.createDataFrame([(1, 12), (1, 17)], "id long, peak int")
    near = cyc.around_events(daily, events, "peak", 5)
    assert sorted((r.day_in_study, r.day_offset) for r in near.collect()) == [(10, -2), (15, -2), (15, 3)]
    assert {r.id: r.v for r in cyc.deviations(daily, "v").where("day_in_study = 10").collect()} == {1: -1.0, 2: 0.0}


def test_gap_days_and_days_with_data_add_up_to_the_span(spark):
    present = [("a", 1, 2), ("a", 1, 2), ("a", 1, 3), ("a", 1, 6), ("b", 1, 9), ("a", 2, 1), ("a", 2, -3), ("b", 3, 0)]
    table = spark.createDataFrame(present, "source string, id long, day_in_study int")
    gaps = [tuple(r) for r in adherence.missing_runs(table, ("a", "b", "c")).collect()]
    assert sorted(gaps) == [("a", 1, 1, 1, 1), ("a", 1, 4, 5, 2), ("a", 1, 7, 9, 3), ("b", 1, 1, 8, 8), ("b", 2, 1, 1, 1), ("c", 1, 1, 9, 9), ("c", 2, 1, 1, 1)]
    for source, entity, span in (("a", 1, 9), ("b", 1, 9), ("c", 1, 9), ("a", 2, 1)):
        days = {day for s, i, day in present if (s, i) == (source, entity) and day >= 1}
        assert len(days) + sum(gap[4] for gap in gaps if gap[:2] == (source, entity)) == span


@pytest.fixture
def study(tmp_path):
    """Write study tables from rows of some of their columns, and return their folder."""

    def write(spark, name, columns, rows):
        schema = STUDY_SCHEMAS[name]
        filled = [tuple(dict(zip(columns, row, strict=True)).get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(filled, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_sleep_around_midnight_is_regular(spark, study):
    nights = [datetime(2023, 1, 2, 23, 50), datetime(2023, 1, 4, 0, 10), datetime(2023, 1, 4, 14, 0)]
    rows = [(1, nights[0], 8 * 3600000, "True"), (1, nights[1], 7 * 3600000, "True"), (1, nights[2], 3600000, "true"), (2, nights[0], 1, "True"), (3, nights[0], 1, None)]
    rows += [(4, start + timedelta(days=9), duration, main) for entity, start, duration, main in rows if entity == 1]
    folder = study(spark, "sleep_episodes", ("id", "start_time", "duration", "mainsleep"), rows)
    found = {r.id: r for r in adherence.sleep_regularity(spark, folder).collect()}
    assert found[1].nights == 2 and found[1].start_std_minutes == pytest.approx(20 / 2**0.5) and found[1].duration_std_minutes == pytest.approx(60 / 2**0.5)
    assert tuple(found[4])[1:] == tuple(found[1])[1:]
    assert tuple(found[2]) == (2, 1, None, None) and 3 not in found


def test_minutes_since_noon(spark):
    times = [datetime(2023, 1, 1, 12), datetime(2023, 1, 1, 11, 59, 30), datetime(2023, 1, 2, 0, 0, 0, 600000)]
    found = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(minutes_since_noon("t")).collect()
    assert [r[0] for r in found] == pytest.approx([0, 1439.5, 720.01])


def test_glucose_trend_counts_calendar_days_and_ignores_later_ones(spark, study, tmp_path):
    days = {1: [5.0, 7.0], 2: [6.0], 7: [4.0, 8.0], 8: [5.0, 5.0], 30: [9.0, 1.0]}
    rows = [(1, day, value) for day, values in days.items() for value in values]
    folder = study(spark, "glucose_readings", ("id", "day_in_study", "glucose_value"), rows)
    found = {r.day_in_study: r for r in adherence.glucose_daily_variability_windowed(spark, folder).collect()}
    cv = {1: 2**0.5 / 7, 7: 8**0.5 / 7, 8: 0.0}
    assert found[2].glucose_cv is None and found[2].cv_days == 1 and found[2].cv_rolling_std == 0
    assert found[7].cv_days == 2 and found[7].cv_rolling_mean == pytest.approx((cv[1] + cv[7]) / 2)
    assert found[8].cv_days == 2 and found[8].cv_rolling_mean == pytest.approx((cv[7] + cv[8]) / 2)
    assert found[30].cv_days == 1


def at(hour, minute=0, shift=timedelta(0)):
    return datetime(2023, 1, 2) + timedelta(hours=hour, minutes=minute) + shift


@pytest.mark.parametrize("shift", [timedelta(0), timedelta(days=83, hours=7, minutes=31)])
def test_readings_belong_to_every_sleep_they_fall_into(spark, study, shift):
    sleeps = [(1, 7, 1, at(22, 30, shift), at(30, 0, shift)), (2, 7, 2, at(29, 0, shift), at(31, 0, shift)), (3, 7, 3, None, at(31, 0, shift)), (4, 8, 1, at(31, 0, shift), at(22, 0, shift))]
    study(spark, "sleep_episodes", ("log_id", "id", "sleep_start_day_in_study", "start_time", "end_time"), sleeps)
    study(spark, "hrv_details", ("id", "reading_time", "rmssd"), [(7, at(22, 30, shift), 10.0), (7, at(25, 0, shift), float("nan")), (8, at(25, 0, shift), 99.0)])
    glucose = [(7, at(22, 29, shift), 9.0), (7, at(29, 30, shift), 5.0), (7, at(29, 30, shift), 5.0), (7, at(30, 0, shift), 7.0), (8, at(25, 0, shift), 1.0)]
    folder = study(spark, "glucose_readings", ("id", "reading_time", "glucose_value"), glucose)
    found = {r.log_id: (r.rmssd_count, r.rmssd_mean, r.glucose_count, r.glucose_mean, r.glucose_max) for r in physiology.overnight_physiology(spark, folder).collect()}
    assert found == {1: (1, 10.0, 1, 5.0, 5.0), 2: (0, None, 2, 6.0, 7.0), 3: (0, None, 0, None, None), 4: (0, None, 0, None, None)}


def test_workouts_need_glucose_on_both_sides(spark, study):
    minute = 60_000
    workouts = [(1, 7, 5, at(10), 30 * minute, "Run"), (2, 7, 6, at(34), 30 * minute, "Run"), (3, 7, 9, at(12), None, "Swim")]
    study(spark, "exercise_sessions", ("log_id", "id", "start_day_in_study", "start_time", "duration", "activity_name"), workouts)
    study(spark, "daily_reports", ("id", "day_in_study", "cycle_day", "submitted_at"), [(7, 5, 14, at(20)), (7, 5, 15, at(21))])
    glucose = [(7, at(8, 59), 1.0), (7, at(9), 6.0), (7, at(10), 2.0), (7, at(10, 30), 5.0), (7, at(12, 29), 4.0), (7, at(12, 30), 1.0), (7, at(33, 30), 6.0)]
    folder = study(spark, "glucose_readings", ("id", "reading_time", "glucose_value"), glucose)
    assert [tuple(r) for r in physiology.exercise_glucose_response(spark, folder).collect()] == [("Run", "luteal", 1, 1, 6.0, 4.5, 4.0)]


def test_symptoms_count_by_their_distance_from_cycle_starts(spark, study):
    # Cycles start on days 1 and 12, so days 5 to 10 lie both before one start and after the other.
    days = [(1, 1, "High"), (4, 4, "Low"), (7, None, "5"), (11, 11, "1"), (12, 1, "5"), (14, 3, "5"), (15, 4, "odd"), (22, 11, "5")]
    rows = [(7, day, cycle_day, answer, at(24 * day)) for day, cycle_day, answer in days]
    folder = study(spark, "daily_reports", ("id", "day_in_study", "cycle_day", "cramps", "submitted_at"), rows)
    assert [tuple(r) for r in cycle_jobs.premenstrual_symptoms(spark, folder).collect()] == [(7, "cramps", 2, 3.0, 2, 3.5)]
