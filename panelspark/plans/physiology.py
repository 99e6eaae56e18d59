"""Sensor readings during sleep and around workouts, by the clock instead of by study day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.current import current_report_columns
from panelspark.operators.intervals import distinct_readings, readings_within
from panelspark.sources import StudyTables
from panelspark.study import DAY, ENTITY, KEY, SPINE

HRV_MEASURES = ("rmssd", "low_frequency", "high_frequency")
MINUTES_BEFORE = 60
MINUTES_AFTER = 120
# Last cycle day that counts as follicular.
FOLLICULAR_DAYS = 14


def overnight_physiology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate variability and glucose during each sleep episode, naps included.

    Readings belong to an episode by their time alone, so a night is not split
    at midnight. Overlapping episodes share their readings; an episode without
    readings has counts of 0 and no means.
    """
    tables = StudyTables(spark, data_dir)
    episodes = tables["sleep_episodes"].select("log_id", ENTITY, "sleep_start_day_in_study", "start_time", "end_time")
    hrv, glucose = (distinct_readings(tables[name], "reading_time") for name in ("hrv_details", "glucose_readings"))
    spans = episodes.select("log_id", ENTITY, "start_time", "end_time")
    in_hrv, in_glucose = (readings_within(spans, source, "start_time", "end_time", "reading_time") for source in (hrv, glucose))
    value = F.col("glucose_value")
    nightly_hrv = in_hrv.groupBy("log_id").agg(F.count("rmssd").alias("rmssd_count"), *(F.avg(name).alias(f"{name}_mean") for name in HRV_MEASURES))
    nightly_glucose = in_glucose.groupBy("log_id").agg(
        F.count(value).alias("glucose_count"), F.avg(value).alias("glucose_mean"), F.min(value).alias("glucose_min"), F.max(value).alias("glucose_max")
    )
    return (
        episodes.drop("start_time", "end_time")
        .join(nightly_hrv, "log_id", "left")
        .join(nightly_glucose, "log_id", "left")
        .fillna(0, ["rmssd_count", "glucose_count"])
    )


def exercise_glucose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose in the hour before workouts and the two hours after them, per activity and cycle phase.

    Only workouts with a reading on both sides count, each with its own means.
    The phase follows the cycle day reported for the day of the workout:
    ``follicular`` up to day 14, ``luteal`` later, ``unknown`` without one.
    """
    tables = StudyTables(spark, data_dir)
    start = F.col("start_time")
    end = start + F.make_dt_interval(secs=(F.col("duration") / 1000).cast("decimal(18,6)"))
    sides = F.array(
        F.struct(F.lit(False).alias("after"), (start - F.make_dt_interval(mins=F.lit(MINUTES_BEFORE))).alias("from"), start.alias("to")),
        F.struct(F.lit(True).alias("after"), end.alias("from"), (end + F.make_dt_interval(mins=F.lit(MINUTES_AFTER))).alias("to")),
    )
    workouts = tables["exercise_sessions"].select("log_id", ENTITY, F.col("start_day_in_study").alias(DAY), "activity_name", F.inline(sides))
    glucose = distinct_readings(tables["glucose_readings"].where("glucose_value is not null"), "reading_time").drop(DAY)
    before, after = (F.when(F.col("after") == side, F.col("glucose_value")) for side in (False, True))
    responses = (
        readings_within(workouts, glucose, "from", "to", "reading_time")
        .groupBy("log_id", *KEY, "activity_name")
        .agg(F.avg(before).alias("before"), F.avg(after).alias("after"), F.min(after).alias("lowest"))
        .where("before is not null and after is not null")
    )
    cycle_days = current_report_columns(tables[SPINE], ["cycle_day"])
    phase = F.when(F.col("cycle_day") <= FOLLICULAR_DAYS, "follicular").when(F.col("cycle_day") > FOLLICULAR_DAYS, "luteal").otherwise("unknown")
    return (
        responses.join(cycle_days, list(KEY), "left")
        .groupBy("activity_name", phase.alias("phase"))
        .agg(
            F.count(F.lit(1)).alias("workouts"),
            F.count_distinct(ENTITY).alias("participants"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
            F.min("lowest").alias("lowest_after"),
        )
    )
