"""Jobs on menstrual cycles: hormone peaks, claimed regularity, and sensors around ovulation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import encode_symptom, parse_entity_ref
from panelspark.operators import cycles as cyc
from panelspark.operators.current import current_report_columns
from panelspark.operators.daily import align_day
from panelspark.operators.joins import distinct_rows
from panelspark.sources import StudyTables
from panelspark.study import DAY, ENTITY, KEY, SPINE, SYMPTOMS

PROFILE_DAYS = 10

# Days from a cycle's start: the week before it, and its days 4 to 10.
PREMENSTRUAL_OFFSETS = range(-7, 0)
POSTMENSTRUAL_OFFSETS = range(3, 10)

# Sensor measures followed around the peak: source, day column, raw column, name.
PEAK_MEASURES = (
    ("computed_temperature", "sleep_start_day_in_study", "nightly_temperature", "nightly_temperature"),
    ("resting_heart_rate", "day_in_study", "value", "resting_hr"),
    ("hrv_details", "day_in_study", "rmssd", "rmssd"),
    ("glucose_readings", "day_in_study", "glucose_value", "glucose_value"),
)


def _report_cycles(tables: StudyTables) -> DataFrame:
    return cyc.with_cycles(current_report_columns(tables[SPINE], ["lh", "cycle_day"]))


def hormone_phase_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant and cycle, the day of the luteinising-hormone peak and whether it falls on cycle days 12 to 16.

    Cycles without a reading are left out; incomplete first and last cycles stay.
    """
    return cyc.cycle_peaks(_report_cycles(StudyTables(spark, data_dir)), "lh")


def cycle_regularity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle lengths found in the reports beside the regularity that participants claimed.

    ``claimed_regular`` is true if any survey answer of the participant is
    exactly ``yes``, false if none is, and null without an answer. Answers
    whose typed participant id is no whole number belong to nobody.
    """
    tables = StudyTables(spark, data_dir)
    survey = tables["cycle_survey"].select(parse_entity_ref("participant_id").alias(ENTITY), F.coalesce(F.col("regular_cycle") == "yes", F.lit(False)).alias("yes"))
    claims = survey.where(F.col(ENTITY) >= 0).groupBy(ENTITY).agg(F.max("yes").alias("claimed_regular"))
    return cyc.cycle_lengths(_report_cycles(tables)).join(claims, ENTITY, "left")


def ovulation_sensor_profile(spark: SparkSession, data_dir: str, days: int = PROFILE_DAYS) -> DataFrame:
    """Mean course of temperature, resting heart rate, heart-rate variability and glucose around the hormone peak.

    Only peaks on cycle days 12 to 16 count. Each measure is a daily mean less
    the participant's own mean, so participants with different levels can be
    averaged. Exact repeats count once; a heart rate of 0 is missing.
    """
    tables = StudyTables(spark, data_dir)
    peaks = cyc.cycle_peaks(_report_cycles(tables), "lh").where("in_ovulation_phase")

    def profile(source: str, day: str, column: str, name: str) -> DataFrame:
        value = F.when(F.col(column) != 0, F.col(column)) if name == "resting_hr" else F.col(column)
        daily = distinct_rows(align_day(tables[source], day), KEY).groupBy(*KEY).agg(F.avg(value).alias("_v"))
        near = cyc.around_events(cyc.deviations(daily, "_v"), peaks, "peak_day", days)
        return near.groupBy(F.lit(name).alias("measure"), "day_offset").agg(
            F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean_deviation"), F.stddev_samp("_v").alias("std_deviation")
        )

    return reduce(DataFrame.unionByName, [profile(*measure) for measure in PEAK_MEASURES])


def premenstrual_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's symptoms in the week before menstruation beside those on cycle days 4 to 10.

    A report counts by its distance from any of the participant's cycle
    starts, whatever cycle day it states itself; between two starts close
    together it may count on both sides.
    """
    tables = StudyTables(spark, data_dir)
    reports = current_report_columns(tables[SPINE], ["cycle_day", *SYMPTOMS])
    starts = cyc.with_cycles(reports.select(*KEY, "cycle_day")).select(ENTITY, "cycle_start").distinct()
    offset = F.explode(F.array(*map(F.lit, (*PREMENSTRUAL_OFFSETS, *POSTMENSTRUAL_OFFSETS))))
    days = (
        starts.select(ENTITY, "cycle_start", offset.alias("_offset"))
        .groupBy(ENTITY, (F.col("cycle_start") + F.col("_offset")).alias(DAY))
        .agg(F.max(F.col("_offset") < 0).alias("_before"), F.max(F.col("_offset") > 0).alias("_after"))
    )
    scores = reports.select(*KEY, *(encode_symptom(name).alias(name) for name in SYMPTOMS)).join(days, list(KEY))
    answers = scores.unpivot([ENTITY, "_before", "_after"], list(SYMPTOMS), "symptom", "_score").where("_score is not null")
    before, after = F.when(F.col("_before"), F.col("_score")), F.when(F.col("_after"), F.col("_score"))
    return answers.groupBy(ENTITY, "symptom").agg(
        F.count(before).alias("before_days"), F.avg(before).alias("before_mean"), F.count(after).alias("after_days"), F.avg(after).alias("after_mean")
    )
