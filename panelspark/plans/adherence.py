"""Wear and reporting habits: missing days, sleep regularity and glucose trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import minutes_since_noon
from panelspark.operators.daily import glucose_variability
from panelspark.sources import StudyTables
from panelspark.study import DAY, ENTITY, EPISODE_DAY

DAILY_SOURCES = (
    "daily_reports",
    "resting_heart_rate",
    "stress_scores",
    "active_minutes",
    "sleep_episodes",
    "computed_temperature",
    "glucose_readings",
    "hrv_details",
    "step_counts",
)


def missing_runs(present: DataFrame, sources: tuple[str, ...], entity: str = ENTITY, day: str = DAY) -> DataFrame:
    """Longest runs of days without data, per source and entity.

    ``present`` holds ``source``, ``entity`` and ``day``, one row for each day
    with data. An entity's span runs from day 1 to its last day in any source;
    days below 1 are ignored. Markers on both sides of the span make the gaps
    at its ends, and sources without any data, ordinary cases: a gap is where
    two neighbouring days are further than one day apart.
    """
    days = present.where(F.col(day) >= 1).select("source", entity, day).distinct()
    spans = days.groupBy(entity).agg(F.max(day).alias("_last"))
    edges = spans.select(F.explode(F.array(*map(F.lit, sources))).alias("source"), entity, F.explode(F.array(F.lit(0), F.col("_last") + 1)).alias(day))
    following = F.lead(day).over(Window.partitionBy("source", entity).orderBy(day))
    runs = days.unionByName(edges).withColumn("_next", following).where(F.col("_next") - F.col(day) > 1)
    return runs.select(
        "source",
        entity,
        (F.col(day) + 1).cast("int").alias("gap_start"),
        (F.col("_next") - 1).cast("int").alias("gap_end"),
        (F.col("_next") - F.col(day) - 1).cast("long").alias("days"),
    )


def adherence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of days on which a participant delivered no data, per source.

    Any row counts as data, whatever its values. Episodes count for the day
    on which they start.
    """
    tables = StudyTables(spark, data_dir)
    days = [tables[name].select(F.lit(name).alias("source"), ENTITY, F.col(EPISODE_DAY.get(name, DAY)).alias(DAY)) for name in DAILY_SOURCES]
    return missing_runs(reduce(DataFrame.unionByName, days), DAILY_SOURCES)


def glucose_daily_variability_windowed(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Daily glucose variability and its trend over the last ``window_days`` calendar days.

    Days without a variability (fewer than two readings) and days without any
    reading are neither filled nor replaced by earlier ones.
    """
    daily = glucose_variability(StudyTables(spark, data_dir)["glucose_readings"])
    recent = Window.partitionBy(ENTITY).orderBy(DAY).rangeBetween(1 - window_days, 0)
    cv = F.col("glucose_cv")
    return daily.select(
        ENTITY,
        DAY,
        "glucose_cv",
        F.count(cv).over(recent).alias("cv_days"),
        F.avg(cv).over(recent).alias("cv_rolling_mean"),
        F.coalesce(F.stddev_samp(cv).over(recent), F.lit(0.0)).alias("cv_rolling_std"),
    )


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of main-sleep start times and durations per participant, in minutes.

    Start times are measured from the noon before, so that nights on both
    sides of midnight lie close together. Main sleeps are those flagged exactly
    ``True``; with a single one both spreads are null.
    """
    nights = StudyTables(spark, data_dir)["sleep_episodes"].where("mainsleep = 'True'")
    return nights.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("nights"),
        F.stddev_samp(minutes_since_noon("start_time")).alias("start_std_minutes"),
        F.stddev_samp(F.col("duration") / 60000.0).alias("duration_std_minutes"),
    )
