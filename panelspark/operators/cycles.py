"""Menstrual cycles cut out of daily reports by the reported cycle day.

A report on study day ``d`` with cycle day ``c`` implies that its cycle began
on day ``d - c + 1``. Reported cycle days contain slips, so a new cycle only
begins where the implied start lies after the participant's previous report;
a smaller jump is taken as a miscount within the same cycle.

Reports hold one row per participant and day, so a participant's window is
bounded by the length of the study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.study import DAY, ENTITY

OVULATION_DAYS = (12, 16)


def with_cycles(reports: DataFrame, entity: str = ENTITY, day: str = DAY, cycle_day: str = "cycle_day") -> DataFrame:
    """Add ``cycle_start``, the start implied by the report that opened the cycle (may be below 1).

    Reports whose cycle day is null or below 1 are dropped. The first report of
    a participant always opens a cycle.
    """
    in_order = Window.partitionBy(entity).orderBy(day)
    implied = (F.col(day) - F.col(cycle_day) + 1).cast("long")
    previous = F.lag(day).over(in_order)
    marked = reports.where(F.col(cycle_day) >= 1).withColumn("_opened", F.when(previous.isNull() | (implied > previous), implied))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("cycle_start", F.last("_opened", ignorenulls=True).over(so_far)).drop("_opened")


def cycle_peaks(cycles: DataFrame, value: str, entity: str = ENTITY, day: str = DAY, cycle_day: str = "cycle_day") -> DataFrame:
    """Per cycle with any ``value``: number of readings and the earliest day with the highest one.

    Returns ``entity``, ``cycle_start``, ``readings``, ``peak_day``,
    ``peak_cycle_day``, ``peak_<value>`` and ``in_ovulation_phase``.
    """
    ranked = F.struct(F.col(value), -F.col(day), F.col(cycle_day).alias("at"))
    peaks = cycles.where(F.col(value).isNotNull()).groupBy(entity, "cycle_start").agg(F.count(value).alias("readings"), F.max(ranked).alias("_peak"))
    return peaks.select(
        entity,
        "cycle_start",
        "readings",
        (-F.col("_peak.col2")).cast("int").alias("peak_day"),
        F.col("_peak.at").alias("peak_cycle_day"),
        F.col(f"_peak.{value}").alias(f"peak_{value}"),
        F.col("_peak.at").between(*OVULATION_DAYS).alias("in_ovulation_phase"),
    )


def cycle_lengths(cycles: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per participant: cycles opened, and the shortest, longest and mean length.

    A cycle's length is the distance to the next start, so the last cycle has none.
    """
    starts = cycles.select(entity, "cycle_start").distinct()
    following = F.lead("cycle_start").over(Window.partitionBy(entity).orderBy("cycle_start"))
    return (
        starts.withColumn("_length", following - F.col("cycle_start"))
        .groupBy(entity)
        .agg(F.count(F.lit(1)).alias("cycles"), F.min("_length").alias("shortest"), F.max("_length").alias("longest"), F.avg("_length").alias("mean_length"))
    )


def deviations(daily: DataFrame, value: str, entity: str = ENTITY) -> DataFrame:
    """Replace ``value`` of a daily table by its distance from the entity's mean over all its days."""
    measured = daily.where(F.col(value).isNotNull())
    return measured.withColumn(value, F.col(value) - F.avg(value).over(Window.partitionBy(entity)))


def around_events(daily: DataFrame, events: DataFrame, event_day: str, reach: int, entity: str = ENTITY, day: str = DAY) -> DataFrame:
    """Daily rows within ``reach`` days of an event, with ``day_offset`` (day minus event day).

    Each event is spread over the days it reaches, which makes this an equi
    join by entity and day; a day near two events appears once for each.
    """
    reached = events.select(entity, F.col(event_day), F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("day_offset"))
    return daily.join(reached.select(entity, (F.col(event_day) + F.col("day_offset")).alias(day), "day_offset"), [entity, day])
