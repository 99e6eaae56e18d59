"""Readings that fall into time spans, such as sleeps or the hours around workouts.

Spans and readings meet on the participant and the clock hour, which makes the
range join an equi join: a participant with a large share of all readings is
spread over the hours, and a reading is only compared with spans that touch its
hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.study import ENTITY

HOUR = "_hour"
# A task takes up to 600 bytes of memory for each reading that it sorts out and joins.
TASK_READINGS = 1_000_000


def clock_hour(time: str | Column) -> Column:
    """Number of the clock hour since 1970, read off the local date and time."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def distinct_readings(readings: DataFrame, time: str, entity: str = ENTITY) -> DataFrame:
    """Exact repeated rows once, partitioned as ``readings_within`` joins them; adds the clock hour.

    Tables with more than ``TASK_READINGS`` for each shuffle partition get more
    partitions, so that a task's memory doesn't grow with the table.
    """
    needed = -(-readings.count() // TASK_READINGS)
    more = [needed] if needed > int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return readings.withColumn(HOUR, clock_hour(time)).repartition(*more, entity, HOUR).dropDuplicates()


def readings_within(spans: DataFrame, readings: DataFrame, start: str, end: str, time: str, entity: str = ENTITY) -> DataFrame:
    """Every pair of a span and a reading of the same entity with ``start <= time < end``.

    ``readings`` come from ``distinct_readings``. A reading in several spans
    appears once for each. Spans without a start or end, and those that end
    before they start, hold nothing.
    """
    hours = F.explode(F.sequence(clock_hour(start), clock_hour(end)))
    touched = spans.where(F.col(start) < F.col(end)).withColumn(HOUR, hours)
    inside = (F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))
    return touched.join(readings, [entity, HOUR]).where(inside).drop(HOUR)
