"""Reductions of high-frequency and episode sources to one row per key.

All are hash aggregates: Spark combines each input partition before the
shuffle, so a participant or day holding a large share of the readings is
reduced where the readings are and sends one partial row per partition. The
statistics are the built-in algebraic ones (count, sum, mean, sample deviation,
min, max), which merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.study import DAY, ENTITY

STAT_FUNCS = {
    "mean": lambda c: F.avg(c),
    "std": lambda c: F.stddev_samp(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
}


def align_day(df: DataFrame, day_col: str, day: str = DAY) -> DataFrame:
    """Rename an episode source's start-day column to the panel's day column."""
    if day_col == day or day_col not in df.columns:
        return df
    return df.withColumnRenamed(day_col, day)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Sequence[str]],
    names: Mapping[tuple[str, str], str] | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``stats`` per column.

    ``stats`` maps a column to statistic names (mean, std, min, max, sum,
    count); the output column is ``names[(col, stat)]`` if given, else
    ``<prefix or col>_<stat>``. ``std`` is the sample deviation, null below
    two values.
    """
    names = dict(names or {})
    aggs: list[Column] = []
    for c, wanted in stats.items():
        for s in wanted:
            alias = names.get((c, s), f"{prefix or c}_{s}")
            aggs.append(STAT_FUNCS[s](F.col(c)).alias(alias))
    return df.groupBy(*keys).agg(*aggs)


def daily_stats(
    df: DataFrame,
    value: str,
    prefix: str,
    stats: Sequence[str] = ("mean", "std", "min", "max"),
    keys: Sequence[str] = (ENTITY, DAY),
) -> DataFrame:
    """``<prefix>_mean/_std/_min/_max`` of one measure per entity-day."""
    return summarize(df, keys, {value: stats}, prefix=prefix)


def daily_total(df: DataFrame, value: str, alias: str, keys: Sequence[str] = (ENTITY, DAY)) -> DataFrame:
    """Sum per entity-day; a day whose values are all null sums to 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(alias))


def daily_hrv(df: DataFrame, keys: Sequence[str] = (ENTITY, DAY)) -> DataFrame:
    """Daily heart-rate variability: rmssd mean and deviation, band means."""
    return df.groupBy(*keys).agg(
        F.avg("rmssd").alias("hrv_rmssd_mean"),
        F.stddev_samp("rmssd").alias("hrv_rmssd_std"),
        F.avg("low_frequency").alias("hrv_low_freq"),
        F.avg("high_frequency").alias("hrv_high_freq"),
    )


def daily_glucose(df: DataFrame, keys: Sequence[str] = (ENTITY, DAY)) -> DataFrame:
    """Daily glucose mean, sample deviation, minimum and maximum."""
    return daily_stats(df, "glucose_value", "glucose", keys=keys)


def glucose_variability(df: DataFrame, keys: Sequence[str] = (ENTITY, DAY)) -> DataFrame:
    """Daily glucose mean, deviation and ``cv = std / (mean + 1)``."""
    out = df.groupBy(*keys).agg(
        F.avg("glucose_value").alias("glucose_mean"),
        F.stddev_samp("glucose_value").alias("glucose_std"),
    )
    return out.withColumn("glucose_cv", F.try_divide(F.col("glucose_std"), F.col("glucose_mean") + F.lit(1.0)))


def main_sleep_flag(c: str | Column = "mainsleep") -> Column:
    """True for a main-sleep log: ``True`` or ``true`` after trimming."""
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(v.isin("True", "true"), F.lit(False))


def daily_sleep(
    sleep: DataFrame,
    day_col: str = "sleep_start_day_in_study",
    main: Column | None = None,
) -> DataFrame:
    """One row per participant and start day, main sleep apart from naps.

    The main episode is the main-sleep log with the most minutes asleep (ties:
    smaller ``log_id``); its minutes asleep, efficiency and minutes to fall
    asleep are reported. Naps are every other log; their minutes asleep are
    summed (0 without naps).
    """
    is_main = main if main is not None else main_sleep_flag()
    s = sleep.withColumn("_main", is_main)
    ranked = F.struct(
        F.col("minutesasleep").alias("m"),
        (-F.col("log_id")).alias("neg_log"),
    )
    best = F.struct(
        F.col("minutesasleep").alias("main_minutes_asleep"),
        F.col("efficiency").alias("main_efficiency"),
        F.col("minutestofallasleep").alias("main_minutes_to_fall_asleep"),
    )
    out = s.groupBy(F.col(ENTITY), F.col(day_col).alias(DAY)).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.max_by(F.when(F.col("_main"), best), F.when(F.col("_main"), ranked)).alias("_best"),
        F.coalesce(F.sum(F.when(~F.col("_main"), F.col("minutesasleep"))), F.lit(0)).cast("long").alias("nap_minutes"),
        F.sum("minutesasleep").cast("long").alias("total_minutes_asleep"),
    )
    return out.select(
        ENTITY,
        DAY,
        "episodes",
        "_best.main_minutes_asleep",
        "_best.main_efficiency",
        "_best.main_minutes_to_fall_asleep",
        "nap_minutes",
        "total_minutes_asleep",
    )


def longest_episode(
    sleep: DataFrame,
    columns: Sequence[str],
    day_col: str = "sleep_start_day_in_study",
    where: Column | None = None,
) -> DataFrame:
    """Per participant and start day, ``columns`` of the episode with the most
    minutes asleep (ties: smaller ``log_id``), optionally among ``where`` rows."""
    s = sleep if where is None else sleep.where(where)
    ranked = F.struct(F.col("minutesasleep"), (-F.col("log_id")))
    picked = F.struct(*[F.col(c) for c in columns])
    out = s.groupBy(F.col(ENTITY), F.col(day_col).alias(DAY)).agg(F.max_by(picked, ranked).alias("_p"))
    return out.select(ENTITY, DAY, *[F.col(f"_p.{c}").alias(c) for c in columns])


def daily_exercise(sessions: DataFrame, day_col: str = "start_day_in_study") -> DataFrame:
    """Workouts per participant and start day.

    Session count, total minutes, calories, the duration-weighted mean heart
    rate over sessions that report one, and the sorted distinct activities.
    """
    hr = F.col("averageheartrate").cast("double")
    dur = F.col("duration").cast("double")
    weighted = F.sum(F.when(hr.isNotNull(), hr * dur))
    weight = F.sum(F.when(hr.isNotNull(), dur))
    return sessions.groupBy(F.col(ENTITY), F.col(day_col).alias(DAY)).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(dur) / F.lit(60000.0)).alias("exercise_minutes"),
        F.sum("calories").cast("long").alias("calories"),
        F.try_divide(weighted, weight).alias("avg_heart_rate"),
        F.array_sort(F.collect_set("activity_name")).alias("activities"),
    )


def entity_summary(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    entity: str = ENTITY,
    exclude: Iterable[str] = (DAY,),
    stats: Sequence[str] = ("mean", "std", "min", "max"),
) -> DataFrame:
    """``<c>_mean/_std/_min/_max`` per entity for each numeric column.

    With ``columns`` unset, every numeric column other than the entity and
    ``exclude`` (the day column by default, which is not a measurement) is
    summarised. Without any such column the result is the distinct entities.
    """
    from pyspark.sql.types import NumericType

    skip = {entity, *exclude}
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
    columns = list(columns)
    if not columns:
        return df.select(entity).distinct()
    return summarize(df, [entity], {c: stats for c in columns})
