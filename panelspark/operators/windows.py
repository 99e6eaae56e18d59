"""Per-entity time-series features over an ordered panel.

Every feature here is a window function over ``partitionBy(entity)`` ordered by
the time column (plus optional tiebreak columns). All features of one call
share that window specification, so Spark plans a single exchange and a single
sort for the whole set. Frames count rows, not days: gaps in the series are not
filled.

Partitioning by entity is bounded when the panel has one row per entity and
day: an entity's partition holds at most one row per study day, whatever the
size of the study.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.study import DAY, ENTITY, MENSTRUAL_PHRASES

TREND_KINDS = ("rolling_mean", "rolling_std", "personal_mean", "deviation", "daily_change", "cumulative")


def entity_window(entity: str = ENTITY, time: str = DAY, tiebreak: Sequence[str] = ()) -> WindowSpec:
    """Rows of one entity in time order."""
    return Window.partitionBy(entity).orderBy(time, *tiebreak)


def _whole(entity: str) -> WindowSpec:
    return Window.partitionBy(entity)


def baseline_normalize(
    df: DataFrame,
    targets: Iterable[str],
    entity: str = ENTITY,
    time: str = DAY,
    baseline_rows: int = 3,
    suffix: str = "_normalized",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Divide each target by the entity's baseline.

    The baseline is the mean of the non-null values among the entity's first
    ``baseline_rows`` rows (a null row uses up a place). The ratio is null for
    all the entity's rows unless the baseline is positive.
    """
    w = entity_window(entity, time, tiebreak)
    rn = F.row_number().over(w)
    out = df.withColumn("_rn", rn)
    whole = _whole(entity)
    cols = {}
    for t in targets:
        b = F.avg(F.when(F.col("_rn") <= baseline_rows, F.col(t))).over(whole)
        cols[f"{t}{suffix}"] = F.when(b > 0, F.col(t) / b)
    return out.withColumns(cols).drop("_rn")


def phase_baseline_normalize(
    df: DataFrame,
    targets: Iterable[str],
    phase: str = "phase",
    phrases: Sequence[str] = MENSTRUAL_PHRASES,
    entity: str = ENTITY,
    time: str = DAY,
    baseline_rows: int = 3,
    suffix: str = "_normalized",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Normalise by the mean over the entity's first menstrual-phase rows.

    Each row gets the priority of the first phrase (in ``phrases`` order) that
    its lower-cased phase contains. The entity's phrase is the best priority
    over all its rows; its baseline rows are the first ``baseline_rows`` rows
    carrying that phrase. An entity with no matching row, or a panel without a
    phase column, falls back to its first rows. A matched baseline that is
    empty or not positive gives null, without fallback.
    """
    if phase not in df.columns:
        return baseline_normalize(df, targets, entity, time, baseline_rows, suffix, tiebreak)
    lowered = F.lower(F.col(phase))
    none = len(phrases)
    priority = F.lit(none)
    for i, p in reversed(list(enumerate(phrases))):
        priority = F.when(F.coalesce(lowered.contains(p), F.lit(False)), F.lit(i)).otherwise(priority)
    w = entity_window(entity, time, tiebreak)
    whole = _whole(entity)
    out = df.withColumn("_prio", priority)
    out = out.withColumn("_best", F.min("_prio").over(whole))
    # An entity without any match uses every row as eligible, which is the
    # plain first-rows baseline.
    eligible = (F.col("_prio") == F.col("_best")) | (F.col("_best") == none)
    out = out.withColumn("_eligible", eligible)
    running = F.sum(F.col("_eligible").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = out.withColumn("_in_base", F.col("_eligible") & (running <= baseline_rows))
    cols = {}
    for t in targets:
        b = F.avg(F.when(F.col("_in_base"), F.col(t))).over(whole)
        cols[f"{t}{suffix}"] = F.when(b > 0, F.col(t) / b)
    return out.withColumns(cols).drop("_prio", "_best", "_eligible", "_in_base")


def trend_features(
    df: DataFrame,
    columns: Iterable[str],
    kinds: Sequence[str] = TREND_KINDS,
    entity: str = ENTITY,
    time: str = DAY,
    window_rows: int = 7,
    min_rows: int = 2,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``<c>_<kind>`` for each column and kind.

    * ``rolling_mean``: mean of non-null values over this row and the
      ``window_rows - 1`` rows before it; null if there are none.
    * ``rolling_std``: sample deviation over that frame; 0 below two values.
    * ``personal_mean``: mean over all the entity's rows, later ones included.
    * ``deviation``: value less the personal mean.
    * ``daily_change``: value less the previous row's; 0 on the first row or
      when either is null.
    * ``cumulative``: running sum of non-null values, null on null rows.

    Entities with fewer than ``min_rows`` rows get null in every feature.
    """
    unknown = set(kinds) - set(TREND_KINDS)
    if unknown:
        raise ValueError(f"unknown feature kinds: {sorted(unknown)}")
    w = entity_window(entity, time, tiebreak)
    frame = w.rowsBetween(-(window_rows - 1), 0)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = _whole(entity)
    enough = F.count(F.lit(1)).over(whole) >= min_rows
    cols: dict[str, Column] = {}
    for c in columns:
        v = F.col(c)
        personal = F.avg(v).over(whole)
        exprs = {
            "rolling_mean": F.avg(v).over(frame),
            "rolling_std": F.coalesce(F.stddev_samp(v).over(frame), F.lit(0.0)),
            "personal_mean": personal,
            "deviation": v - personal,
            "daily_change": F.coalesce(v - F.lag(v).over(w), F.lit(0.0)),
            "cumulative": F.when(v.isNotNull(), F.sum(v).over(running)),
        }
        for k in kinds:
            cols[f"{c}_{k}"] = F.when(enough, exprs[k].cast("double"))
    return df.withColumns(cols)


def personalized_features(
    df: DataFrame,
    targets: Iterable[str],
    entity: str = ENTITY,
    time: str = DAY,
    baseline_rows: int = 3,
    window_rows: int = 7,
    min_rows: int = 2,
) -> DataFrame:
    """Baseline-normalised targets and their six trend features.

    Adds ``<t>_normalized`` and ``<t>_normalized_<kind>`` for each target.
    """
    targets = list(targets)
    out = baseline_normalize(df, targets, entity, time, baseline_rows)
    return trend_features(
        out,
        [f"{t}_normalized" for t in targets],
        entity=entity,
        time=time,
        window_rows=window_rows,
        min_rows=min_rows,
    )


def previous_value_models(
    df: DataFrame,
    targets: Iterable[str],
    entity: str = ENTITY,
    time: str = DAY,
    window_rows: int = 7,
) -> DataFrame:
    """Two naive forecasts per target, as a long predictions table.

    Model ``previous`` predicts the entity's nearest earlier non-null value;
    model ``mean7`` the mean of the non-null values over the ``window_rows``
    rows before this one. Only rows with a present target and a prediction
    are returned, as ``(target, model, entity, time, y, p)``.
    """
    w = entity_window(entity, time)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-window_rows, -1)
    targets = list(targets)
    forecasts = {}
    for t in targets:
        forecasts[f"_prev_{t}"] = F.last(F.col(t), ignorenulls=True).over(before).cast("double")
        forecasts[f"_mean_{t}"] = F.avg(F.col(t)).over(recent).cast("double")
    base = df.select(entity, time, *targets).withColumns(forecasts)
    stacked = [
        F.struct(
            F.lit(t).alias("target"),
            F.col(t).cast("double").alias("y"),
            F.col(f"_prev_{t}").alias("p_previous"),
            F.col(f"_mean_{t}").alias("p_mean7"),
        )
        for t in targets
    ]
    wide = base.select(entity, time, F.explode(F.array(*stacked)).alias("_s")).select(entity, time, "_s.*")
    long = wide.select(
        "target",
        entity,
        time,
        "y",
        F.explode(
            F.array(
                F.struct(F.lit("previous").alias("model"), F.col("p_previous").alias("p")),
                F.struct(F.lit("mean7").alias("model"), F.col("p_mean7").alias("p")),
            )
        ).alias("_m"),
    )
    return long.select("target", "_m.model", entity, time, "y", "_m.p").where(
        F.col("y").isNotNull() & F.col("p").isNotNull()
    )
