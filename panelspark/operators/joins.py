"""Joins of sources onto a participant-day spine.

All joins are equi joins on the entity and day (or the entity alone for
entity-level attributes). Sources are reduced to one row per key before they
are joined wherever the job asks for daily grain, so a join never multiplies
spine rows unless the caller keeps episode grain on purpose
(``join_episodes``). Spark picks the join algorithm: sort-merge for two large
sides, broadcast when adaptive execution measures a small side at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.study import DAY, ENTITY, KEY


def distinct_rows(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Exact repeated rows removed before a reduction to a coarser key.

    With ``key``, rows are partitioned by it first. Copies share their key, so
    removing them, reducing to the key and joining on it all happen in place,
    and the raw rows are shuffled once. The key must be fine enough that its
    groups stay small, as participant-days are. Without a key:

    Duplicate removal is a hash aggregate on all columns, so repeats collapse
    inside each input partition before anything is shuffled: even a group of
    copies holding a large share of the rows sends one row per partition. The
    following reduction then shuffles only distinct rows, already partially
    aggregated.
    """
    return (df.repartition(*key) if key else df).dropDuplicates()


def join_daily(
    left: DataFrame,
    right: DataFrame,
    name: str,
    keys: Sequence[str] = KEY,
    how: str = "left",
) -> DataFrame:
    """Join ``right`` on ``keys``; a right column whose name is taken gets ``_<name>``."""
    taken = set(left.columns)
    renamed = right.select(
        *[F.col(c).alias(c if c in keys or c not in taken else f"{c}_{name}") for c in right.columns]
    )
    return left.join(renamed, list(keys), how)


def infer_keys(left: DataFrame, right: DataFrame, entity: str = ENTITY, day: str = DAY) -> list[str] | None:
    """Join keys shared by both sides: entity and day, else entity, else none."""
    if entity in left.columns and entity in right.columns:
        if day in left.columns and day in right.columns:
            return [entity, day]
        return [entity]
    return None


def assemble(
    spine: DataFrame,
    sources: Iterable[tuple[str, DataFrame]],
    entity: str = ENTITY,
    day: str = DAY,
) -> DataFrame:
    """Fold sources onto the spine in order with left joins on inferred keys.

    A source sharing the entity and day joins per day; one sharing only the
    entity repeats its attributes over the entity's days; one without the
    entity column is skipped.
    """

    def step(acc: DataFrame, item: tuple[str, DataFrame]) -> DataFrame:
        name, src = item
        keys = infer_keys(acc, src, entity, day)
        if keys is None:
            return acc
        return join_daily(acc, src, name, keys)

    return reduce(step, sources, spine)


def join_episodes(
    reports: DataFrame,
    episodes: DataFrame,
    columns: Sequence[str],
    start_col: str = "sleep_start_day_in_study",
    entity: str = ENTITY,
    day: str = DAY,
) -> DataFrame:
    """Left join at episode grain: one row per matching episode.

    A report day with no episode keeps one row with null episode columns;
    a day with several episodes gets one row per episode.
    """
    right = episodes.select(F.col(entity).alias("_e"), F.col(start_col).alias("_d"), *columns)
    cond = (F.col(entity) == F.col("_e")) & (F.col(day) == F.col("_d"))
    return reports.join(right, cond, "left").drop("_e", "_d")


def join_common_entities(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = KEY,
    entity: str = ENTITY,
) -> DataFrame:
    """Both sides restricted to the entities they share, then a left join."""
    shared = left.select(entity).distinct().join(right.select(entity).distinct(), entity, "inner")
    left_c = left.join(shared, entity, "left_semi")
    right_c = right.join(shared, entity, "left_semi")
    return left_c.join(right_c, list(keys), "left")
