"""Reproducible sampling jobs over the glucose readings.

Sampling is opt-in and applied to whole tables after any feature work; it is
a way to take an exact, reproducible subset for exploration, never a way to
make a job fit. All draws are seeded hashes (see ``operators.sampling``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import sampling as smp
from panelspark.sources import StudyTables, source_tag, work_path, write_table
from panelspark.study import ENTITY, SEED


def _glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyTables(spark, data_dir)["glucose_readings"]


def sample_rows(
    spark: SparkSession, data_dir: str, threshold: int = 50_000, size: int = 20_000, seed: int = SEED
) -> DataFrame:
    """Exactly ``size`` readings when the table has more than ``threshold`` rows."""
    return smp.sample_exact(_glucose(spark, data_dir), size, seed, "sample_rows", threshold=threshold)


def top_entities_readings(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """All readings of the ``k`` participants with the most readings."""
    g = _glucose(spark, data_dir)
    # At most k ids: broadcasting them keeps a participant with very many readings spread out.
    return g.join(F.broadcast(smp.top_by_count(g, k).select(ENTITY)), ENTITY, "left_semi")


def top_entities(spark: SparkSession, data_dir: str, k: int = 1000, out_dir: str | None = None) -> DataFrame:
    """The ``k`` participants with most readings (ties: smaller id), ranked.

    Writes the kept readings themselves as ``readings`` below ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "top_entities", source_tag(data_dir))
    write_table(top_entities_readings(spark, data_dir, k), f"{out_dir}/readings")
    return smp.top_by_count(_glucose(spark, data_dir), k).select(ENTITY, "readings", "rank")


def sample_entities(spark: SparkSession, data_dir: str, cap: int = 50_000, seed: int = SEED) -> DataFrame:
    """Kept readings per participant after a reproducible 80% participant draw
    and, if still above ``cap`` rows, an exact row cap. A drawn participant
    whose readings all fell to the row cap is listed with 0."""
    readings = _glucose(spark, data_dir)
    kept = smp.sample_entities(readings, cap, ENTITY, 0.8, seed)
    counts = kept.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY).agg(F.count(F.lit(1)).alias("kept_rows"))
    return smp.drawn_entities(readings, cap, ENTITY, 0.8, seed).join(counts, ENTITY, "left").na.fill(0, ["kept_rows"])
