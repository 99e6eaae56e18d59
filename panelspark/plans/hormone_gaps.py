"""Hormone levels on report days without a urine reading, estimated from the day's sensor data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import models as m
from panelspark.operators.sampling import entity_split
from panelspark.plans.panel import sensor_panel
from panelspark.sources import source_tag, work_path, write_table
from panelspark.study import ENTITY, HORMONES, KEY, SEED, TEST_FRACTION

# Readings a thousand times too large occur. They stay in the series as measured, but the model learns from capped values.
CAPPED_SHARE = 0.01


def fill_gaps(panel: DataFrame, hormone: str, features: list[str], trees: int = 100) -> DataFrame:
    """One row per report: the key, ``target``, ``measured``, ``estimated`` and ``filled``.

    The forest learns from all rows with a reading. Missing features take their
    median; if no feature has a value in those rows, the mean reading is the
    estimate. Without any reading there is nothing to estimate from, and
    ``filled`` stays null.
    """
    estimate = _predicted(panel.where(F.col(hormone).isNotNull()), panel, hormone, features, trees)
    measured = F.col(hormone)
    return estimate.select(
        *KEY,
        F.lit(hormone).alias("target"),
        measured.alias("measured"),
        measured.isNull().alias("estimated"),
        F.coalesce(measured, "_estimate").alias("filled"),
    )


def _predicted(train: DataFrame, rows: DataFrame, hormone: str, features: list[str], trees: int) -> DataFrame:
    """``rows`` with ``_estimate``, from a forest fitted on ``train``."""
    low, high = F.percentile_approx(hormone, CAPPED_SHARE), F.percentile_approx(hormone, 1 - CAPPED_SHARE)
    limits = train.agg(low.alias("low"), high.alias("high")).first()
    if limits["low"] is None:
        return rows.withColumn("_estimate", F.lit(None).cast("double"))
    capped = train.withColumn("_capped", F.greatest(F.least(hormone, F.lit(limits["high"])), F.lit(limits["low"])))
    try:
        fitted = m.fit(capped, features, "_capped", m.random_forest(trees, 10, min_rows_per_leaf=10))
    except m.NoTrainingValues:
        return rows.withColumn("_estimate", F.lit(capped.agg(F.avg("_capped")).first()[0]))
    # The pipeline replaces missing features, so it sees a copy of the rows.
    return rows.join(fitted.predict(rows.select(*KEY, *features), "_estimate").select(*KEY, "_estimate"), list(KEY))


def held_out_error(panel: DataFrame, hormone: str, features: list[str], trees: int = 100, seed: int = SEED) -> DataFrame:
    """Error of the estimates for participants held out of the fit: ``target``, ``rows``, ``r2``, ``rmse``, ``mae``, ``mean_rmse``.

    ``mean_rmse`` is the error of estimating everything by the mean of the
    other participants' readings.
    """
    readings = panel.where(F.col(hormone).isNotNull()).join(entity_split(panel, ENTITY, TEST_FRACTION, seed), ENTITY)
    train, test = readings.where("set = 'train'"), readings.where("set = 'test'")
    scored = _predicted(train, test, hormone, features, trees)
    mean = train.agg(F.avg(hormone)).first()[0]
    error = m.r2_rmse(scored, hormone, "_estimate").select("rows", "r2", "rmse", "mae")
    naive = test.agg(F.sqrt(F.avg(F.pow(F.col(hormone) - F.lit(mean).cast("double"), F.lit(2)))).alias("mean_rmse"))
    return error.crossJoin(naive).select(F.lit(hormone).alias("target"), "*")


def fill_hormone_gaps(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Every participant's complete series of each hormone: measured where there is a reading, else estimated.

    Estimates come from the reported cycle day and the day's sensor summaries.
    Writes the series as ``filled`` and each hormone's error on held-out
    participants as ``errors`` below ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "fill_hormone_gaps", source_tag(data_dir))
    reports, sensors = sensor_panel(spark, data_dir, [*HORMONES, "cycle_day"])
    write_table(reports, f"{out_dir}/input")
    panel, features = spark.read.parquet(f"{out_dir}/input"), ["cycle_day", *sensors]
    tasks = [lambda t=t: fill_gaps(panel, t, features, trees) for t in HORMONES]
    tasks += [lambda t=t: held_out_error(panel, t, features, trees, seed) for t in HORMONES]
    parts = m.run_parallel(tasks)
    write_table(reduce(DataFrame.unionByName, parts[len(HORMONES) :]), f"{out_dir}/errors")
    write_table(reduce(DataFrame.unionByName, parts[: len(HORMONES)]), f"{out_dir}/filled")
    return spark.read.parquet(f"{out_dir}/filled")
