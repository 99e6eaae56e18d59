"""Accuracy, agreement and diagnostic tables for prediction tables.

Every function takes a long predictions table with truth ``y`` and prediction
``p`` and groups by ``group`` (by default target and model). Metrics are
single-pass algebraic aggregates; ranks for the rank correlation are computed
without sorting a whole group in one task (see ``average_rank``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("target", "model")
BINS = 30


def _constant(c: str) -> Column:
    return F.min(c) == F.max(c)


def regression_metrics(
    preds: DataFrame,
    group: Sequence[str] = GROUP,
    y: str = "y",
    p: str = "p",
    min_rows: int = 2,
) -> DataFrame:
    """MAE, MSE, RMSE, R², MAPE and the mean and population deviation of truth.

    R² is ``1 - mse / var_pop(y)``; with constant truth it is 1 when every
    prediction is exact and 0 otherwise. MAPE divides by ``|y|`` with a zero
    truth counted as 1. Groups with fewer than ``min_rows`` rows are left out.
    """
    err = F.col(y) - F.col(p)
    denom = F.when(F.col(y) == 0, F.lit(1.0)).otherwise(F.abs(F.col(y)))
    out = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("_var"),
        F.max(F.abs(err)).alias("_max_err"),
        _constant(y).alias("_const"),
        (F.avg(F.abs(err) / denom) * F.lit(100.0)).alias("mape"),
        F.avg(y).alias("y_mean"),
        F.stddev_pop(y).alias("y_std"),
    )
    r2 = F.when(F.col("_const"), F.when(F.col("_max_err") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))
    )
    return out.where(F.col("n") >= min_rows).select(
        *group,
        F.col("n").cast("long"),
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        r2.alias("r2"),
        "mape",
        "y_mean",
        "y_std",
    )


def pearson(preds: DataFrame, group: Sequence[str] = GROUP, y: str = "y", p: str = "p", name: str = "pearson_r") -> DataFrame:
    """Pearson correlation per group; null below two rows or for a constant side.

    Written as population covariance over the product of population
    deviations, so a constant side gives null instead of an error.
    """
    out = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(y, p).alias("_cov"),
        F.stddev_pop(y).alias("_sy"),
        F.stddev_pop(p).alias("_sp"),
        (_constant(y) | _constant(p)).alias("_const"),
    )
    r = F.when((F.col("n") >= 2) & ~F.col("_const"), F.try_divide(F.col("_cov"), F.col("_sy") * F.col("_sp")))
    return out.select(*group, F.col("n").cast("long"), r.alias(name))


def average_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank_col: str = "rank",
    buckets: int = 64,
    accuracy: int = 10000,
) -> DataFrame:
    """Rank of each distinct ``value`` within its group; ties share the mean rank.

    Returns ``(*group, value, rank)`` with one row per distinct value. Repeated
    values first collapse to counts (partial aggregation absorbs a hot value).
    Approximate quantiles then cut each group's value range into ``buckets``
    ranges; a bucket's offset is the running count of earlier buckets (a
    table of groups x buckets rows), and only values inside one bucket are
    sorted together. The quantiles only balance the work: the ranks are exact.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*group).agg(F.percentile_approx(value, probs, accuracy).alias("_edges"))
    j = counts.join(edges, list(group))
    v = F.col(value)
    j = j.withColumn("_bk", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")
    per_bucket = j.groupBy(*group, "_bk").agg(F.sum("_c").alias("_bn"))
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")
    inner = Window.partitionBy(*group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("_cum", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    ranked = j.join(offsets, [*group, "_bk"])
    rank = F.col("_off") + F.col("_cum") + (F.col("_c") + F.lit(1)) / F.lit(2.0)
    return ranked.select(*group, value, rank.cast("double").alias(rank_col))


def spearman(
    preds: DataFrame,
    group: Sequence[str] = GROUP,
    y: str = "y",
    p: str = "p",
    name: str = "spearman_r",
) -> DataFrame:
    """Rank correlation per group: Pearson of average ranks of ``y`` and ``p``."""
    ry = average_rank(preds, group, y, "_ry")
    rp = average_rank(preds, group, p, "_rp")
    ranked = preds.join(ry, [*group, y]).join(rp, [*group, p])
    return pearson(ranked, group, "_ry", "_rp", name)


def calibration_line(preds: DataFrame, group: Sequence[str] = GROUP, y: str = "y", p: str = "p") -> DataFrame:
    """Least-squares line of prediction on truth, and the range of truth."""
    out = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope(p, y).alias("slope"),
        F.regr_intercept(p, y).alias("intercept"),
        _constant(y).alias("_const"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
    )
    ok = (F.col("_n") >= 2) & ~F.col("_const")
    return out.select(
        *group,
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        "y_min",
        "y_max",
    )


def residuals(preds: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Each prediction with its residual ``y - p``."""
    return preds.withColumn("residual", F.col(y) - F.col(p))


def diagnostic_histograms(
    preds: DataFrame,
    group: Sequence[str] = GROUP,
    y: str = "y",
    p: str = "p",
    bins: int = BINS,
) -> DataFrame:
    """Equal-width histograms of truth, prediction and residual per group.

    Each series uses its own ``[min, max]`` in the group, the last bin holding
    the maximum; an empty range is widened by 0.5 each way. ``y`` and ``p``
    report densities (``count / (n * width)``), the residual plain counts.
    Every bin appears, empty ones with 0. Groups are targets and models, of
    which there are few, so their ranges are broadcast.
    """
    series = F.array(
        F.struct(F.lit("y").alias("series"), F.col(y).alias("v")),
        F.struct(F.lit("p").alias("series"), F.col(p).alias("v")),
        F.struct(F.lit("residual").alias("series"), (F.col(y) - F.col(p)).alias("v")),
    )
    long = preds.select(*group, F.explode(series).alias("_s")).select(*group, "_s.series", "_s.v")
    keys = [*group, "series"]
    stats = long.groupBy(*keys).agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.count("v").alias("_n"))
    empty = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(
        *keys,
        "_n",
        F.when(empty, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(empty, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    placed = long.join(F.broadcast(stats), keys).withColumn(
        "bin",
        F.least(
            F.floor((F.col("v") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int") + 1,
            F.lit(bins),
        ),
    )
    counts = placed.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    full = grid.join(counts, [*keys, "bin"], "left").withColumn("_count", F.coalesce(F.col("_count"), F.lit(0)))
    lower = F.col("_lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
    value = F.when(
        F.col("series") == "residual", F.col("_count").cast("double")
    ).otherwise(F.col("_count") / (F.col("_n") * width))
    return full.select(*keys, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"), value.alias("value"))


def leaderboard(
    preds: DataFrame,
    n_features: Column | int,
    group: Sequence[str] = GROUP,
    entity: str = "id",
    y: str = "y",
    p: str = "p",
    min_rows: int = 2,
) -> DataFrame:
    """One row per group: entities, feature count, R², correlations and errors."""
    m = regression_metrics(preds, group, y, p, min_rows)
    pr = pearson(preds, group, y, p).drop("n")
    sr = spearman(preds, group, y, p).drop("n")
    ents = preds.groupBy(*group).agg(F.count_distinct(entity).cast("long").alias("n_patients"))
    nf = n_features if isinstance(n_features, Column) else F.lit(int(n_features))
    out = m.join(ents, list(group)).join(pr, list(group), "left").join(sr, list(group), "left")
    return out.select(
        *group,
        "n_patients",
        nf.cast("int").alias("n_features"),
        "r2",
        "pearson_r",
        "spearman_r",
        "mae",
        "mse",
        "rmse",
        "mape",
    )


def best_by(
    scores: DataFrame,
    partition: Sequence[str],
    score: str,
    order_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Row with the highest ``score`` per partition; earlier in ``order`` wins ties."""
    pos = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(order_col))
    w = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(score), pos)
    return scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
