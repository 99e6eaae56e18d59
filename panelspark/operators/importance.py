"""Feature scores and their aggregation into importance rankings.

Scores come either from fitted models (impurity importances) or from a
deterministic stand-in: each feature's absolute correlation with each target.
The correlation scores for every (target, feature) pair come out of one
grouped aggregate over the panel. Rankings work on the
small score tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def correlation_scores(df: DataFrame, targets: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Pearson correlation of each feature with each target over rows where
    both are present: ``(target, feature, n, r, score = |r|, score_sq = r²)``.

    ``r`` is null below two rows or when a side is constant. Each panel row is
    expanded into its (target, feature) pairs inside the scan and reduced by
    one grouped aggregate with partial aggregation, so no row is shuffled and
    the aggregate stays small whatever the number of pairs.
    """
    pairs = [
        F.struct(
            F.lit(t).alias("target"),
            F.lit(f).alias("feature"),
            F.col(t).cast("double").alias("y"),
            F.col(f).cast("double").alias("x"),
        )
        for t in targets
        for f in features
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    long = long.where(F.col("y").isNotNull() & F.col("x").isNotNull())
    agg = long.groupBy("target", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("y", "x").alias("_c"),
        F.stddev_pop("y").alias("_sy"),
        F.stddev_pop("x").alias("_sx"),
        ((F.min("y") == F.max("y")) | (F.min("x") == F.max("x"))).alias("_k"),
    )
    grid = df.sparkSession.createDataFrame(
        [(t, f) for t in targets for f in features], "target string, feature string"
    )
    full = grid.join(agg, ["target", "feature"], "left")
    r = F.when(
        (F.col("n") >= 2) & ~F.coalesce(F.col("_k"), F.lit(True)),
        F.try_divide(F.col("_c"), F.col("_sy") * F.col("_sx")),
    )
    return full.select(
        "target",
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        r.alias("r"),
    ).select("target", "feature", "n", "r", F.abs("r").alias("score"), (F.col("r") * F.col("r")).alias("score_sq"))


def scores_by_model(corr: DataFrame) -> DataFrame:
    """Two score "models" from correlations: ``abs`` = |r| and ``sq`` = r².

    Null correlations are left out. Returns ``(model, target, feature, score)``.
    """
    valid = corr.where(F.col("r").isNotNull())
    a = valid.select(F.lit("abs").alias("model"), "target", "feature", F.col("score"))
    s = valid.select(F.lit("sq").alias("model"), "target", "feature", F.col("score_sq").alias("score"))
    return a.unionByName(s)


def mean_importance(scores: DataFrame) -> DataFrame:
    """Per model and feature: mean score over targets and its percent of the
    model's total (``importance_normalized``; sums to 100 per model)."""
    imp = scores.groupBy("model", "feature").agg(F.avg("score").alias("importance"))
    total = F.sum("importance").over(Window.partitionBy("model"))
    return imp.withColumn("importance_normalized", F.try_divide(F.col("importance") * F.lit(100.0), total))


def consensus_importance(normalized: DataFrame) -> DataFrame:
    """Mean normalised importance over models, ranked (1 = largest; ties by name)."""
    avg = normalized.groupBy("feature").agg(F.avg("importance_normalized").alias("average_importance"))
    order = Window.orderBy(F.desc_nulls_last("average_importance"), F.asc("feature"))
    return avg.withColumn("rank", F.row_number().over(order).cast("int"))


def top_features(scores: DataFrame, k: int = 3, by: Sequence[str] = ("model", "target")) -> DataFrame:
    """The ``k`` highest-scoring features per group (ties by feature name)."""
    order = Window.partitionBy(*by).orderBy(F.desc_nulls_last("score"), F.asc("feature"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "feature", "score")
