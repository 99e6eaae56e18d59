"""Regression models, fitted and scored as distributed jobs.

Tree learners are those of ``panelspark.operators.trees``. Preparation (exact training medians, optional population
scaling) is learned on the training rows of each fit only. Any
``pyspark.ml`` estimator with ``featuresCol``/``labelCol``/``predictionCol``
can stand in for the tree models.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.preprocess import MedianImputer, PopulationScaler
from panelspark.operators.trees import BoostedTrees, RandomForest

FEATURES = "_features"
PREDICTION = "prediction"
MAX_DEPTH = 30


class NoTrainingValues(ValueError):
    """Raised when the rows of a fit hold no labelled row with any feature value."""


def random_forest(num_trees: int = 100, max_depth: int = 10, min_rows_per_leaf: int = 1, seed: int = 42, ranking_only: bool = False) -> Estimator:
    """Regression forest; every feature is a split candidate at every node.

    With ``ranking_only`` the fitted model has importances but predicts nothing.
    """
    if max_depth > MAX_DEPTH:
        raise ValueError(f"trees can be {MAX_DEPTH} levels deep at most, not {max_depth}")
    return RandomForest(num_trees, max_depth, min_rows_per_leaf, 32, seed, FEATURES, PREDICTION, ranking_only)


def boosted_trees(
    rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    min_rows_per_leaf: int = 1,
    max_bins: int = 32,
    seed: int = 42,
) -> Estimator:
    """Squared-error gradient boosting.

    The first tree has full weight; the rate holds for all later ones.
    """
    return BoostedTrees(rounds, max_depth, learning_rate, min_rows_per_leaf, max_bins, seed, FEATURES, PREDICTION)


def boosted_trees_min_leaf(rounds: int = 100, max_depth: int = 6, learning_rate: float = 0.1, seed: int = 42) -> Estimator:
    """A booster of the same size with at least 20 rows per leaf and 255 bins."""
    return boosted_trees(rounds, max_depth, learning_rate, min_rows_per_leaf=20, max_bins=255, seed=seed)


MODEL_FACTORIES: dict[str, Callable[[], Estimator]] = {
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "boosted_trees_min_leaf": boosted_trees_min_leaf,
}


def _megabytes(size: str) -> int:
    """A JVM memory setting such as ``4g`` or ``512m`` in megabytes."""
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    size = size.strip().lower().rstrip("b")
    if size and size[-1] in units:
        return int(float(size[:-1]) * units[size[-1]])
    return int(int(size) / (1024 * 1024))


def tree_memory_mb(spark, share: float = 0.25, ceiling: int = 256, floor: int = 16) -> int:
    """Memory for one tree-learner task's split statistics, in megabytes.

    Tree learners gather per-node split statistics in each task, up to
    ``maxMemoryInMB`` (256 by default) and then start another pass over the
    data. Each of an executor's cores runs such a task, so the budget is
    a ``share`` of the executor heap divided by its cores; the trees are the
    same whatever the budget, only the number of passes changes. Local mode
    runs every task in the driver's JVM, whose heap is read directly.
    """
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
        cores = spark.sparkContext.defaultParallelism
    else:
        heap = _megabytes(conf.get("spark.executor.memory", "1g"))
        cores = int(conf.get("spark.executor.cores", "1"))
    return int(max(floor, min(ceiling, heap * share / max(cores, 1))))


@dataclass
class FittedModel:
    """A fitted preparation-plus-model pipeline and what it used."""

    pipeline: PipelineModel
    features: list[str]
    label: str
    seconds: float

    def predict(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        out = self.pipeline.transform(df).drop(FEATURES)
        return out if output == PREDICTION else out.withColumnRenamed(PREDICTION, output)

    def importances(self) -> list[tuple[str, float]]:
        model = self.pipeline.stages[-1]
        vec = model.featureImportances.toArray()
        return list(zip(self.features, [float(v) for v in vec]))


@dataclass
class Preparation:
    """Median fill, optional scaling and feature assembly learned on training rows, with those rows prepared.

    Several models and labels can be fitted on one preparation. The prepared
    rows are cached, because tree learners pass over them once per level and
    round; ``release`` frees them.
    """

    stages: list
    features: list[str]
    rows: DataFrame
    source: DataFrame

    def narrow(self, features: Sequence[str], labels: Sequence[str]) -> Preparation:
        """The same medians and scales for some of the features."""
        stages = [*self.stages[:-1], VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep")]
        narrowed = Preparation(stages, list(features), self.source, self.source)
        narrowed.rows = narrowed.apply(self.source, labels).persist()
        return narrowed

    def apply(self, df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Other rows in the same form: the feature vector and ``labels``."""
        return PipelineModel(self.stages).transform(df).select(FEATURES, *[F.col(c).cast("double").alias(c) for c in labels])

    def fit(self, label: str, estimator: Estimator) -> FittedModel:
        """Fit ``estimator`` on the prepared rows, whose ``label`` must not be null."""
        start = time.perf_counter()
        params = {estimator.labelCol: label}
        if estimator.hasParam("maxMemoryInMB") and not estimator.isSet("maxMemoryInMB"):
            params[estimator.getParam("maxMemoryInMB")] = tree_memory_mb(self.rows.sparkSession)
        model = estimator.copy(params).fit(self.rows)
        return FittedModel(PipelineModel([*self.stages, model]), self.features, label, time.perf_counter() - start)

    def release(self) -> None:
        self.rows.unpersist()


def prepare(train: DataFrame, features: Sequence[str], labels: Sequence[str], scale: bool = False) -> Preparation:
    """Learn the preparation of ``features`` on the rows of ``train`` and cache those rows with ``labels``."""
    imputer = MedianImputer(features).fit(train)
    kept = imputer.kept
    if not kept:
        raise NoTrainingValues(f"no feature has a training value for {', '.join(labels)}")
    stages: list = [imputer]
    if scale:
        stages.append(PopulationScaler(kept).fit(imputer.transform(train)))
    stages.append(VectorAssembler(inputCols=kept, outputCol=FEATURES, handleInvalid="keep"))
    preparation = Preparation(stages, kept, train, train)
    preparation.rows = preparation.apply(train, labels).persist()
    return preparation


def fit(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    estimator: Estimator,
    scale: bool = False,
) -> FittedModel:
    """Fit median fill (+ optional scaling) and ``estimator`` on labelled rows.

    Rows with a null label are ignored.
    """
    preparation = prepare(train.where(F.col(label).isNotNull()), features, [label], scale)
    try:
        return preparation.fit(label, estimator)
    finally:
        preparation.release()


def r2_rmse(scored: DataFrame, label: str, prediction: str = PREDICTION, group: Sequence[str] = ()) -> DataFrame:
    """Rows, R², RMSE, MSE and MAE of labelled scored rows per ``group``.

    R² uses the population variance of the label.
    """
    err = F.col(label) - F.col(prediction)
    s = scored.where(F.col(label).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(label).alias("_var"),
        F.avg(F.abs(err)).alias("mae"),
    )
    return s.select(
        *group,
        F.col("rows").cast("long"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
        F.sqrt("_mse").alias("rmse"),
        F.col("_mse").alias("mse"),
        "mae",
    )


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent fits as concurrent Spark jobs, like ``CrossValidator``'s
    ``parallelism``: each task submits its own jobs from a driver thread, so
    small fits (folds, targets, model kinds) share the cluster instead of
    queueing one after another. Results keep the order of ``tasks``; the first
    failure is raised."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
