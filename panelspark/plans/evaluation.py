"""Evaluation jobs over naive hormone forecasts.

The predictions come from two baseline forecasters that need no fitting,
so these jobs check the evaluation tables themselves: ``previous`` predicts a
participant's last earlier reading and ``mean7`` the mean of the readings on
the seven report rows before. Every target and model is evaluated in the same
aggregates.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import evaluation as ev
from panelspark.operators.current import hormone_reports
from panelspark.operators.windows import previous_value_models
from panelspark.sources import StudyTables, source_tag, work_path, write_and_reload, write_table
from panelspark.study import HORMONES

MODEL_ORDER = ("previous", "mean7")


def forecast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long predictions table ``(target, model, id, day_in_study, y, p)``."""
    cur = hormone_reports(StudyTables(spark, data_dir)["daily_reports"])
    return previous_value_models(cur, HORMONES)


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table written once, for jobs that read it several times."""
    return write_and_reload(spark, forecast_predictions(spark, data_dir), work_path(spark, "forecasts", uuid4().hex))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R², MAPE and truth statistics per target and model."""
    return ev.regression_metrics(forecast_predictions(spark, data_dir))


def pearson_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of truth and forecast per target and model."""
    return ev.pearson(forecast_predictions(spark, data_dir))


def spearman_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation (average ranks for ties) per target and model."""
    return ev.spearman(stored_predictions(spark, data_dir))


def calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of forecast on truth and the truth's range."""
    return ev.calibration_line(forecast_predictions(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast beside its residual."""
    return ev.residuals(forecast_predictions(spark, data_dir))


def diagnostic_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of truth, forecast and residual."""
    return ev.diagnostic_histograms(forecast_predictions(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model-comparison table, written as a table and read back."""
    board = ev.leaderboard(stored_predictions(spark, data_dir), n_features=1)
    path = out_dir or work_path(spark, "leaderboard", source_tag(data_dir))
    write_table(board, path)
    return spark.read.parquet(path)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the forecaster with the highest R² (first listed on ties)."""
    m = ev.regression_metrics(forecast_predictions(spark, data_dir), min_rows=1)
    return ev.best_by(m, ["target"], "r2", "model", MODEL_ORDER).select("target", "model", "r2")
