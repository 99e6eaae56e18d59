"""Jobs over the daily self-report table alone.

Each job takes the SparkSession and the folder holding the study tables and
returns a lazy DataFrame. The self-report export is reduced to current answer
sheets (latest submission per participant-day) wherever a job works per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import encode_flow as flow_score
from panelspark.functions import encode_symptom
from panelspark.functions import phase_flags as phase_flag_columns
from panelspark.operators.current import current_reports, hormone_reports
from panelspark.operators.windows import (
    baseline_normalize as normalize_by_baseline,
)
from panelspark.operators.windows import (
    personalized_features as add_personalized_features,
)
from panelspark.operators.windows import (
    phase_baseline_normalize as normalize_by_phase_baseline,
)
from panelspark.operators.windows import trend_features
from panelspark.sources import StudyTables
from panelspark.study import DAY, ENTITY, HORMONES, KEY, SUBMITTED, SYMPTOMS


FEW_LABELS = 10_000


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyTables(spark, data_dir)["daily_reports"]


def dedupe_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answer sheet per participant-day, with the number of versions."""
    return current_reports(_reports(spark, data_dir), versions_col="versions")


def encode_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve symptom answers as 0-5 scores, every report row kept."""
    r = _reports(spark, data_dir)
    return r.select(ENTITY, DAY, SUBMITTED, *[encode_symptom(c).alias(c) for c in SYMPTOMS])


def encode_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menstrual flow answer beside its 0-6 score, every report row kept."""
    r = _reports(spark, data_dir)
    return r.select(ENTITY, DAY, SUBMITTED, "flow_volume", flow_score("flow_volume").alias("flow_score"))


def encode_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle phase label with a 0-based code in binary sort order of labels.

    The codes come from the distinct labels and are joined back to every
    report row. A usual number of labels is broadcast, since shuffling reports
    by a handful of labels would leave most tasks idle.
    """
    r = _reports(spark, data_dir).select(ENTITY, DAY, SUBMITTED, "phase")
    labels = r.where(F.col("phase").isNotNull()).select("phase").distinct()
    codes = labels.withColumn("phase_code", (F.row_number().over(Window.orderBy("phase")) - 1).cast("int"))
    if labels.limit(FEW_LABELS + 1).count() <= FEW_LABELS:
        codes = F.broadcast(codes)
    return r.join(codes, "phase", "left").select(ENTITY, DAY, SUBMITTED, "phase", "phase_code")


def phase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping cycle-phase flags from the reported cycle day."""
    r = _reports(spark, data_dir).select(ENTITY, DAY, SUBMITTED, "cycle_day")
    return r.withColumns(phase_flag_columns("cycle_day"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report rows where all three hormones are measured."""
    cur = hormone_reports(_reports(spark, data_dir))
    return cur.dropna(how="any", subset=list(HORMONES)).select(*KEY, *HORMONES)


def baseline_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hormone over the mean of the participant's first three rows."""
    cur = hormone_reports(_reports(spark, data_dir))
    out = normalize_by_baseline(cur, HORMONES)
    return out.select(*KEY, *[f"{t}_normalized" for t in HORMONES])


def phase_baseline_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hormone over its mean on the first three menstrual-phase rows."""
    cur = hormone_reports(_reports(spark, data_dir), extra=("phase",))
    out = normalize_by_phase_baseline(cur, HORMONES)
    return out.select(*KEY, *[f"{t}_normalized" for t in HORMONES])


def _trend(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    cur = hormone_reports(_reports(spark, data_dir))
    out = trend_features(cur, HORMONES, kinds=kinds)
    return out.select(*KEY, *[f"{t}_{k}" for t in HORMONES for k in kinds])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing mean of each hormone per participant."""
    return _trend(spark, data_dir, ("rolling_mean",))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing sample deviation of each hormone per participant."""
    return _trend(spark, data_dir, ("rolling_std",))


def personal_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal mean of each hormone and each reading's deviation from it."""
    return _trend(spark, data_dir, ("personal_mean", "deviation"))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each hormone from the participant's previous report row."""
    return _trend(spark, data_dir, ("daily_change",))


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each hormone, null on rows without a reading."""
    return _trend(spark, data_dir, ("cumulative",))


def personalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-normalised hormones with rolling, personal and change features."""
    cur = hormone_reports(_reports(spark, data_dir))
    out = add_personalized_features(cur, HORMONES)
    derived = [
        f"{t}_normalized{s}"
        for t in HORMONES
        for s in ("", "_rolling_mean", "_rolling_std", "_personal_mean", "_deviation", "_daily_change", "_cumulative")
    ]
    return out.select(*KEY, *derived)


def phase_hormone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hormone levels by reported cycle day across all participants."""
    cur = hormone_reports(_reports(spark, data_dir), extra=("cycle_day",))
    aggs = [F.count_distinct(ENTITY).alias("participants")]
    for t in HORMONES:
        aggs += [F.avg(t).alias(f"{t}_mean"), F.count(t).alias(f"{t}_n")]
    return cur.where(F.col("cycle_day").isNotNull()).groupBy("cycle_day").agg(*aggs)


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of report columns under the three screening rules."""
    from panelspark.operators.audits import sparsity_flags

    cols = [*HORMONES, "cycle_day", "phase", "flow_volume", "notes", *SYMPTOMS]
    cur = current_reports(_reports(spark, data_dir)).select(*KEY, *cols)
    return sparsity_flags(cur, cols)


def model_coverage(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Number and share of participants with enough labelled rows for a model."""
    from panelspark.operators.per_entity import coverage

    cur = hormone_reports(_reports(spark, data_dir)).where(F.col("lh").isNotNull())
    return coverage(cur, min_rows=min_rows)
