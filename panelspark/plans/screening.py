"""Predictor screening, preparation statistics, importance and PLS jobs.

These jobs work on small daily panels built from the current self-reports and
the daily sensor sources (resting heart rate, stress scores, active minutes),
each reduced to one row per participant-day before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import audits, daily
from panelspark.operators import importance as imp
from panelspark.operators.current import current_report_columns, hormone_reports
from panelspark.operators.joins import assemble, distinct_rows
from panelspark.operators.pls import fit_pls, in_sample_r2, vip_tier
from panelspark.operators.preprocess import scaling_stats
from panelspark.operators.quantiles import exact_medians
from panelspark.plans.panel import encoded_reports, reduced_sources
from panelspark.sources import StudyTables, source_tag, work_path, write_table
from panelspark.study import ENTITY, FEATURE_CATEGORIES, HORMONES, KEY, SUBMITTED, SYMPTOMS

MODEL_FEATURES = ("resting_hr", "stress_score", "sleep_points", "exertion_points", "cycle_day")
STRESS_COLUMNS = ("stress_score", "sleep_points", "exertion_points")
ACTIVITY_COLUMNS = ("sedentary", "lightly", "moderately", "very")


def _t(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


def _rhr(t: StudyTables) -> DataFrame:
    return t["resting_heart_rate"].select(*KEY, F.col("value").alias("resting_hr"))


def _stress(t: StudyTables, columns=STRESS_COLUMNS) -> DataFrame:
    return distinct_rows(t["stress_scores"]).select(*KEY, *columns)


def _activity_means(t: StudyTables) -> DataFrame:
    return t["active_minutes"].groupBy(*KEY).agg(*[F.avg(c).alias(c) for c in ACTIVITY_COLUMNS])


def model_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current reports with resting heart rate and stress scores per day.

    Stress rows are joined after exact repeats are removed; the hormones, the
    cycle day and ``extra`` report columns are kept.
    """
    t = _t(spark, data_dir)
    cur = hormone_reports(t["daily_reports"], extra=("cycle_day", *extra))
    return cur.join(_rhr(t), list(KEY), "left").join(_stress(t), list(KEY), "left")


def screening_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with heart rate, all stress points and activity means."""
    t = _t(spark, data_dir)
    cur = hormone_reports(t["daily_reports"], extra=("study_interval", "cycle_day"))
    stress = _stress(t, ("stress_score", "sleep_points", "responsiveness_points", "exertion_points"))
    return cur.join(_rhr(t), list(KEY), "left").join(stress, list(KEY), "left").join(_activity_means(t), list(KEY), "left")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current report rows have each predictor."""
    t = _t(spark, data_dir)
    cur = hormone_reports(t["daily_reports"], extra=("cycle_day",))
    cols4 = ("stress_score", "sleep_points", "responsiveness_points", "exertion_points")
    panel = cur.join(_rhr(t), list(KEY), "left").join(_stress(t, cols4), list(KEY), "left")
    return audits.completeness(panel, [*HORMONES, "cycle_day", "resting_hr", *cols4])


SCREEN_COLUMNS = (
    "resting_hr",
    "stress_score",
    "sleep_points",
    "responsiveness_points",
    "exertion_points",
    *ACTIVITY_COLUMNS,
    "day_in_study",
    "study_interval",
    "cycle_day",
    *HORMONES,
)


def excluded_for(targets, others=("day_in_study", "study_interval")) -> dict[str, list[str]]:
    """Per target: keys, metadata and the other hormones."""
    return {t: [*others, *[h for h in HORMONES if h != t]] for t in targets}


def feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hormone, which numeric panel columns are features and why not."""
    panel = screening_panel(spark, data_dir)
    return audits.feature_screen(panel, HORMONES, SCREEN_COLUMNS, excluded_for(HORMONES))


def category_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide daily panel: reports, stress, heart rate, activity, sleep, glucose."""
    t = _t(spark, data_dir)
    raw = t["daily_reports"]
    reports = current_report_columns(raw, [c for c in raw.columns if c not in (SUBMITTED, "notes", "phase")])
    spine = encoded_reports(reports)
    sleep = daily.daily_sleep(t["sleep_episodes"])
    glucose = daily.glucose_variability(distinct_rows(t["glucose_readings"]))
    sources = [
        ("stress", _stress(t, ("stress_score", "sleep_points", "responsiveness_points", "exertion_points"))),
        ("rhr", _rhr(t)),
        ("activity", _activity_means(t)),
        ("sleep", sleep),
        ("glucose", glucose),
    ]
    return assemble(spine, sources)


def feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept features per hormone counted by name category (sleep, stress, ...).

    Features are the numeric columns of the wide daily panel that survive the
    screening rules (not a key, metadata or hormone; not constant; at most 80%
    missing). A feature counts in each category whose stem its name contains;
    ``other`` counts features matching none, ``total`` all kept features.
    """
    from pyspark.sql.types import BooleanType, NumericType

    panel = category_panel(spark, data_dir)
    numeric = [
        f.name
        for f in panel.schema.fields
        if isinstance(f.dataType, (NumericType, BooleanType)) and f.name != ENTITY
    ]
    screen = audits.feature_screen(panel, HORMONES, numeric, excluded_for(HORMONES, ("day_in_study", "study_interval", "is_weekend")))
    return audits.feature_categories(screen, FEATURE_CATEGORIES)


def _correlation_panel(spark: SparkSession, data_dir: str, with_activity: bool) -> DataFrame:
    t = _t(spark, data_dir)
    panel = model_rows(spark, data_dir)
    if with_activity:
        panel = panel.join(_activity_means(t), list(KEY), "left")
    return panel


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each daily sensor feature with each hormone."""
    panel = _correlation_panel(spark, data_dir, with_activity=True)
    feats = ["resting_hr", *STRESS_COLUMNS, *ACTIVITY_COLUMNS]
    return imp.correlation_scores(panel, HORMONES, feats)


def correlation_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model, target, feature, score)`` for the ``abs`` and ``sq`` stand-ins."""
    panel = _correlation_panel(spark, data_dir, with_activity=False)
    return imp.scores_by_model(imp.correlation_scores(panel, HORMONES, MODEL_FEATURES))


def mean_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score over hormones per model and feature, and its percent share."""
    return imp.mean_importance(correlation_model_scores(spark, data_dir))


def consensus_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean normalised importance across models."""
    return imp.consensus_importance(imp.mean_importance(correlation_model_scores(spark, data_dir)))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three features per model and hormone."""
    return imp.top_features(correlation_model_scores(spark, data_dir), 3).select(
        "model", "target", "rank", "feature", "score"
    )


def _is_training(entity: str = ENTITY):
    return F.pmod(F.col(entity), F.lit(5)) != 0


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training medians of the model predictors and how many nulls they fill.

    Training rows are those of participants whose id is not a multiple of 5.
    """
    rows = model_rows(spark, data_dir)
    medians = exact_medians(rows.where(_is_training()), MODEL_FEATURES)
    spec = spark.createDataFrame(
        [(f, medians.get(f)) for f in MODEL_FEATURES], "feature string, median double"
    )
    nulls = rows.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in MODEL_FEATURES])
    long = audits.unpivot_struct(nulls, [], {f: F.col(f) for f in MODEL_FEATURES}, "feature", "_nulls")
    out = spec.join(long, "feature")
    return out.select(
        "feature",
        "median",
        F.when(F.col("median").isNotNull(), F.col("_nulls")).otherwise(F.lit(0)).cast("long").alias("filled"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means and population scales, and the scaled mean of held-out rows."""
    rows = model_rows(spark, data_dir)
    stats = scaling_stats(rows.where(_is_training()), MODEL_FEATURES)
    test = rows.where(~_is_training())
    long = audits.unpivot_struct(test, [], {f: F.col(f).cast("double") for f in MODEL_FEATURES}, "feature", "_v")
    scaled = long.join(F.broadcast(stats), "feature").groupBy("feature").agg(
        F.avg((F.col("_v") - F.col("mean")) / F.col("scale")).alias("test_mean")
    )
    return stats.join(scaled, "feature", "left").select("feature", "mean", "scale", "test_mean")


# ----------------------------------------------------------------------- PLS


def _filled(df: DataFrame, columns) -> tuple[DataFrame, list[str]]:
    """Fill nulls with column medians; columns without any value are dropped."""
    med = exact_medians(df, columns)
    kept = [c for c in columns if med.get(c) is not None]
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in kept}), kept


def _vip_frame(spark: SparkSession, model) -> DataFrame:
    scores = model.vip()
    return spark.createDataFrame(
        [(f, float(v), vip_tier(float(v))) for f, v in zip(model.features, scores)],
        "feature string, vip double, tier string",
    )


def vip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP ranking of daily sensor predictors from a three-hormone PLS fit."""
    t = _t(spark, data_dir)
    panel = model_rows(spark, data_dir).join(_activity_means(t), list(KEY), "left")
    feats = ["resting_hr", *STRESS_COLUMNS, *ACTIVITY_COLUMNS, "cycle_day"]
    complete = panel.dropna(subset=list(HORMONES)).select(*feats, *HORMONES).persist()
    try:
        filled, kept = _filled(complete, feats)
        model = fit_pls(filled, kept, HORMONES, 3)
        return _vip_frame(spark, model)
    finally:
        complete.unpersist()


def pls_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel for PLS: encoded reports with sensor summaries per day."""
    t = _t(spark, data_dir)
    raw = t["daily_reports"]
    reports = current_report_columns(raw, [c for c in raw.columns if c not in (SUBMITTED, "notes", "phase")])
    spine = encoded_reports(reports)
    sources = dict(reduced_sources(t))
    main_sleep = daily.longest_episode(
        t["sleep_episodes"], ["minutesasleep", "efficiency"], where=F.col("mainsleep") == "True"
    )
    parts = [
        ("glucose", sources["glucose"]),
        ("hrv", sources["hrv"]),
        ("steps", sources["steps"]),
        ("sleep", main_sleep),
        ("temperature", sources["temperature"]),
    ]
    return assemble(spine, parts)


def pls_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_rows: int = 10) -> DataFrame:
    """Three-hormone PLS on the daily panel: VIP per predictor, R² per hormone.

    Fails with fewer than ``min_rows`` complete rows. Writes the VIP table,
    the R² table and predictor completeness below ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "pls_analysis", source_tag(data_dir))
    panel = pls_panel(spark, data_dir)
    predictors = [c for c in panel.columns if c not in (*KEY, *HORMONES)]
    write_table(audits.completeness(panel, predictors), f"{out_dir}/completeness")
    complete = panel.dropna(subset=list(HORMONES)).select(*predictors, *HORMONES).persist()
    try:
        n = complete.count()
        if n < min_rows:
            raise ValueError(f"PLS needs at least {min_rows} complete rows, found {n}")
        filled, kept = _filled(complete, predictors)
        model = fit_pls(filled, kept, HORMONES, 3)
        r2 = in_sample_r2(filled, model)
    finally:
        complete.unpersist()
    vip = _vip_frame(spark, model)
    write_table(vip, f"{out_dir}/vip")
    r2_frame = spark.createDataFrame([(t, r2[t]) for t in HORMONES], "hormone string, r_squared double")
    write_table(r2_frame, f"{out_dir}/r2")
    rows = [("vip", f, float(v), vip_tier(float(v))) for f, v in zip(model.features, model.vip())]
    rows += [("r2", t, r2[t], None) for t in HORMONES]
    return spark.createDataFrame(rows, "kind string, name string, score double, tier string")
