"""The participant-day panel and the daily and per-participant summaries.

The panel is the current self-reports (one per participant-day) left-joined
with each sensor source reduced to one row per participant-day. Sources are
reduced before the joins, on the same key, so the reduction and the joins
share one hash partitioning of the key and the panel plan adds no exchange of
its own beyond the reductions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import body_mass_index, encode_flow, encode_symptom, safe_ratio
from panelspark.operators import daily
from panelspark.operators.current import current_report_columns, hormone_reports
from panelspark.operators.joins import assemble, distinct_rows, join_common_entities, join_episodes
from panelspark.operators.windows import personalized_features
from panelspark.sources import StudyTables, source_tag, work_path, write_table
from panelspark.study import DAY, ENTITY, HORMONES, KEY, SUBMITTED, SYMPTOMS

SPINE_COLUMNS = ("study_interval", "is_weekend", *HORMONES, "cycle_day", "phase")


def _t(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


def _by_day(df: DataFrame, day_col: str) -> DataFrame:
    return daily.align_day(df, day_col)


def reduced_sources(t: StudyTables) -> list[tuple[str, DataFrame]]:
    """Each sensor source reduced to one row per participant-day.

    Exact repeated rows are removed first; episode sources are keyed by the
    day the episode starts.
    """
    glucose = daily.daily_glucose(distinct_rows(t["glucose_readings"], KEY))
    hrv = daily.daily_hrv(distinct_rows(t["hrv_details"], KEY))
    steps = daily.daily_total(distinct_rows(t["step_counts"], KEY), "steps", "total_steps")
    rhr = distinct_rows(t["resting_heart_rate"], KEY).groupBy(*KEY).agg(F.max("value").alias("resting_hr"))
    stress = (
        distinct_rows(t["stress_scores"], KEY)
        .groupBy(*KEY)
        .agg(*[F.max(c).alias(c) for c in ("stress_score", "sleep_points", "exertion_points")])
    )
    sleep = (
        distinct_rows(_by_day(t["sleep_episodes"], "sleep_start_day_in_study"), KEY)
        .groupBy(*KEY)
        .agg(
            F.sum("minutesasleep").cast("long").alias("sleep_minutes"),
            F.count(F.lit(1)).alias("sleep_episodes"),
        )
    )
    temperature = (
        distinct_rows(_by_day(t["computed_temperature"], "sleep_start_day_in_study"), KEY)
        .groupBy(*KEY)
        .agg(F.avg("nightly_temperature").alias("nightly_temperature"))
    )
    return [
        ("glucose", glucose),
        ("hrv", hrv),
        ("steps", steps),
        ("rhr", rhr),
        ("stress", stress),
        ("sleep", sleep),
        ("temperature", temperature),
    ]


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant-day panel (lazy): current reports and daily summaries."""
    t = _t(spark, data_dir)
    spine = current_report_columns(t["daily_reports"], SPINE_COLUMNS)
    return assemble(spine, reduced_sources(t))


def sensor_sources(t: StudyTables) -> list[tuple[str, DataFrame]]:
    """The reduced sources and the daily activity minutes."""
    minutes = [F.max(c).alias(c) for c in ("sedentary", "lightly", "moderately", "very")]
    return [*reduced_sources(t), ("activity", distinct_rows(t["active_minutes"], KEY).groupBy(*KEY).agg(*minutes))]


def sensor_panel(spark: SparkSession, data_dir: str, columns) -> tuple[DataFrame, list[str]]:
    """Current reports with ``columns`` and all daily sensor summaries, activity included, and the names of the latter."""
    t = _t(spark, data_dir)
    sources = sensor_sources(t)
    sensors = [c for _, source in sources for c in source.columns if c not in KEY]
    return assemble(current_report_columns(t["daily_reports"], columns), sources), sensors


def predictor_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Current reports with hormones, phase and everything a hormone model may learn from, and the names of those features.

    Features are the symptom and flow scores, the cycle day and the daily
    sensor summaries; none derives from a hormone.
    """
    answers = [*SYMPTOMS, "flow_volume", "cycle_day"]
    panel, sensors = sensor_panel(spark, data_dir, [*HORMONES, "phase", *answers])
    return encoded_reports(panel), [*answers, *sensors]


def assemble_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the participant-day panel and write it as a Parquet table."""
    path = out_dir or work_path(spark, "assemble_panel", source_tag(data_dir))
    write_table(daily_panel(spark, data_dir), path)
    return spark.read.parquet(path)


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel with baseline-normalised hormones and their trends."""
    return personalized_features(daily_panel(spark, data_dir), HORMONES)


# ------------------------------------------------------------------ summaries


def daily_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep logs per participant and start day, main sleep apart from naps."""
    return daily.daily_sleep(_t(spark, data_dir)["sleep_episodes"])


def daily_exercise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts per participant and start day."""
    return daily.daily_exercise(_t(spark, data_dir)["exercise_sessions"])


def daily_glucose_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily glucose mean, deviation and coefficient of variation."""
    return daily.glucose_variability(_t(spark, data_dir)["glucose_readings"])


def daily_hrv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heart-rate-variability features per participant."""
    return daily.daily_hrv(_t(spark, data_dir)["hrv_details"])


def daily_steps_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total steps per participant and day (0 when every count is null)."""
    return daily.daily_total(_t(spark, data_dir)["step_counts"], "steps", "total_steps")


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: mean, deviation, minimum and maximum of each HRV measure."""
    hrv = _t(spark, data_dir)["hrv_details"]
    return daily.entity_summary(hrv, ["rmssd", "coverage", "low_frequency", "high_frequency"])


def participant_glucose_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: readings and glucose mean, deviation, minimum, maximum."""
    g = _t(spark, data_dir)["glucose_readings"]
    return g.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("glucose_value").alias("glucose_value_mean"),
        F.stddev_samp("glucose_value").alias("glucose_value_std"),
        F.min("glucose_value").alias("glucose_value_min"),
        F.max("glucose_value").alias("glucose_value_max"),
    )


def approx_glucose_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of glucose per participant.

    ``percentile_approx`` keeps a bounded sketch per participant and merges
    sketches across partitions, so a participant holding a large share of the
    readings costs no more memory than any other. With ``accuracy`` 10,000 the
    rank error is at most n / 10,000.
    """
    g = _t(spark, data_dir)["glucose_readings"].where(F.col("glucose_value").isNotNull())
    out = g.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("glucose_value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(ENTITY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_days(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reading days (HyperLogLog++) and exact rows per participant."""
    g = _t(spark, data_dir)["glucose_readings"]
    return g.groupBy(ENTITY).agg(
        F.approx_count_distinct(DAY, rsd).alias("days"),
        F.count(F.lit(1)).alias("readings"),
    )


# ----------------------------------------------------------------------- joins


def join_sleep_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports left-joined with sleep logs at episode grain."""
    t = _t(spark, data_dir)
    reports = hormone_reports(t["daily_reports"]).select(*KEY)
    return join_episodes(reports, t["sleep_episodes"], ["log_id", "minutesasleep", "efficiency"])


def join_common_entities_rhr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports and resting heart rate of participants found in both."""
    t = _t(spark, data_dir)
    reports = hormone_reports(t["daily_reports"]).select(*KEY, "lh")
    rhr = t["resting_heart_rate"].select(*KEY, F.col("value").alias("resting_hr"))
    return join_common_entities(reports, rhr).select(*KEY, "lh", "resting_hr")


def join_entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attributes repeated over each participant's current reports."""
    t = _t(spark, data_dir)
    reports = hormone_reports(t["daily_reports"]).select(*KEY)
    profile = t["participant_profile"].select(ENTITY, "age_band", "height", "weight")
    out = reports.join(profile, ENTITY, "left")
    return out.select(*KEY, "age_band", "height", "weight", body_mass_index().alias("bmi"))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total activity, intense-activity ratio and stress-to-sleep ratio per day.

    Activity rows are kept as they are; stress joins after exact repeats are
    removed, and sleep efficiency comes from the day's longest episode.
    """
    t = _t(spark, data_dir)
    act = t["active_minutes"].select(*KEY, "lightly", "moderately", "very")
    stress = distinct_rows(t["stress_scores"]).select(*KEY, "stress_score")
    eff = daily.longest_episode(t["sleep_episodes"], ["efficiency"])
    out = act.join(stress, list(KEY), "left").join(eff, list(KEY), "left")
    return out.select(
        *KEY,
        "lightly",
        "moderately",
        "very",
        "stress_score",
        "efficiency",
        (F.col("lightly") + F.col("moderately") + F.col("very")).alias("total_activity"),
        safe_ratio(F.col("very"), F.col("lightly") + 1).alias("intense_ratio"),
        safe_ratio(F.col("stress_score"), F.col("efficiency") + 1).alias("stress_sleep_ratio"),
    )


def encoded_reports(reports: DataFrame) -> DataFrame:
    """Symptoms and flow as scores, ``is_weekend`` as 0/1."""
    enc = {c: encode_symptom(c) for c in SYMPTOMS if c in reports.columns}
    if "flow_volume" in reports.columns:
        enc["flow_volume"] = encode_flow("flow_volume")
    if "is_weekend" in reports.columns:
        enc["is_weekend"] = F.col("is_weekend").cast("int")
    return reports.withColumns(enc)


__all__ = [
    "approx_distinct_days",
    "approx_glucose_quantiles",
    "assemble_panel",
    "daily_exercise_summary",
    "daily_glucose_variability",
    "daily_hrv_summary",
    "daily_panel",
    "daily_sleep_summary",
    "daily_steps_total",
    "encoded_reports",
    "entity_summary",
    "feature_panel",
    "interaction_features",
    "join_common_entities_rhr",
    "join_entity_attributes",
    "join_sleep_multiplicity",
    "participant_glucose_summary",
    "predictor_panel",
    "reduced_sources",
    "sensor_panel",
]
