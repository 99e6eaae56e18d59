"""The regular-cycle cohort and its daily panel."""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import parse_entity_ref, safe_ratio
from panelspark.operators import daily
from panelspark.operators.current import current_report_columns
from panelspark.operators.joins import assemble, distinct_rows
from panelspark.plans.panel import encoded_reports
from panelspark.sources import StudyTables, source_tag, work_path, write_and_reload
from panelspark.study import ENTITY, KEY, SUBMITTED


def regular_cycle_ids(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Participant ids answering exactly ``yes``; ``None`` if the survey is absent or damaged.

    The ids are written as a table, so that a damaged file shows here and not
    in the middle of a later job.
    """
    path = work_path(spark, "regular_cycle_ids", source_tag(data_dir))
    try:
        survey = StudyTables(spark, data_dir)["cycle_survey"]
        ids = survey.where(F.col("regular_cycle") == "yes").select(parse_entity_ref("participant_id").alias(ENTITY))
        return write_and_reload(spark, ids.where(F.col(ENTITY) >= 0).distinct(), path)
    except (FileNotFoundError, PySparkException, Py4JError):
        return None


def cohort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel of the regular-cycle cohort with interaction terms."""
    t = StudyTables(spark, data_dir)
    raw = t["daily_reports"]
    reports = current_report_columns(raw, [c for c in raw.columns if c not in (SUBMITTED, "notes", "phase", "study_interval", "is_weekend")])
    cohort = regular_cycle_ids(spark, data_dir)
    if cohort is not None:
        reports = reports.join(cohort, ENTITY, "left_semi")
    spine = encoded_reports(reports)
    sleep = daily.daily_sleep(t["sleep_episodes"]).select(
        *KEY, "main_minutes_asleep", F.col("main_efficiency").alias("efficiency"), "total_minutes_asleep"
    )
    stress = distinct_rows(t["stress_scores"]).select(*KEY, "stress_score", "sleep_points", "exertion_points")
    rhr = t["resting_heart_rate"].select(*KEY, F.col("value").alias("resting_hr"))
    act = t["active_minutes"].groupBy(*KEY).agg(
        *[F.avg(c).alias(c) for c in ("sedentary", "lightly", "moderately", "very")]
    )
    glucose = daily.glucose_variability(t["glucose_readings"])
    panel = assemble(spine, [("sleep", sleep), ("stress", stress), ("rhr", rhr), ("activity", act), ("glucose", glucose)])
    return panel.withColumns(
        {
            "total_activity": F.col("lightly") + F.col("moderately") + F.col("very"),
            "intense_ratio": safe_ratio(F.col("very"), F.col("lightly") + 1),
            "stress_sleep_ratio": safe_ratio(F.col("stress_score"), F.col("efficiency") + 1),
        }
    )
