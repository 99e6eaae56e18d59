"""Source loading, coverage audits, restriction and data-quality jobs.

These jobs answer "what do the exports hold, and how well do they line up
with the self-report participants?" before any panel is built. Every source
is reduced to per-participant counts on its own before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions import encode_text_flag, hours_between, parse_entity_ref
from panelspark.operators import audits
from panelspark.operators.quality import finite_in, summary_frame, validate
from panelspark.sources import StudyTables, prune_text_columns, source_tag, work_path, write_table
from panelspark.study import ENTITY, FLOW_SCALE, REQUIRED_SOURCES, SOURCES, SPINE, SYMPTOM_SCALE, SYMPTOMS

SENSOR_SOURCES = (
    "sleep_episodes",
    "stress_scores",
    "resting_heart_rate",
    "active_minutes",
    "glucose_readings",
    "hrv_details",
    "step_counts",
    "computed_temperature",
    "exercise_sessions",
)


def _tables(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


def _main_ids(t: StudyTables) -> DataFrame:
    return t[SPINE].select(ENTITY)


def read_sources(
    spark: SparkSession,
    data_dir: str,
    names=SOURCES,
    required=REQUIRED_SOURCES,
) -> dict[str, DataFrame | None]:
    """Read each named source; an absent optional one maps to ``None``.

    Raises ``FileNotFoundError`` naming the first absent required source.
    """
    t = _tables(spark, data_dir)
    out: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            out[name] = t[name]
        except FileNotFoundError:
            if name in required:
                raise FileNotFoundError(f"required source {name} is missing from {data_dir}") from None
            out[name] = None
    return out


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every study source: status, rows, columns and participants.

    Required sources (self-reports, sleep, stress) must exist; an absent
    optional source is reported as ``MISSING`` with zero counts. Sources are
    read with their declared schemas and NaN as null. Participants are the
    distinct non-null ids (for the survey, the distinct typed-in ids).
    """
    frames = read_sources(spark, data_dir)
    parts = []
    schema = "source string, status string, records bigint, columns int, patients bigint"
    for name, df in frames.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, "MISSING", 0, 0, 0)], schema))
            continue
        who = "participant_id" if name == "cycle_survey" else ENTITY
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct(F.col(who)).alias("patients"),
            ).select(
                F.lit(name).alias("source"),
                F.lit("OK").alias("status"),
                F.col("records").cast("long"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.col("patients").cast("long"),
            )
        )
    return audits._union_all(parts)


def prune_text_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns kept when free-text columns are pruned, with each source's rows."""
    t = _tables(spark, data_dir)
    parts = []
    for name in ("exercise_sessions", "cycle_survey"):
        pruned = prune_text_columns(t[name])
        rows = pruned.agg(F.count(F.lit(1)).alias("rows"))
        kept = spark.createDataFrame([(name, c) for c in pruned.columns], "source string, column_name string")
        parts.append(kept.withColumn("rows", rows.scalar().cast("long")))
    return audits._union_all(parts)


def consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, participants and overlap with the self-report participants."""
    names = (*SENSOR_SOURCES, "participant_profile")
    frames = read_sources(spark, data_dir, names=(SPINE, *names))
    sources = {n: frames[n] for n in names}
    return audits.consistency_report(spark, _main_ids(_tables(spark, data_dir)), sources)


def clean_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit each sensor source and write it restricted to report participants.

    Every source is restricted whatever its counts; the restricted copies and
    the audit table are written below ``out_dir`` (by default a folder of the
    shared work area keyed by the input folder).
    """
    t = _tables(spark, data_dir)
    out_dir = out_dir or work_path(spark, "clean_sources", source_tag(data_dir))
    main = _main_ids(t)
    sources = {n: t[n] for n in SENSOR_SOURCES}
    for name, df in sources.items():
        write_table(audits.restrict_to_entities(df, main), f"{out_dir}/sources/{name}")
    report = audits.restriction_audit(main, sources)
    write_table(report, f"{out_dir}/audit")
    return spark.read.parquet(f"{out_dir}/audit")


def filter_sources_to_spine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restrict high-frequency sources to report participants; report removals."""
    t = _tables(spark, data_dir)
    out_dir = out_dir or work_path(spark, "filter_sources_to_spine", source_tag(data_dir))
    main = _main_ids(t)
    names = ("glucose_readings", "step_counts", "sleep_episodes")
    sources = {n: t[n] for n in names}
    for name, df in sources.items():
        write_table(audits.restrict_to_entities(df, main), f"{out_dir}/{name}")
    cov = audits.entity_coverage(main, sources)
    return cov.select(
        "source",
        F.col("records").cast("long").alias("rows_before"),
        F.col("records_after").cast("long").alias("rows_after"),
        F.col("patients").cast("long").alias("patients_before"),
        F.col("overlap_with_main").cast("long").alias("patients_after"),
        audits.percent(F.col("records") - F.col("records_after"), F.col("records")).alias("removed_percent"),
    )


def common_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants present in the reports and every daily sensor source."""
    t = _tables(spark, data_dir)
    names = (
        SPINE,
        "sleep_episodes",
        "stress_scores",
        "resting_heart_rate",
        "active_minutes",
        "glucose_readings",
        "hrv_details",
        "step_counts",
        "computed_temperature",
    )
    return audits.common_entities({n: t[n] for n in names})


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor source, the report participants it lacks."""
    t = _tables(spark, data_dir)
    names = ("sleep_episodes", "stress_scores", "glucose_readings", "hrv_details", "computed_temperature")
    return audits.missing_entities(_main_ids(t), {n: t[n] for n in names})


def normalize_participant_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers with the typed participant id parsed (-1 if unparsable)."""
    s = _tables(spark, data_dir)["cycle_survey"]
    return s.select("response_id", "participant_id", parse_entity_ref("participant_id").alias(ENTITY))


def regular_cycle_cohort(survey: DataFrame, id_col: str = "participant_id", label: str = "regular_cycle") -> DataFrame:
    """Distinct ids of survey rows labelled exactly ``yes``."""
    return survey.where(F.col(label) == "yes").select(id_col).distinct()


def cohort_from_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants who reported a regular cycle, as typed in the survey."""
    return regular_cycle_cohort(_tables(spark, data_dir)["cycle_survey"])


def encode_mainsleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep logs with the main-sleep text flag as 1 / 0."""
    s = _tables(spark, data_dir)["sleep_episodes"]
    return s.select("log_id", "mainsleep", encode_text_flag("mainsleep").alias("mainsleep_flag"))


def unmapped_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that the symptom and flow encodings cannot map, per column."""
    r = _tables(spark, data_dir)[SPINE]
    mappings = {c: SYMPTOM_SCALE for c in SYMPTOMS}
    mappings["flow_volume"] = FLOW_SCALE
    return audits.label_audit(r, mappings)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant, stress and heart-rate columns with at most one value."""
    t = _tables(spark, data_dir)
    joined = t["stress_scores"].join(t["resting_heart_rate"], ["id", "day_in_study"], "left")
    cols = ["stress_score", "sleep_points", "responsiveness_points", "exertion_points", "value", "error"]
    return audits.distinct_values_per_entity(joined, cols).select(
        "column_name", ENTITY, F.col("distinct_values").cast("long"), "constant"
    )


def validate_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check report and sensor rows against domain rules; quarantine failures.

    Sources are read raw (NaN kept), so a NaN hormone reading counts as not
    finite. Passing and quarantined rows are written below ``out_dir``; the
    result lists each broken rule with its failure and row counts.
    """
    t = StudyTables(spark, data_dir, nan_as_null=False)
    out_dir = out_dir or work_path(spark, "validate_and_quarantine", source_tag(data_dir))
    checks = {
        "daily_reports": {
            "day_in_study": F.col("day_in_study") >= 1,
            "lh": finite_in("lh", 0.0, 10000.0),
            "estrogen": finite_in("estrogen", 0.0, 10000.0),
            "pdg": finite_in("pdg", 0.0, 10000.0),
        },
        "resting_heart_rate": {"value": F.col("value").between(25, 220)},
        "glucose_readings": {
            "glucose_value": F.col("glucose_value").isNull() | F.col("glucose_value").between(1.0, 30.0),
            "day_in_study": F.col("day_in_study") >= 1,
        },
        "sleep_episodes": {
            "end_time": F.col("end_time") > F.col("start_time"),
            "efficiency": F.col("efficiency").between(0, 100),
        },
    }
    rows: list[tuple[str, str, int, int]] = []
    for source, rules in checks.items():
        rows += validate(spark, source, t[source], rules, out_dir)
    return summary_frame(spark, rows)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings and reports arrive, per source and participant.

    Glucose delay is upload time less reading time. A report's delay is its
    submission time less the midnight that ends its report day (enrolment
    date plus the study day); reports of participants without a profile are
    left out.
    """
    t = _tables(spark, data_dir)
    g = t["glucose_readings"].select(
        F.lit("glucose_readings").alias("source"), ENTITY, hours_between("reading_time", "synced_at").alias("_d")
    )
    profile = t["participant_profile"].select(ENTITY, "enrolment_date")
    r = t[SPINE].select(ENTITY, "day_in_study", "submitted_at").join(profile, ENTITY, "inner")
    day_end = F.date_add(F.col("enrolment_date"), F.col("day_in_study")).cast(T.TimestampNTZType())
    rd = r.select(F.lit("daily_reports").alias("source"), ENTITY, hours_between(day_end, F.col("submitted_at")).alias("_d"))
    both = g.unionByName(rd)
    return both.groupBy("source", ENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") > 24).alias("late_rows"),
        F.max("_d").alias("max_delay_hours"),
    )
