"""Declared schemas of the study's exports.

Reading with a declared schema keeps types stable across files and formats
(a CSV copy and a Parquet copy of a source load to the same types) and lets
the reader skip schema inference, which costs a full pass at scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

from panelspark.study import SYMPTOMS


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()

STUDY_SCHEMAS: dict[str, T.StructType] = {
    "daily_reports": _schema(
        ("id", L),
        ("day_in_study", I),
        ("study_interval", I),
        ("is_weekend", B),
        ("lh", D),
        ("estrogen", D),
        ("pdg", D),
        *[(c, S) for c in SYMPTOMS],
        ("flow_volume", S),
        ("phase", S),
        ("cycle_day", I),
        ("submitted_at", TS),
        ("notes", S),
    ),
    "sleep_episodes": _schema(
        ("log_id", L),
        ("id", L),
        ("sleep_start_day_in_study", I),
        ("sleep_end_day_in_study", I),
        ("start_time", TS),
        ("end_time", TS),
        ("duration", L),
        ("minutesasleep", I),
        ("minutesawake", I),
        ("minutestofallasleep", I),
        ("minutesafterwakeup", I),
        ("efficiency", I),
        ("mainsleep", S),
        ("type", S),
    ),
    "stress_scores": _schema(
        ("id", L),
        ("day_in_study", I),
        ("stress_score", I),
        ("sleep_points", I),
        ("responsiveness_points", I),
        ("exertion_points", I),
        ("status", S),
        ("calculation_failed", B),
    ),
    "resting_heart_rate": _schema(("id", L), ("day_in_study", I), ("value", D), ("error", D)),
    "active_minutes": _schema(
        ("id", L),
        ("day_in_study", I),
        ("sedentary", I),
        ("lightly", I),
        ("moderately", I),
        ("very", I),
    ),
    "glucose_readings": _schema(
        ("id", L),
        ("day_in_study", I),
        ("reading_time", TS),
        ("glucose_value", D),
        ("synced_at", TS),
    ),
    "hrv_details": _schema(
        ("id", L),
        ("day_in_study", I),
        ("reading_time", TS),
        ("rmssd", D),
        ("coverage", D),
        ("low_frequency", D),
        ("high_frequency", D),
    ),
    "step_counts": _schema(("id", L), ("day_in_study", I), ("reading_time", TS), ("steps", L)),
    "computed_temperature": _schema(
        ("id", L),
        ("sleep_start_day_in_study", I),
        ("sleep_end_day_in_study", I),
        ("nightly_temperature", D),
        ("baseline_relative_sample_sum", D),
        ("baseline_relative_nightly_standard_deviation", D),
        ("temperature_samples", I),
    ),
    "exercise_sessions": _schema(
        ("log_id", L),
        ("id", L),
        ("start_day_in_study", I),
        ("start_time", TS),
        ("activity_name", S),
        ("duration", L),
        ("calories", I),
        ("averageheartrate", I),
        ("steps", L),
        ("distance", D),
        ("description", S),
    ),
    "participant_profile": _schema(
        ("id", L),
        ("age_band", S),
        ("height", D),
        ("weight", D),
        ("enrolment_date", T.DateType()),
    ),
    "cycle_survey": _schema(
        ("response_id", L),
        ("participant_id", S),
        ("regular_cycle", S),
        ("answered_day", I),
        ("comments", S),
    ),
}
