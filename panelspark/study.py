"""Preset for the menstrual-health study tables.

Column names are parameters everywhere in the library; this module gathers the
names, label scales and thresholds that the study's exports use, so that jobs
in ``panelspark.plans`` can refer to them in one place.
"""

from __future__ import annotations

ENTITY = "id"
DAY = "day_in_study"
KEY = (ENTITY, DAY)
SUBMITTED = "submitted_at"

# Hormone readings of the daily self-report; the three regression targets.
HORMONES = ("lh", "estrogen", "pdg")

# The twelve self-reported symptom columns, in export order.
SYMPTOMS = (
    "appetite",
    "exerciselevel",
    "headaches",
    "cramps",
    "sorebreasts",
    "fatigue",
    "sleepissue",
    "moodswing",
    "stress",
    "foodcravings",
    "indigestion",
    "bloating",
)

# Symptom scale: exact, case-sensitive label -> score. The one-character
# digits '0'..'5' are accepted as already-scored answers.
SYMPTOM_SCALE = {
    "Not at all": 0,
    "Very Low/Little": 1,
    "Very Low": 1,
    "Low": 2,
    "Moderate": 3,
    "High": 4,
    "Very High": 5,
    "0": 0,
    "1": 1,
    "2": 2,
    "3": 3,
    "4": 4,
    "5": 5,
}

# Menstrual flow scale: exact, case-sensitive label -> score.
FLOW_SCALE = {
    "Not at all": 0,
    "Spotting / Very Light": 1,
    "Light": 2,
    "Somewhat Light": 2,
    "Moderate": 3,
    "Somewhat Heavy": 4,
    "Heavy": 5,
    "Very Heavy": 6,
}

# Phrases that mark a menstrual-phase row, tried in this order.
MENSTRUAL_PHRASES = ("menstruation", "menstrual", "period", "bleeding")

# Columns of the seven hormone-derived features, by suffix.
DERIVED_SUFFIXES = (
    "_normalized",
    "_rolling_mean",
    "_rolling_std",
    "_personal_mean",
    "_deviation",
    "_daily_change",
    "_cumulative",
)

# Report metadata that is never a predictor.
METADATA = ("study_interval", "is_weekend")

# Free-text column markers: a column whose lower-cased name contains one of
# these is dropped by the pruned reader.
TEXT_MARKERS = ("comment", "note", "desc", "source")

# Feature categories for reporting: category -> name stems matched as
# lower-cased substrings. Categories may overlap; a feature matching none of
# them counts as "other".
FEATURE_CATEGORIES = (
    ("sleep", ("sleep",)),
    ("stress", ("stress",)),
    ("heart", ("heart", "bpm")),
    ("temperature", ("temp", "temperature")),
    ("respiratory", ("respiratory", "breathing")),
    ("exercise", ("exercise", "activity")),
    ("glucose", ("glucose",)),
    (
        "symptom",
        ("appetite", "headache", "cramp", "breast", "fatigue", "mood", "food", "indigestion", "bloating"),
    ),
)

SEED = 42
TEST_FRACTION = 0.2

# Sensor and report tables of the study, by role.
SPINE = "daily_reports"
SOURCES = (
    "daily_reports",
    "sleep_episodes",
    "stress_scores",
    "resting_heart_rate",
    "active_minutes",
    "glucose_readings",
    "hrv_details",
    "step_counts",
    "computed_temperature",
    "exercise_sessions",
    "participant_profile",
    "cycle_survey",
)
REQUIRED_SOURCES = ("daily_reports", "sleep_episodes", "stress_scores")

# Day column of each episode source, aligned to ``day_in_study`` before joins.
EPISODE_DAY = {
    "sleep_episodes": "sleep_start_day_in_study",
    "computed_temperature": "sleep_start_day_in_study",
    "exercise_sessions": "start_day_in_study",
}
