"""Every exactly-defined job against its DuckDB statement, on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest
from conftest import assert_same_rows, duck

from panelspark.plans import reference_sql

# Job name -> module of panelspark that defines it (and the function name there).
JOBS = {
    "adherence_gaps": ("plans.adherence", "adherence_gaps"),
    "approx_distinct_days": ("plans.panel", "approx_distinct_days"),
    "assemble_panel": ("plans.panel", "assemble_panel"),
    "baseline_normalize": ("plans.reports", "baseline_normalize"),
    "best_model": ("plans.evaluation", "best_model"),
    "calibration_line": ("plans.evaluation", "calibration_line"),
    "clean_sources": ("plans.coverage", "clean_sources"),
    "cohort_from_survey": ("plans.coverage", "cohort_from_survey"),
    "common_entities": ("plans.coverage", "common_entities"),
    "complete_cases": ("plans.reports", "complete_cases"),
    "completeness": ("plans.screening", "completeness"),
    "consensus_importance": ("plans.screening", "consensus_importance"),
    "consistency_report": ("plans.coverage", "consistency_report"),
    "constant_columns": ("plans.coverage", "constant_columns"),
    "cumulative_sum": ("plans.reports", "cumulative_sum"),
    "cycle_regularity_check": ("plans.cycles", "cycle_regularity_check"),
    "daily_change": ("plans.reports", "daily_change"),
    "daily_exercise_summary": ("plans.panel", "daily_exercise_summary"),
    "daily_glucose_variability": ("plans.panel", "daily_glucose_variability"),
    "daily_hrv_summary": ("plans.panel", "daily_hrv_summary"),
    "daily_sleep_summary": ("plans.panel", "daily_sleep_summary"),
    "daily_steps_total": ("plans.panel", "daily_steps_total"),
    "dedupe_daily_reports": ("plans.reports", "dedupe_daily_reports"),
    "diagnostic_histograms": ("plans.evaluation", "diagnostic_histograms"),
    "encode_flow": ("plans.reports", "encode_flow"),
    "encode_mainsleep": ("plans.coverage", "encode_mainsleep"),
    "encode_phase": ("plans.reports", "encode_phase"),
    "encode_symptoms": ("plans.reports", "encode_symptoms"),
    "entity_summary": ("plans.panel", "entity_summary"),
    "exercise_glucose_response": ("plans.physiology", "exercise_glucose_response"),
    "feature_sets": ("plans.screening", "feature_sets"),
    "feature_target_correlation": ("plans.screening", "feature_target_correlation"),
    "filter_sources_to_spine": ("plans.coverage", "filter_sources_to_spine"),
    "glucose_daily_variability_windowed": ("plans.adherence", "glucose_daily_variability_windowed"),
    "hormone_phase_alignment": ("plans.cycles", "hormone_phase_alignment"),
    "impute_median": ("plans.screening", "impute_median"),
    "interaction_features": ("plans.panel", "interaction_features"),
    "join_common_entities": ("plans.panel", "join_common_entities_rhr"),
    "join_entity_attributes": ("plans.panel", "join_entity_attributes"),
    "join_sleep_multiplicity": ("plans.panel", "join_sleep_multiplicity"),
    "late_arrival_audit": ("plans.coverage", "late_arrival_audit"),
    "leaderboard": ("plans.evaluation", "leaderboard"),
    "load_sources": ("plans.coverage", "load_sources"),
    "mean_importance": ("plans.screening", "mean_importance"),
    "missing_entities": ("plans.coverage", "missing_entities"),
    "model_coverage": ("plans.reports", "model_coverage"),
    "normalize_participant_ref": ("plans.coverage", "normalize_participant_ref"),
    "overnight_physiology": ("plans.physiology", "overnight_physiology"),
    "ovulation_sensor_profile": ("plans.cycles", "ovulation_sensor_profile"),
    "participant_glucose_summary": ("plans.panel", "participant_glucose_summary"),
    "pearson_agreement": ("plans.evaluation", "pearson_agreement"),
    "personal_deviation": ("plans.reports", "personal_deviation"),
    "personalized_features": ("plans.reports", "personalized_features"),
    "phase_baseline_normalize": ("plans.reports", "phase_baseline_normalize"),
    "phase_flags": ("plans.reports", "phase_flags"),
    "phase_hormone_profile": ("plans.reports", "phase_hormone_profile"),
    "premenstrual_symptoms": ("plans.cycles", "premenstrual_symptoms"),
    "prune_text_columns": ("plans.coverage", "prune_text_columns_report"),
    "regression_metrics": ("plans.evaluation", "regression_metrics"),
    "residuals": ("plans.evaluation", "residuals"),
    "rolling_mean": ("plans.reports", "rolling_mean"),
    "rolling_std": ("plans.reports", "rolling_std"),
    "sleep_regularity": ("plans.adherence", "sleep_regularity"),
    "sparse_columns": ("plans.reports", "sparse_columns"),
    "spearman_agreement": ("plans.evaluation", "spearman_agreement"),
    "standardize": ("plans.screening", "standardize"),
    "stream_glucose_daily": ("streaming.glucose", "stream_glucose_daily"),
    "top_features": ("plans.screening", "top_features"),
    "unmapped_label_audit": ("plans.coverage", "unmapped_label_audit"),
    "upsert_late_reports": ("plans.report_table", "upsert_late_reports"),
    "validate_and_quarantine": ("plans.coverage", "validate_and_quarantine"),
}

SQL = reference_sql()


def job(name):
    module, fn = JOBS[name]
    return getattr(importlib.import_module(f"panelspark.{module}"), fn)


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    actual = job(name)(spark, sf001).toPandas()
    expected = duck(SQL[name], sf001)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    """The same statements on a small copy of the tables full of nulls,
    repeated rows and repeated keys."""
    actual = job(name)(spark, odd_dir).toPandas()
    expected = duck(SQL[name], odd_dir)
    assert_same_rows(actual, expected)
