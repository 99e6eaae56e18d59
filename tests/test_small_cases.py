"""Small hand-worked cases for windows, metrics, encodings, joins and audits."""

from __future__ import annotations

import math

import pytest

from panelspark.functions import  phase_flags
from panelspark.operators import audits
from panelspark.operators import evaluation as ev
from panelspark.operators.joins import join_episodes
from panelspark.operators.preprocess import MedianImputer, PopulationScaler
from panelspark.operators.sampling import entity_split
from panelspark.operators.windows import baseline_normalize, phase_baseline_normalize, trend_features


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_trend_features_on_a_series_with_a_gap(spark):
    rows = [(1, 1, 2.0), (1, 2, None), (1, 3, 4.0), (1, 4, 6.0), (1, 7, None), (1, 8, 12.0)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, v double")
    out = baseline_normalize(df, ["v"])
    out = trend_features(out, ["v"]).orderBy("day_in_study").collect()
    expected = [
        # normalized, rolling_mean, rolling_std, deviation, daily_change, cumulative
        (0.666667, 2, 0, -4, 0, 2),
        (None, 2, 0, None, 0, None),
        (1.333333, 3, 1.414214, -2, 0, 6),
        (2, 4, 2, 0, 2, 12),
        (None, 4, 2, None, 0, None),
        (4, 6, 4.320494, 6, 0, 24),
    ]
    for r, e in zip(out, expected):
        got = (r.v_normalized, r.v_rolling_mean, r.v_rolling_std, r.v_deviation, r.v_daily_change, r.v_cumulative)
        assert all(close(g, x) for g, x in zip(got, e)), (got, e)
        assert close(r.v_personal_mean, 6.0)


def test_baseline_is_null_when_first_rows_are_empty_or_not_positive(spark):
    rows = [(1, d, None) for d in (1, 2, 3)] + [(1, 4, 5.0)] + [(2, 1, -1.0), (2, 2, 0.0), (2, 3, 1.0), (2, 4, 3.0)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, v double")
    out = baseline_normalize(df, ["v"]).collect()
    assert all(r.v_normalized is None for r in out)


def test_phase_baseline_prefers_menstrual_over_period(spark):
    rows = [(1, 1, "period", 10.0), (1, 2, "Menstrual", 2.0), (1, 3, "Luteal", 9.0), (1, 4, "Menstrual", 4.0)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, phase string, v double")
    out = {r.day_in_study: r.v_normalized for r in phase_baseline_normalize(df, ["v"]).collect()}
    assert close(out[1], 10.0 / 3.0) and close(out[2], 2.0 / 3.0)


def test_phase_baseline_has_no_fallback_when_matched_value_is_null(spark):
    rows = [(1, 1, "Menstrual", None), (1, 2, "Luteal", 9.0)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, phase string, v double")
    assert all(r.v_normalized is None for r in phase_baseline_normalize(df, ["v"]).collect())


def test_rolling_mean_of_one_to_eight_and_single_row_entities(spark):
    rows = [(1, d, float(d)) for d in range(1, 9)] + [(2, 1, 5.0)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, v double")
    out = {(r.id, r.day_in_study): r for r in trend_features(df, ["v"]).collect()}
    assert close(out[(1, 8)].v_rolling_mean, 5.0)
    assert out[(2, 1)].v_rolling_mean is None and out[(2, 1)].v_cumulative is None


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame(
        [("t", "m", 1, 0.0, 1.0), ("t", "m", 1, 2.0, 1.0), ("t", "m", 2, 2.0, 3.0), ("t", "m", 2, 4.0, 5.0)],
        "target string, model string, id long, y double, p double",
    )
    m = ev.regression_metrics(df).first()
    assert close(m.mae, 1) and close(m.mse, 1) and close(m.rmse, 1) and close(m.r2, 0.5)
    assert close(m.mape, 56.25) and close(m.y_mean, 2) and close(m.y_std, 1.414214)
    assert close(ev.pearson(df).first().pearson_r, 0.852803)
    assert close(ev.spearman(df).first().spearman_r, 0.833333)
    line = ev.calibration_line(df).first()
    assert close(line.slope, 1.0) and close(line.intercept, 0.5)


def test_constant_truth_gives_r2_one_or_zero_and_null_correlation(spark):
    exact = spark.createDataFrame([("t", "a", 3.0, 3.0), ("t", "a", 3.0, 3.0), ("t", "b", 3.0, 3.0), ("t", "b", 3.0, 4.0)],
                                  "target string, model string, y double, p double")
    r2 = {r.model: r.r2 for r in ev.regression_metrics(exact).collect()}
    assert r2 == {"a": 1.0, "b": 0.0}
    assert all(r.pearson_r is None for r in ev.pearson(exact).collect())


def test_average_rank_matches_brute_force_with_ties_and_many_buckets(spark):
    import random

    rng = random.Random(7)
    values = [rng.choice(range(40)) for _ in range(400)] + [5] * 150  # a hot value
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    got = {r.v: r.rank for r in ev.average_rank(df, ["g"], "v", buckets=16).collect()}
    s = sorted(values)
    for v in set(values):
        first = s.index(v) + 1
        last = len(s) - s[::-1].index(v)
        assert close(got[float(v)], (first + last) / 2.0)


def test_histogram_bins_cover_every_row_and_last_bin_holds_max(spark):
    df = spark.createDataFrame(
        [("t", "m", float(i), float(i % 7)) for i in range(61)], "target string, model string, y double, p double"
    )
    h = ev.diagnostic_histograms(df).where("series = 'residual'").collect()
    assert len(h) == 30 and sum(r.value for r in h) == 61
    y = ev.diagnostic_histograms(df).where("series = 'y'").orderBy("bin").collect()
    assert close(sum(r.value * (r.upper - r.lower) for r in y), 1.0)
    assert close(y[-1].upper, 60.0)


def test_episode_join_keeps_one_row_per_episode(spark):
    reports = spark.createDataFrame([(1, 5)], "id long, day_in_study int")
    sleep = spark.createDataFrame(
        [(1, 5, 10, 300), (1, 5, 11, 40)], "id long, sleep_start_day_in_study int, log_id long, minutesasleep int"
    )
    assert join_episodes(reports, sleep, ["log_id", "minutesasleep"]).count() == 2


def test_coverage_and_restriction_audit(spark):
    main = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "id long")
    src = spark.createDataFrame([(3,), (4,), (5,), (5,)], "id long")
    r = audits.restriction_audit(main, {"s": src}).first()
    assert (r.patients, r.overlap_with_main, r.missing_patients, r.extra_patients) == (3, 2, 2, 1)
    assert close(r.overlap_percent, 50.0) and (r.records, r.records_after) == (4, 2)
    missing = sorted(x.id for x in audits.missing_entities(main, {"s": src}).collect())
    assert missing == [1, 2]
    assert sorted(x.id for x in audits.restrict_to_entities(src, main).collect()) == [3, 4]


def test_constant_and_sparse_screening(spark):
    rows = [(7.0, None if i < 8 else 1.0, None if i < 9 else float(i)) for i in range(10)]
    rows[2] = (None, rows[2][1], rows[2][2])
    df = spark.createDataFrame(rows, "a double, b double, c double")
    prof = {r.column_name: r for r in audits.column_profile(df, ["a", "b", "c"]).collect()}
    assert prof["a"].constant
    flags = {r.column_name: r for r in audits.sparsity_flags(df, ["b", "c"]).collect()}
    assert not flags["b"].drop_over_80 and flags["c"].drop_over_80
    assert flags["b"].keep_10_present and flags["c"].keep_10_present


def test_entity_split_of_eleven(spark):
    ids = spark.createDataFrame([(i,) for i in range(11)], "id long")
    sides = [r.set for r in entity_split(ids).collect()]
    assert sides.count("test") == 3 and sides.count("train") == 8


def test_median_fill_and_population_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    model = MedianImputer(["x"]).fit(df)
    assert model.medians["x"] == 2.5
    assert model.transform(df).where("x IS NULL").count() == 0
    scaler = PopulationScaler(["x"]).fit(df.dropna())
    mean, scale = scaler.stats["x"]
    assert close(mean, 2.5) and close(scale, 1.118034)


def test_split_overlap_fails_the_job(spark):
    bad = spark.createDataFrame([(1, "train"), (1, "test"), (2, "train")], "patient_id long, set string")
    with pytest.raises(Exception):
        audits.split_overlap(bad).collect()
    good = spark.createDataFrame([(1, "train"), (2, "test")], "patient_id long, set string")
    assert audits.split_overlap(good).first().overlap == 0


def test_current_rows_keeps_latest_and_counts_versions(spark):
    from datetime import datetime

    from panelspark.operators.current import current_rows

    t1, t2 = datetime(2023, 1, 1, 20), datetime(2023, 1, 3, 9)
    rows = [(1, 1, 5.0, t1), (1, 1, 5.0, t1), (1, 1, 6.0, t2), (1, 2, float("nan"), t1)]
    df = spark.createDataFrame(rows, "id long, day_in_study int, lh double, submitted_at timestamp_ntz")
    out = {r.day_in_study: r for r in current_rows(df, versions_col="versions").collect()}
    assert out[1].lh == 6.0 and out[1].versions == 2 and out[2].versions == 1


def test_exercise_summary_weights_heart_rate_by_duration(spark):
    from panelspark.operators.daily import daily_exercise

    rows = [(1, 1, "run", 60000, 10, 150), (1, 1, "bike", 180000, 20, 110), (1, 1, "walk", 60000, 5, None)]
    df = spark.createDataFrame(
        rows, "id long, start_day_in_study int, activity_name string, duration long, calories int, averageheartrate int"
    )
    r = daily_exercise(df).first()
    assert close(r.avg_heart_rate, 120.0) and close(r.exercise_minutes, 5.0) and r.activities == ["bike", "run", "walk"]
