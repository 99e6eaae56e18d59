"""Exact medians and PLS against NumPy statements of the same formulas."""

from __future__ import annotations

import numpy as np

from panelspark.operators.pls import fit_pls, in_sample_r2
from panelspark.operators.quantiles import exact_medians


def test_exact_medians_match_numpy_even_with_tiny_collect_limit(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=2001)
    b = np.round(rng.exponential(size=1000), 1)  # many ties
    rows = [(float(a[i]), float(b[i]) if i < 1000 else None, None) for i in range(2001)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for limit in (50_000, 10):
        got = exact_medians(df, ["a", "b", "c"], buckets=8, collect_limit=limit)
        assert got["a"] == float(np.median(a))
        assert abs(got["b"] - float(np.median(b))) < 1e-12
        assert got["c"] is None


def test_exact_medians_with_a_dominant_value_on_each_side_of_the_middle(spark):
    # Even count whose two middle ranks are the last 0 and the first 7; both
    # values repeat far beyond the collection size.
    values = [-3.0] + [0.0] * 600 + [7.0] * 500 + [8.0] + [9.0] * 100
    df = spark.createDataFrame([(v,) for v in values], "a double")
    for buckets in (2, 8, 4096):
        got = exact_medians(df, ["a"], buckets=buckets, collect_limit=10)
        assert got["a"] == float(np.median(values))


def _nipals(x, y, ncomp):
    """Row-level PLS2 (NIPALS) on standardised data: weights and Y loadings."""
    x = (x - x.mean(0)) / x.std(0)
    y = (y - y.mean(0)) / y.std(0)
    ws, qs = [], []
    for _ in range(ncomp):
        u = y[:, [0]]
        for _ in range(500):
            w = x.T @ u
            w /= np.linalg.norm(w)
            t = x @ w
            q = y.T @ t / (t.T @ t)
            u_new = y @ q / (q.T @ q)
            if np.allclose(u_new, u, atol=1e-14):
                break
            u = u_new
        p = x.T @ t / (t.T @ t)
        x = x - t @ p.T
        y = y - t @ q.T
        ws.append(w[:, 0])
        qs.append(q[:, 0])
    return np.column_stack(ws), np.column_stack(qs)


def test_pls_weights_and_vip_match_row_level_nipals(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 5))
    y = np.column_stack([x[:, 0] + 0.5 * x[:, 1], x[:, 2] - x[:, 0], rng.normal(size=300)]) + 0.1 * rng.normal(size=(300, 3))
    cols = [f"x{i}" for i in range(5)] + ["y0", "y1", "y2"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])], ", ".join(f"{c} double" for c in cols))
    model = fit_pls(df, cols[:5], cols[5:], 3)
    w_ref, q_ref = _nipals(x, y, 3)
    assert np.allclose(np.abs(model.weights), np.abs(w_ref), atol=1e-6)
    assert np.allclose(np.abs(model.y_loadings), np.abs(q_ref), atol=1e-6)
    vip = model.vip()
    assert abs((vip**2).sum() - 5) < 1e-9
    s = (q_ref**2).sum(0)
    assert np.allclose(vip, np.sqrt(5 * (w_ref**2 @ s) / s.sum()), atol=1e-6)
    r2 = in_sample_r2(df, model)
    assert r2["y0"] > 0.9 and r2["y2"] < 0.2


def test_vip_job_law(spark, sf001):
    from panelspark.plans.screening import vip_scores

    rows = vip_scores(spark, sf001).collect()
    assert abs(sum(r.vip**2 for r in rows) - len(rows)) < 1e-6
    assert {r.tier for r in rows} <= {"high", "moderate", "low"}
