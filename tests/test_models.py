"""Model helpers on a planted signal, and the out-of-fold and per-entity rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import models as m


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a known signal: y = 3 * a - 2 * b + entity offset + noise.
    rng = np.random.default_rng(11)
    rows = []
    for e in range(30):
        off = rng.normal()
        for d in range(1, 21):
            a, b, c = rng.normal(), rng.normal(), rng.normal()
            y = 3 * a - 2 * b + off + 0.1 * rng.normal()
            rows.append((e, d, float(a), float(b), None if d % 9 == 0 else float(c), float(y)))
    return spark.createDataFrame(rows, "id long, day_in_study int, a double, b double, c double, y double")


def test_forest_beats_the_mean_and_ranks_planted_features(spark, planted):
    train = planted.where(F.col("id") < 24)
    test = planted.where(F.col("id") >= 24)
    fitted = m.fit(train, ["a", "b", "c"], "y", m.random_forest(20, 6))
    r = m.r2_rmse(fitted.predict(test), "y").first()
    assert r.r2 > 0.5
    imp = dict(fitted.importances())
    assert imp["a"] > imp["c"] and imp["b"] > imp["c"]


def test_booster_fits(spark, planted):
    fitted = m.fit(planted, ["a", "b"], "y", m.boosted_trees(10, 3, 0.3))
    assert m.r2_rmse(fitted.predict(planted), "y").first().r2 > 0.5


def test_tree_memory_budget_is_bounded_and_leaves_the_trees_unchanged(spark, planted):
    assert m._megabytes("4g") == 4096
    assert m._megabytes("512m") == 512
    assert m._megabytes("1073741824") == 1024
    budget = m.tree_memory_mb(spark)
    assert 16 <= budget <= 256
    base = m.random_forest(10, 5)
    plain = m.fit(planted, ["a", "b", "c"], "y", base)
    tight = m.fit(planted, ["a", "b", "c"], "y", base.copy({base.maxMemoryInMB: 1}))
    assert plain.pipeline.stages[-1].getMaxMemoryInMB() == budget
    assert tight.pipeline.stages[-1].getMaxMemoryInMB() == 1
    a = plain.predict(planted).select("id", "day_in_study", "prediction")
    b = tight.predict(planted).select("id", "day_in_study", F.col("prediction").alias("p2"))
    assert a.join(b, ["id", "day_in_study"]).where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0
