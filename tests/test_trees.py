"""Forests and boosters: the same trees however the rows are spread, and few Spark jobs for a fit."""

from __future__ import annotations

import time

import numpy as np
import pytest

from panelspark.operators import models as m
from panelspark.operators import trees


@pytest.fixture(scope="module")
def prepared(spark):
    # Made-up rows: y depends on a and, for large a, on b.
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(size=(3, 3000))
    y = 2 * a + np.where(a > 0, b, 0) + 0.1 * rng.normal(size=3000)
    rows = spark.createDataFrame([tuple(map(float, row)) for row in zip(a, b, c, y)], "a double, b double, c double, y double").repartition(6)
    found = m.prepare(rows, ["a", "b", "c"], ["y"])
    yield found
    found.release()


def _same(first: trees.TreesModel, second: trees.TreesModel) -> bool:
    return len(first.trees) == len(second.trees) > 0 and all(
        np.array_equal(p.feature, q.feature) and np.array_equal(p.bin, q.bin) and np.allclose(p.value, q.value) for p, q in zip(first.trees, second.trees)
    )


@pytest.mark.parametrize("learner", [lambda: m.boosted_trees(100, 6), lambda: m.random_forest(100, 10)])
def test_a_fit_takes_few_jobs_however_many_trees_it_has(spark, prepared, learner):
    group = f"fit-{id(learner)}"
    spark.sparkContext.setJobGroup(group, "fit")
    try:
        fitted = prepared.fit("y", learner())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 30
    scored = fitted.pipeline.stages[-1].transform(prepared.rows)
    assert m.r2_rmse(scored, "y").first().r2 > 0.95


def test_a_booster_spread_over_tasks_grows_the_same_trees(prepared, monkeypatch):
    alone = prepared.fit("y", m.boosted_trees(5, 4)).pipeline.stages[-1]
    monkeypatch.setattr(trees, "BOOSTED_ROWS", 1000)
    monkeypatch.setattr(trees, "SPREAD_ROWS", 1000)
    start = time.perf_counter()
    assert _same(alone, prepared.fit("y", m.boosted_trees(5, 4)).pipeline.stages[-1])
    # Tasks that wait for one another at every level would take a second for each, 25 in all.
    assert time.perf_counter() - start < 20


def test_a_spread_booster_applies_each_tree_once(spark, prepared, monkeypatch):
    monkeypatch.setattr(trees, "BOOSTED_ROWS", 1000)
    monkeypatch.setattr(trees, "SPREAD_ROWS", 1000)
    applied, plain = spark.sparkContext.accumulator(0), trees.Tree.predict

    def predict(tree, codes):
        applied.add(1)
        return plain(tree, codes)

    monkeypatch.setattr(trees.Tree, "predict", predict)
    prepared.fit("y", m.boosted_trees(5, 4))
    # Three tasks hold the rows, and nothing follows the last tree.
    assert applied.value == 4 * 3


def test_tables_too_large_for_a_task_still_get_a_whole_forest(prepared, monkeypatch):
    monkeypatch.setattr(trees, "HELD_BYTES", 1000)
    fitted = prepared.fit("y", m.random_forest(7, 5)).pipeline.stages[-1]
    assert fitted.getNumTrees == 7
    assert m.r2_rmse(fitted.transform(prepared.rows), "y").first().r2 > 0.8


def test_every_leaf_has_enough_rows_and_the_mean_of_its_labels():
    rng = np.random.default_rng(2)
    codes, label = rng.integers(0, 9, (4, 500)).astype(np.uint8), rng.normal(size=500)
    for room in (1, 1000):
        tree, leaf = trees.grow(codes, label, None, 8, 20, 9, room)
        ends, place, rows = np.unique(leaf, return_inverse=True, return_counts=True)
        assert len(ends) > 5 and rows.min() >= 20 and not tree.left[ends].any()
        assert np.allclose(tree.value[ends], np.bincount(place, label) / rows)
        assert np.allclose(tree.predict(codes), tree.value[leaf])


def test_features_with_few_values_are_cut_between_all_of_them(spark):
    rows = spark.createDataFrame([([float(i % 3), float(i)],) for i in range(1000)], "x array<double>")
    few, many = trees.find_cuts(rows, 32)
    assert few.tolist() == [0.5, 1.5]
    assert len(many) == 31 and np.ptp(np.diff(many)) <= 1


@pytest.mark.parametrize(("rows", "depth", "bins"), [(0, 3, 32), (40, 0, 32), (20_000, 9, 256)])
def test_rows_reach_the_leaves_they_were_grown_into(rows, depth, bins):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, bins, (4, rows)).astype(np.uint8)
    tree, leaf = trees.grow(codes, codes[0] + draw.normal(size=rows), None, depth, 1, bins, 1000)
    assert np.array_equal(tree.leaves(codes), leaf) and (not rows or tree.left[0] > 0 or not depth)
