"""Reproducible draws: exact sizes, independence from partitioning, no invented rows."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from panelspark.operators import sampling as smp


def _ids(spark, n):
    return spark.createDataFrame([(i,) for i in range(n)], "id long")


def test_entity_split_is_exact_and_independent_of_partitioning(spark):
    ids = _ids(spark, 1003)
    a = {r.id: r.set for r in smp.entity_split(ids).collect()}
    b = {r.id: r.set for r in smp.entity_split(ids.repartition(17)).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == 201  # ceil(0.2 * 1003)
    c = {r.id: r.set for r in smp.entity_split(ids, seed=7).collect()}
    assert c != a


def test_hash_rank_is_a_permutation(spark):
    ranked = smp.hash_rank(_ids(spark, 500), ["id"], 42, "t").collect()
    assert sorted(r._rank for r in ranked) == list(range(500))


def test_folds_are_balanced(spark):
    folds = collections.Counter(r.fold for r in smp.entity_folds(_ids(spark, 103)).collect())
    assert sorted(folds) == [1, 2, 3, 4, 5] and max(folds.values()) - min(folds.values()) <= 1


def test_exact_sample_with_repeated_rows(spark):
    # Many exact repeats, including one row repeated 300 times.
    rows = [(i % 50, float(i % 7)) for i in range(400)] + [(999, 1.0)] * 300
    df = spark.createDataFrame(rows, "id long, v double")
    got = smp.sample_exact(df, 333, seed=3).collect()
    assert len(got) == 333
    have = collections.Counter((r.id, r.v) for r in got)
    source = collections.Counter(rows)
    assert all(have[k] <= source[k] for k in have)
    again = collections.Counter((r.id, r.v) for r in smp.sample_exact(df.repartition(5), 333, seed=3).collect())
    assert have == again


def test_threshold_keeps_small_tables_whole(spark):
    df = _ids(spark, 40)
    assert smp.sample_exact(df, 10, threshold=50).count() == 40
    assert smp.sample_exact(df, 10, threshold=30).count() == 10


def test_top_by_count_ranks_ties_by_smaller_id(spark):
    rows = [(1,)] * 3 + [(2,)] * 5 + [(3,)] * 5 + [(4,)]
    top = smp.top_by_count(spark.createDataFrame(rows, "id long"), 2).orderBy("rank").collect()
    assert [(r.id, r.readings, r.rank) for r in top] == [(2, 5, 1), (3, 5, 2)]


def test_sample_entities_keeps_whole_entities_then_caps(spark):
    rows = [(i, j) for i in range(20) for j in range(10)]
    df = spark.createDataFrame(rows, "id long, j long")
    kept = smp.sample_entities(df, cap=100)
    assert kept.count() == 100
    per = kept.groupBy("id").count()
    assert per.count() <= 16 and per.agg(F.max("count")).first()[0] <= 10
    assert smp.sample_entities(df, cap=500).count() == 200


def test_study_sampling_jobs(spark, sf001):
    from panelspark.plans import sampling

    g = spark.read.parquet(f"{sf001}/glucose_readings.parquet")
    n = g.count()
    assert sampling.sample_rows(spark, sf001, threshold=n - 1, size=1000).count() == 1000
    assert sampling.sample_rows(spark, sf001).count() == (n if n <= 50_000 else 20_000)
    ids = g.select("id").distinct().count()
    assert sampling.top_entities(spark, sf001).count() == min(ids, 1000)
    kept = sampling.sample_entities(spark, sf001, cap=10_000)
    assert kept.count() == int(0.8 * ids) and kept.agg(F.sum("kept_rows")).first()[0] == 10_000
