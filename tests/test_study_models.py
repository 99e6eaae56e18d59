"""Jobs around hormone models with few trees: comparison, gap filling, single models and their inputs.

All readings in hand-written tables are made up for the tests.
"""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F
from panelspark.operators import models as m
from panelspark.operators.quantiles import exact_medians
from panelspark.plans import cohort, hormone_gaps, sampling, screening


# ------------------------------------------------------------- feature selection


def test_trees_deeper_than_mllib_grows_are_refused():
    with pytest.raises(ValueError):
        m.random_forest(1, 31)


# ------------------------------------------------------------------ gap filling


def gap_panel(spark):
    """A hormone that depends on the cycle day alone; participants 8 and 9 have no reading, and some inputs are missing."""
    rows = [(e, d, None if d == 5 else d % 28 + 1, None if e >= 8 or d % 3 == 0 else float((d % 28) ** 2), None) for e in range(10) for d in range(1, 57)]
    return spark.createDataFrame(rows, "id long, day_in_study int, cycle_day int, lh double, steps double")


def test_gaps_are_filled_from_the_cycle_day_and_readings_stay(spark):
    rows = hormone_gaps.fill_gaps(gap_panel(spark), "lh", ["cycle_day", "steps"], trees=20).collect()
    assert len(rows) == 560 and all(r.filled is not None for r in rows)
    assert all(r.filled == r.measured for r in rows if not r.estimated)
    readings = [r.measured for r in rows if r.measured is not None]
    mean = sum(readings) / len(readings)
    unseen = [(r.filled, float((r.day_in_study % 28) ** 2)) for r in rows if r.id >= 8]
    assert sum((p - y) ** 2 for p, y in unseen) < 0.2 * sum((mean - y) ** 2 for _, y in unseen)


def test_gaps_without_inputs_take_the_mean_and_without_readings_stay_open(spark):
    panel = gap_panel(spark)
    filled = hormone_gaps.fill_gaps(panel, "lh", ["steps"], trees=2).where("estimated").select("filled").distinct().collect()
    assert len(filled) == 1 and filled[0].filled > 0
    nothing = hormone_gaps.fill_gaps(panel.withColumn("lh", F.lit(None).cast("double")), "lh", ["cycle_day"], trees=2)
    assert nothing.where("filled IS NOT NULL").count() == 0 and nothing.count() == 560


# ------------------------------------------------------------- single model jobs


def test_feature_categories_add_up(spark, sf0001):
    rows = {(r.target, r.category): r.features for r in screening.feature_categories(spark, sf0001).collect()}
    totals = {target: n for (target, category), n in rows.items() if category == "total"}
    assert totals and all(n > 0 for n in rows.values())
    assert all(n <= totals[target] for (target, _), n in rows.items())


def test_pls_job_ranks_predictors(spark, sf0001):
    rows = screening.pls_analysis(spark, sf0001).collect()
    assert rows and len({tuple(r) for r in rows}) == len(rows)


# ----------------------------------------------------------------- odd inputs


@pytest.mark.parametrize("limit", [50_000, 3])
@pytest.mark.parametrize(
    "values,expected",
    [
        ([1.0, 2.0, 50.0, math.inf, math.inf], 50.0),
        ([-math.inf, 1.0, 2.0, 4.0, 9.0, 20.0], 3.0),
        ([1.0, math.inf], math.inf),
        ([-math.inf, math.inf], None),
        ([math.inf], math.inf),
        ([None, math.nan], None),
    ],
)
def test_medians_with_infinite_values_are_the_same_at_any_size(spark, values, expected, limit):
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_medians(table, ["v"], collect_limit=limit) == {"v": expected}


def copied(folder, tmp_path):
    target = tmp_path / "study"
    shutil.copytree(folder, target, ignore=lambda _, names: [n for n in names if n.startswith(("lineitem", "orders", "events", "documents", "embeddings", "pages"))], copy_function=shutil.copyfile)
    target.chmod(0o755)
    return target


def test_a_damaged_survey_means_no_filter(spark, sf0001, tmp_path):
    study = copied(sf0001, tmp_path)
    survey = study / "cycle_survey.parquet"
    if survey.is_dir():
        survey = next(survey.glob("part-*"))
    assert cohort.regular_cycle_ids(spark, str(study)).count() > 0
    survey.write_bytes(b"PAR1" + os.urandom(200) + b"PAR1")
    assert cohort.regular_cycle_ids(spark, str(study)) is None


def test_top_entities_writes_the_kept_readings(spark, sf0001, tmp_path):
    top = sampling.top_entities(spark, sf0001, k=2, out_dir=str(tmp_path)).collect()
    kept = spark.read.parquet(f"{tmp_path}/readings").groupBy("id").count().collect()
    assert {r.id: r["count"] for r in kept} == {r.id: r.readings for r in top} and len(top) == 2
