"""Current sheets: the latest submission wins, ties are settled by the values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from panelspark.operators.current import current_report_columns, current_reports, hormone_reports
from panelspark.sources import STUDY_SCHEMAS


def _sheet(pid, day, at, lh, phase, fatigue, notes=None):
    row = {c: None for c in STUDY_SCHEMAS["daily_reports"].fieldNames()}
    row.update(id=pid, day_in_study=day, study_interval=1, is_weekend=False, submitted_at=at,
               lh=lh, phase=phase, fatigue=fatigue, notes=notes)
    return row


def test_ties_pick_the_same_sheet_whatever_columns_are_reduced(spark):
    early, late = datetime(2023, 3, 1, 20, 0), datetime(2023, 3, 2, 9, 0)
    rows = [
        # Made-up sheets: key (1, 5) has two different sheets at the same latest time.
        _sheet(1, 5, early, 9.0, "Luteal", "High"),
        _sheet(1, 5, late, 2.0, None, "Low", "a"),
        _sheet(1, 5, late, 2.0, "Follicular", None, "b"),
        _sheet(1, 5, late, 2.0, "Follicular", None, "b"),
        # Key (2, 7): the tie is settled by the hormone, before any other column.
        _sheet(2, 7, late, None, "Menstrual", "High"),
        _sheet(2, 7, late, 1.0, None, None),
        # Key (3, 1): a single sheet.
        _sheet(3, 1, early, None, None, None),
    ]
    df = spark.createDataFrame(rows, STUDY_SCHEMAS["daily_reports"])
    full = current_reports(df, versions_col="versions")
    got = {(r["id"], r["day_in_study"]): r for r in full.collect()}
    assert len(got) == 3
    # Symptoms come before phase in the tie order: the answered fatigue wins.
    assert (got[(1, 5)]["phase"], got[(1, 5)]["notes"], got[(1, 5)]["versions"]) == (None, "a", 3)
    assert (got[(2, 7)]["lh"], got[(2, 7)]["phase"]) == (1.0, None)
    assert got[(3, 1)]["versions"] == 1
    for cols in (["lh"], ["lh", "phase"], ["fatigue", "lh"], ["notes"], ["submitted_at", "phase"]):
        part = current_report_columns(df, cols)
        diff = part.join(full.select("id", "day_in_study", *cols), ["id", "day_in_study"], "full_outer")
        assert part.count() == 3 and diff.count() == 3
        same = full.select("id", "day_in_study", *cols).exceptAll(part.select("id", "day_in_study", *cols))
        assert same.count() == 0
    slim = hormone_reports(df, extra=("phase",))
    assert slim.columns == ["id", "day_in_study", "lh", "estrogen", "pdg", "phase"]
    assert slim.where((F.col("id") == 1) & F.col("phase").isNull()).count() == 1
