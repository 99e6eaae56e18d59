"""Current version of re-submitted records.

Raw exports keep every submission: exact repeats, re-submissions with other
answers, and late uploads. ``current_rows`` keeps, per key, the row with the
latest submission time. It is one aggregate on the key, so the reduction runs
partially on each input partition before the shuffle, and a key with many
submissions never gathers them in one place (``max`` of a row keeps one
candidate per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.study import HORMONES, KEY, SUBMITTED, SYMPTOMS


# Order in which different sheets of one participant-day submitted at the
# same time are compared: hormones first, free text last.
REPORT_TIE_ORDER = (
    *HORMONES,
    "study_interval",
    "is_weekend",
    *SYMPTOMS,
    "flow_volume",
    "phase",
    "cycle_day",
    "notes",
)


def current_rows(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order_by: str = SUBMITTED,
    versions_col: str | None = None,
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_by``.

    Different rows that tie on the greatest ``order_by`` are compared column
    by column, first in ``tie_order`` and then in table order (nulls lowest),
    and the greatest is kept. The choice depends only on the row values, so it
    is the same in every job that reduces the same table and can be stated in
    SQL; reducing a frame that carries only a leading part of that order picks
    the same values for it. With ``versions_col`` the output also counts the
    distinct rows of each key. Columns keep their input order.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != order_by]
    ties = [c for c in tie_order if c in rest]
    ties += [c for c in rest if c not in ties]
    latest = F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in ties])
    aggs = [F.max(latest).alias("_current")]
    if versions_col:
        row = F.struct(*[F.col(c) for c in df.columns if c not in key])
        aggs.append(F.count_distinct(row).cast("int").alias(versions_col))
    out = df.groupBy(*key).agg(*aggs)
    picked = {order_by: F.col("_current._order"), **{c: F.col(f"_current.{c}") for c in ties}}
    cols = [F.col(c) if c in key else picked[c].alias(c) for c in df.columns]
    if versions_col:
        cols.append(F.col(versions_col))
    return out.select(*cols)


def current_reports(reports: DataFrame, versions_col: str | None = None) -> DataFrame:
    """Daily self-reports reduced to one current answer sheet per participant-day."""
    return current_rows(reports, KEY, SUBMITTED, versions_col, REPORT_TIE_ORDER)


def current_report_columns(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The key and ``columns`` of each participant-day's current sheet.

    Only the columns up to the last needed one in the tie order are carried
    into the reduction (and read from storage), which picks the same values
    as reducing whole sheets.
    """
    needed = [c for c in columns if c not in KEY]
    order = [c for c in REPORT_TIE_ORDER if c in reports.columns]
    last = max((order.index(c) for c in needed if c in order), default=-1)
    carry = [*order[: last + 1], *[c for c in needed if c not in order and c != SUBMITTED]]
    cur = current_rows(reports.select(*KEY, SUBMITTED, *carry), KEY, SUBMITTED, tie_order=REPORT_TIE_ORDER)
    return cur.select(*KEY, *needed)


def hormone_reports(reports: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current reports projected to the key, the hormones and ``extra`` columns."""
    return current_report_columns(reports, [*HORMONES, *[c for c in extra if c not in HORMONES and c not in KEY]])
