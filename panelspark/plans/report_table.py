"""A stored table of current self-reports, kept up to date by submission date.

Reports come in late and are re-submitted, so the rows of one submission date
may replace answers that were given earlier. A run finds the dates that are
not applied yet and merges them, in date order and a few dates at a time, into
a new version of the table:

``<folder>/version=000007/table``    the current reports
``<folder>/version=000007/applied``  the dates merged so far, with their rows

``applied`` is written last, so a version counts only once it is whole. Readers
keep the version they opened; a stopped run goes on at the first open date.
Merging is idempotent: the latest sheet wins and submission times are kept as a
set, so applying a date twice changes nothing. A date is applied again if its
rows have become more, which is how exports that arrive late are noticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.current import REPORT_TIE_ORDER
from panelspark.sources import StudyTables, source_tag, table_exists, work_path, write_table
from panelspark.study import KEY, SPINE, SUBMITTED

DATES_PER_MERGE = 60


def merge_reports(*parts: DataFrame) -> DataFrame:
    """One row per participant-day: the latest sheet, the first submission and all submission times.

    Parts are raw reports or earlier results of this function. Different sheets
    with the same latest time are ordered by their answers, as everywhere in
    the library.
    """
    sheets = [part if "submission_times" in part.columns else part.withColumn("submission_times", F.array(SUBMITTED)) for part in parts]
    rows = sheets[0]
    for sheet in sheets[1:]:
        rows = rows.unionByName(sheet)
    answers = [c for c in rows.columns if c not in (*KEY, "submission_times")]
    ordered = [SUBMITTED, *[c for c in REPORT_TIE_ORDER if c in answers]]
    ordered += [c for c in answers if c not in ordered]
    merged = rows.groupBy(*KEY).agg(F.max(F.struct(*ordered)).alias("_latest"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("submission_times")))).alias("submission_times"))
    return merged.select(*KEY, *[F.col(f"_latest.{c}").alias(c) for c in answers], "submission_times")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the last whole version below ``folder``, 0 if there is none."""
    version = 0
    while table_exists(spark, f"{version_path(folder, version + 1)}/applied"):
        version += 1
    return version


def version_path(folder: str, version: int) -> str:
    return f"{folder}/version={version:06d}"


def apply_open_dates(spark: SparkSession, reports: DataFrame, folder: str, dates_per_merge: int = DATES_PER_MERGE, merges: int | None = None) -> int:
    """Merge all submission dates of ``reports`` that are not in the stored table yet; returns the table's version.

    ``merges`` limits how many versions this run may write. Reports need their
    submission time. The list of dates is as long as the study and is read to
    the driver.
    """
    submitted_on = F.to_date(SUBMITTED)
    counted = reports.groupBy(submitted_on.alias("submitted_on")).agg(F.count(F.lit(1)).alias("rows"))
    version = latest_version(spark, folder)
    applied = {}
    if version:
        applied = {r["submitted_on"]: r["rows"] for r in spark.read.parquet(f"{version_path(folder, version)}/applied").collect()}
    found = {r["submitted_on"]: r["rows"] for r in counted.collect()}
    waiting = sorted(date for date, rows in found.items() if rows > applied.get(date, 0))
    batches = [waiting[at : at + dates_per_merge] for at in range(0, len(waiting), dates_per_merge)]
    if not batches and not version:
        batches = [[]]
    for dates in batches[:merges]:
        parts = [reports.where(submitted_on.isin(dates))]
        if version:
            parts.append(spark.read.parquet(f"{version_path(folder, version)}/table"))
        version += 1
        write_table(merge_reports(*parts), f"{version_path(folder, version)}/table")
        applied |= {date: found[date] for date in dates}
        record = spark.createDataFrame(sorted(applied.items()), "submitted_on date, rows bigint")
        write_table(record.coalesce(1), f"{version_path(folder, version)}/applied")
    return version


def upsert_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-reports table after all submission dates are applied.

    One row per participant-day with all answers of its latest sheet, the time
    of its first submission and the number of different submission times.
    """
    folder = work_path(spark, "current_reports", source_tag(data_dir))
    version = apply_open_dates(spark, StudyTables(spark, data_dir)[SPINE], folder)
    table = spark.read.parquet(f"{version_path(folder, version)}/table")
    return table.select(
        *[c for c in table.columns if c != "submission_times"],
        F.element_at("submission_times", 1).alias("first_submitted_at"),
        F.size("submission_times").alias("revisions"),
    )
