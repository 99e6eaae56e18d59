"""Daily glucose statistics maintained from the reading stream.

Readings arrive as upload batches (files). Repeated readings - rows equal in
every column, as a re-upload produces - count once: they are removed by
Spark's streaming deduplication. An upload may be months old, so its state is
never released and grows with the number of distinct readings. The daily statistics are a streaming aggregation keyed by participant
and day; its state is one small buffer per participant-day, held by the state
store and restored from the checkpoint after a restart, so a restarted run
neither loses nor counts a batch twice. Each micro-batch rewrites the result
table with the complete current statistics. No reading is dropped for being
late: lateness is measured (``late_readings``), not enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import hours_between
from panelspark.sources import STUDY_SCHEMAS, nan_to_null, source_tag, work_path
from panelspark.study import DAY, ENTITY


def daily_glucose_stats(readings: DataFrame) -> DataFrame:
    """Streaming (or batch) daily statistics of deduplicated readings.

    A stream has no watermark here, since an upload may come at any time: no
    reading is dropped for lateness, and the deduplication state grows with the
    number of distinct readings.
    """
    deduped = readings.dropDuplicates()
    late = hours_between("reading_time", "synced_at") > 24
    return deduped.groupBy(ENTITY, DAY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("glucose_value").alias("valid"),
        F.avg("glucose_value").alias("glucose_mean"),
        F.stddev_samp("glucose_value").alias("glucose_std"),
        F.min("glucose_value").alias("glucose_min"),
        F.max("glucose_value").alias("glucose_max"),
        F.count_if(late).alias("late_readings"),
    )


def run_glucose_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every available upload matching ``source`` into ``table`` and stop.

    ``source`` is a folder or a glob pattern of Parquet uploads with the
    readings' schema. Progress and aggregation state live in ``checkpoint``; rerunning
    resumes after the last committed batch.
    """
    reader = spark.readStream.schema(STUDY_SCHEMAS["glucose_readings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = nan_to_null(reader.parquet(source))
    stats = daily_glucose_stats(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_glucose_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily glucose statistics kept up to date from the reading uploads."""
    source = f"{data_dir.rstrip('/')}/glucose_readings*.parquet"
    base = work_path(spark, "stream_glucose_daily", source_tag(source))
    run_glucose_stream(spark, source, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")
