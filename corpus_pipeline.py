"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of the documents table;
``run`` applies them in order and writes what each returns, so a later failure
never repeats an earlier stage. Rows without an id cannot be named for removal
and stay; rows that share an id stay or go together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.decontamination import find_passages
from panelspark.llm.line_dedup import delete_repeated_runs
from panelspark.llm.near_duplicates import near_duplicates
from panelspark.llm.source_mixing import mix_blocks
from panelspark.llm.toxicity import score_toxicity
from panelspark.sources.writers import work_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose calibrated toxicity is at least one half."""
    scores = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated passages out of the texts; every document stays."""
    cleaned = delete_repeated_runs(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: text blocks of the remaining documents, drawn so that the sources reach their target shares."""
    return mix_blocks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept as Parquet below the shared work folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
