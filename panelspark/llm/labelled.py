"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_column: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id", text_col: str = "text", folds: int = 5) -> DataFrame:
    """At most ``limit`` labelled documents outside fold 0: ``id``, ``text``, ``label``.

    Rows are chosen by the hash of their id, so the choice is stable. Ids that
    are null or carry contradictory labels are left out.
    """
    usable = labels.where(labels[label_col].isin(0, 1) & labels[id_col].isNotNull() & (fold_of(labels[id_col], folds) != 0))
    agreed = usable.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other")
    chosen = agreed.select("id", F.col("label").cast("double")).orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
