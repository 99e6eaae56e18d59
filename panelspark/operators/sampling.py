"""Reproducible draws: exact-size samples, entity splits and folds.

A draw orders rows by a seeded 64-bit hash of their key (see
``functions.seeded_hash``), so it depends only on the seed and the keys, never
on row order or partitioning. Exact sizes need a rank in hash order; instead
of one global sort (a single task), the top 16 hash bits split rows into
65,536 buckets. Per-bucket counts form a small table whose running totals give
each bucket's offset; only rows inside a bucket are ranked by a window, so the
largest sort is about ``n / 65536`` rows. Identical rows share a hash; they are
handled as one key with a multiplicity, so a row drawn as often as it occurs
keeps the draw exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import hash_bucket, seeded_hash

BUCKET_BITS = 16


def _with_hash(df: DataFrame, keys: Sequence[str], seed: int, purpose: str) -> DataFrame:
    h = seeded_hash(seed, purpose, *keys)
    return df.withColumn("_h", h).withColumn("_b", hash_bucket("_h", BUCKET_BITS))


def _bucket_offsets(hashed: DataFrame, weight: Column) -> DataFrame:
    """Per bucket: its weight, the weight of all earlier buckets and the total.

    The table has at most 65,536 rows (about 2 MB) whatever the input size,
    which is what makes broadcasting it to every task safe.
    """
    per = hashed.groupBy("_b").agg(F.sum(weight).alias("_bn"))
    ordered = Window.orderBy("_b")
    return per.select(
        "_b",
        "_bn",
        F.coalesce(F.sum("_bn").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total"),
    )


def hash_rank(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    purpose: str,
    rank_col: str = "_rank",
    total_col: str = "_total",
) -> DataFrame:
    """Add the 0-based position of each row in seeded hash order, and the total.

    ``keys`` must identify rows; ties in the hash are broken by the keys.
    """
    hashed = _with_hash(df, keys, seed, purpose)
    offsets = _bucket_offsets(hashed, F.lit(1))
    within = Window.partitionBy("_b").orderBy("_h", *keys)
    ranked = hashed.join(F.broadcast(offsets), "_b").withColumn(
        rank_col, F.col("_before") + F.row_number().over(within) - F.lit(1)
    )
    if total_col != "_total":
        ranked = ranked.withColumnRenamed("_total", total_col)
    return ranked.drop("_h", "_b", "_bn", "_before")


def take_lowest(
    df: DataFrame,
    k: int | Column,
    keys: Sequence[str],
    seed: int,
    purpose: str,
) -> DataFrame:
    """The ``k`` lowest rows in seeded hash order (all rows if fewer).

    Only the bucket that holds the cut is ranked by a window; every other
    bucket is kept or dropped whole. Rows may be repeated: in the bucket of the
    cut, copies are counted before they are ranked, so a row that makes up much
    of the table is one row there, and as many copies are taken as fit.
    """
    k_col = k if isinstance(k, Column) else F.lit(int(k))
    hashed = _with_hash(df, keys, seed, purpose)
    offsets = _bucket_offsets(hashed, F.lit(1)).withColumn("_k", k_col.cast("long"))
    j = hashed.join(F.broadcast(offsets), "_b")
    full = j.where(F.col("_before") + F.col("_bn") <= F.col("_k"))
    cut = j.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_bn") > F.col("_k")))
    copies = cut.groupBy(*cut.columns).agg(F.count(F.lit(1)).alias("_copies"))
    within = Window.partitionBy("_b").orderBy("_h", *keys).rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("_k") - F.col("_before") - (F.sum("_copies").over(within) - F.col("_copies"))
    taken = copies.withColumn("_taken", F.least("_copies", room).cast("int")).where(F.col("_taken") > 0)
    picked = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_taken"))))
    return full.select(*df.columns).unionByName(picked.select(*df.columns))


def sample_exact(
    df: DataFrame,
    n: int,
    seed: int = 42,
    purpose: str = "sample",
    threshold: int | None = None,
) -> DataFrame:
    """Exactly ``n`` rows without replacement, the same for the same seed.

    Rows need no key: a repeated row may be drawn as often as it occurs. When ``threshold`` is
    given and the table has at most that many rows, every row is returned.
    """
    sampled = take_lowest(df, n, df.columns, seed, purpose)
    if threshold is None:
        return sampled
    rows = df.agg(F.count(F.lit(1))).scalar()
    return df.where(rows <= threshold).unionByName(sampled.where(rows > threshold))


def entity_split(
    entities: DataFrame,
    entity: str = "id",
    test_fraction: float = 0.2,
    seed: int = 42,
    side: str = "set",
) -> DataFrame:
    """Whole entities to ``train`` or ``test``; exactly ``ceil(f * n)`` in test.

    Returns one row per distinct non-null entity.
    """
    ids = entities.select(entity).where(F.col(entity).isNotNull()).distinct()
    ranked = hash_rank(ids, [entity], seed, "split")
    k = F.ceil(F.col("_total") * F.lit(float(test_fraction)))
    return ranked.select(entity, F.when(F.col("_rank") < k, "test").otherwise("train").alias(side))


def row_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 42,
    side: str = "set",
) -> DataFrame:
    """Rows to ``train`` or ``test`` ignoring entities; ``ceil(f * n)`` in test."""
    ranked = hash_rank(rows, list(keys), seed, "row_split")
    k = F.ceil(F.col("_total") * F.lit(float(test_fraction)))
    return ranked.withColumn(side, F.when(F.col("_rank") < k, "test").otherwise("train")).drop("_rank", "_total")


def entity_folds(
    entities: DataFrame,
    entity: str = "id",
    folds: int = 5,
    seed: int = 42,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign each distinct entity to one of ``folds`` near-equal folds (1-based)."""
    ids = entities.select(entity).where(F.col(entity).isNotNull()).distinct()
    ranked = hash_rank(ids, [entity], seed, "fold")
    fold = F.floor(F.col("_rank") * F.lit(folds) / F.col("_total")).cast("int") + F.lit(1)
    return ranked.select(entity, fold.alias(fold_col))


def top_by_count(
    df: DataFrame,
    k: int,
    entity: str = "id",
    count_col: str = "readings",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` entities with most rows (ties: smaller id), with their rank.

    A top-k report: ``orderBy().limit(k)`` plans as a per-partition top-k and
    one merge of at most ``k`` rows per partition, so no task sees more than
    ``k`` rows per input partition.
    """
    counts = df.groupBy(entity).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.desc(count_col), F.asc(entity)).limit(int(k))
    order = Window.orderBy(F.desc(count_col), F.asc(entity))
    return top.withColumn(rank_col, F.row_number().over(order).cast("int"))


def drawn_entities(df: DataFrame, cap: int, entity: str = "id", fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """``floor(fraction * n)`` entities if ``df`` has more than ``cap`` rows, else all of them."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    ids = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    k = ids.agg(F.floor(F.count(F.lit(1)) * F.lit(float(fraction)))).scalar()
    drawn = take_lowest(ids, k, [entity], seed, "entities").select(entity)
    return ids.where(rows <= cap).unionByName(drawn.where(rows > cap))


def sample_entities(
    df: DataFrame,
    cap: int,
    entity: str = "id",
    fraction: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Above ``cap`` rows, keep ``floor(fraction * n)`` whole entities, then
    exactly ``cap`` of their rows if still above it; else keep every row."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    ids = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    k = ids.agg(F.floor(F.count(F.lit(1)) * F.lit(float(fraction)))).scalar()
    kept_ids = take_lowest(ids, k, [entity], seed, "entities").select(entity)
    kept = df.join(kept_ids, entity, "left_semi")
    capped = sample_exact(kept, cap, seed, "entity_rows", threshold=cap)
    return df.where(rows <= cap).unionByName(capped.where(rows > cap))
