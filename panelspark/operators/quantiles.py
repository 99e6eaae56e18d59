"""Exact medians without gathering a column in one place.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a column of billions of distinct
readings. ``exact_medians`` finds the two middle order statistics by
narrowing: each pass counts the values of the current range in equal-width
value buckets (one small aggregate over all columns at once), keeps the
range of the buckets holding the middle ranks, and stops when that range
holds few enough values to collect and sort. Each pass divides the range by
the bucket count, so a handful of passes reach the collection size at any
data size; the result is exact. Infinite values are only counted: they lie at
both ends of the order, so the search runs over finite values alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.audits import unpivot_struct


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = unpivot_struct(df, [], {c: F.col(c).cast("double") for c in columns}, "_f", "_v")
    return long.where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def _infinite(sign: str):
    return F.col("_v") == F.lit(f"{sign}Infinity").cast("double")


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    buckets: int = 4096,
    collect_limit: int = 50_000,
    max_passes: int = 16,
) -> dict[str, float | None]:
    """Exact median of the non-null values of each column (None if none).

    For an even count the median is the mean of the two middle values; it is
    None if these are the two infinities.
    """
    columns = list(columns)
    if not columns:
        return {}
    spark = df.sparkSession
    every = _long(df, columns)
    finite = ~_infinite("") & ~_infinite("-")
    long = every.where(finite)
    base = every.groupBy("_f").agg(
        F.count_if(_infinite("-")).alias("lowest"),
        F.count_if(finite).alias("n"),
        F.count_if(_infinite("")).alias("highest"),
        F.min(F.when(finite, F.col("_v"))).alias("lo"),
        F.max(F.when(finite, F.col("_v"))).alias("hi"),
    )
    result: dict[str, float | None] = {c: None for c in columns}
    # per column: (k1, k2, lo, hi, below) with 0-based target ranks
    state, sizes = {}, {}
    for r in base.collect():
        total = r["lowest"] + r["n"] + r["highest"]
        first, last = (total - 1) // 2 - r["lowest"], total // 2 - r["lowest"]
        ends = {-math.inf if first < 0 else None, math.inf if last >= r["n"] else None} - {None}
        if ends:
            result[r["_f"]] = ends.pop() if len(ends) == 1 else None
            continue
        state[r["_f"]], sizes[r["_f"]] = (first, last, r["lo"], r["hi"], 0), r["n"]
    small = {c: v for c, v in state.items() if sizes[c] <= collect_limit}
    if small:
        _collect_and_pick(spark, long, small, result)
        for c in small:
            state.pop(c)
    for _ in range(max_passes):
        if not state:
            break
        bounds = spark.createDataFrame(
            [(c, float(lo), float(hi)) for c, (_, _, lo, hi, _) in state.items()], "_f string, _lo double, _hi double"
        )
        in_range = long.join(F.broadcast(bounds), "_f").where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        width = F.col("_hi") - F.col("_lo")
        bucket = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / width * buckets), F.lit(buckets - 1))).otherwise(0)
        rows = (
            in_range.groupBy("_f", bucket.cast("int").alias("_b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
            .collect()
        )
        per: dict[str, list] = {}
        for r in rows:
            per.setdefault(r["_f"], []).append((r["_b"], int(r["n"]), r["lo"], r["hi"]))
        finished = []
        to_collect = {}
        for c, (k1, k2, lo, hi, below) in state.items():
            bs = sorted(per.get(c, []))
            cum = below
            first = last = None
            before_first = below
            for b, n, blo, bhi in bs:
                if first is None and cum + n > k1:
                    first = (b, blo, bhi)
                    before_first = cum
                if cum + n > k2:
                    last = (b, blo, bhi)
                    break
                cum += n
            if first[0] != last[0]:
                # The middle ranks are adjacent, so when they fall in different
                # buckets they are the largest value of the first and the
                # smallest of the next non-empty one.
                result[c] = (float(first[2]) + float(last[1])) / 2.0
                finished.append(c)
                continue
            new_lo, new_hi = first[1], first[2]
            if new_lo == new_hi:
                result[c] = float(new_lo)
                finished.append(c)
                continue
            span = sum(n for b, n, blo, bhi in bs if blo >= new_lo and bhi <= new_hi)
            state[c] = (k1, k2, new_lo, new_hi, before_first)
            if span <= collect_limit:
                to_collect[c] = state[c]
        for c in finished:
            state.pop(c)
        if to_collect:
            _collect_and_pick(spark, long, to_collect, result)
            for c in to_collect:
                state.pop(c)
    if state:
        raise RuntimeError(f"median search did not converge for {sorted(state)}")
    return result


def _collect_and_pick(spark, long: DataFrame, ranges: dict, result: dict) -> None:
    """Collect the values of each column's final range and pick its middle ranks."""
    bounds = spark.createDataFrame(
        [(c, float(lo), float(hi)) for c, (_, _, lo, hi, _) in ranges.items()],
        "_f string, _lo double, _hi double",
    )
    got = (
        long.join(F.broadcast(bounds), "_f")
        .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy("_f")
        .agg(F.array_sort(F.collect_list("_v")).alias("vals"))
        .collect()
    )
    for r in got:
        k1, k2, _, _, below = ranges[r["_f"]]
        vals = r["vals"]
        result[r["_f"]] = (vals[k1 - below] + vals[k2 - below]) / 2.0
