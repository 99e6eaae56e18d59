"""Column shaping: type coercion, narrowing, projection, ordering, appends.

Small schema-driven helpers used when sources arrive with loose types (text
numbers from CSV exports) or more columns than a job needs. Each is one
projection, so it fuses into the scan's whole-stage code and Catalyst prunes
unused columns at the reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.study import DAY, ENTITY


def coerce_numeric(df: DataFrame, keep: Iterable[str] = (ENTITY,)) -> DataFrame:
    """Cast every string column except ``keep`` to double; text that is not a
    number becomes null, and so does NaN."""
    keep = set(keep)
    casts = {
        f.name: F.nanvl(F.col(f.name).try_cast("double"), F.lit(None).cast("double"))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in keep
    }
    return df.withColumns(casts) if casts else df


def downcast_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Narrow doubles to floats and integers to the smallest integer type that
    holds their observed range (one min/max aggregate). Opt-in: it trades
    precision of doubles for half the memory."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    ints = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType))]
    doubles = [f.name for f in fields if isinstance(f.dataType, T.DoubleType)]
    casts = {c: F.col(c).cast("float") for c in doubles}
    if ints:
        row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(ints)], *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(ints)]).first()
        for i, c in enumerate(ints):
            lo, hi = row[f"lo_{i}"], row[f"hi_{i}"]
            if lo is None:
                continue
            for name, bound in (("byte", 2**7), ("short", 2**15), ("int", 2**31)):
                if -bound <= lo and hi < bound:
                    casts[c] = F.col(c).cast(name)
                    break
    return df.withColumns(casts) if casts else df


def project_available(df: DataFrame, wanted: Iterable[str] | None = None, keys: Sequence[str] = (ENTITY, DAY)) -> DataFrame:
    """Keep the keys present plus the ``wanted`` columns that exist, or, with
    no list, every numeric column."""
    present_keys = [k for k in keys if k in df.columns]
    if wanted is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in present_keys]
    else:
        cols = [c for c in wanted if c in df.columns and c not in present_keys]
    return df.select(*present_keys, *cols)


def sort_panel(df: DataFrame, keys: Sequence[str] = (ENTITY, DAY), within_partitions: bool = False) -> DataFrame:
    """Order rows by entity and day: globally (a range-partitioned sort), or
    within each partition, which is enough before a write clustered by key."""
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)


def union_parts(parts: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Append same-schema parts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), parts)
