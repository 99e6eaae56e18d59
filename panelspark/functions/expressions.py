"""Column expressions shared by operators: seeded hashes, ratios, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """Deterministic 64-bit hash of ``cols``, salted by seed and purpose.

    Replaces a random generator wherever a reproducible draw is needed (splits,
    folds, samples): the value of a row depends only on its key, never on row
    order or partitioning. ``purpose`` keeps different draws independent.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(c) for c in cols])


def hash_bucket(h: str | Column, bits: int = 16) -> Column:
    """Top ``bits`` bits of a 64-bit hash as a non-negative bucket number.

    Ordering by ``(bucket, hash)`` is a total order on hashes, because the
    sign bit is constant within a bucket.
    """
    return F.shiftrightunsigned(_col(h), 64 - bits).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def phase_flags(cycle_day: str | Column = "cycle_day") -> dict[str, Column]:
    """Overlapping 0/1 cycle-phase flags from the reported cycle day.

    Follicular up to day 14, luteal after it, ovulation on days 12-16 and
    menstruation on days 1-7. A null day gives 0 in every flag.
    """
    d = _col(cycle_day)

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    return {
        "is_follicular": flag(d <= 14),
        "is_luteal": flag(d > 14),
        "is_ovulation": flag(d.between(12, 16)),
        "is_menstruation": flag(d.between(1, 7)),
    }


def body_mass_index(weight_kg: str | Column = "weight", height_cm: str | Column = "height") -> Column:
    """Weight over squared height in metres; null if either is null."""
    metres = _col(height_cm) / F.lit(100.0)
    return F.try_divide(_col(weight_kg), metres * metres)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours (double), microsecond precise."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3.6e9)


def minutes_since_noon(time: str | Column) -> Column:
    """Minutes (with fraction) from the latest noon at or before a timestamp."""
    of_day = F.hour(_col(time)) * 60 + F.minute(_col(time)) + F.date_part(F.lit("SECOND"), _col(time)).cast("double") / 60
    return F.pmod(of_day + 720, F.lit(1440.0))
