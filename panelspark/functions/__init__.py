"""Column expressions: label encodings, seeded hashes, ratios and flags."""
from panelspark.functions.expressions import (
    body_mass_index,
    hash_bucket,
    hours_between,
    minutes_since_noon,
    phase_flags,
    safe_ratio,
    seeded_hash,
)

__all__ = [
    "body_mass_index",
    "hash_bucket",
    "hours_between",
    "minutes_since_noon",
    "phase_flags",
    "safe_ratio",
    "seeded_hash",
]
