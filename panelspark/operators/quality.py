"""Rule-based validation with a quarantine for failing rows.

Each source is checked in one pass: every rule is a Spark predicate, the
failing rule names of a row are gathered into an array, and the rows are
written once, partitioned into passing and quarantined parts. The per-rule
failure counts are collected as observed metrics of that same write, so the
source is never scanned a second time for the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.writers import write_table


def finite_in(c: str, low: float, high: float, low_inclusive: bool = False) -> Column:
    """Null, or a finite value in ``(low, high]`` (``[low, high]`` if inclusive)."""
    v = F.col(c)
    above = v >= low if low_inclusive else v > low
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return v.isNull() | (finite & above & (v <= high))


def with_failures(df: DataFrame, rules: Mapping[str, Column], col: str = "failed_rules") -> DataFrame:
    """Add the array of rule names a row breaks (a null test counts as broken)."""
    names = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(col, F.filter(F.array(*names), lambda x: x.isNotNull()))


def validate(
    spark: SparkSession,
    source: str,
    df: DataFrame,
    rules: Mapping[str, Column],
    out_dir: str,
) -> list[tuple[str, str, int, int]]:
    """Check ``df`` against ``rules``, write passing and quarantined rows.

    Rows go to ``<out_dir>/<source>`` partitioned by ``status`` (``passed`` or
    ``quarantined``); quarantined rows carry ``failed_rules``. Returns
    ``(source, rule, failed, checked)`` for every rule broken at least once.
    """
    flagged = with_failures(df, rules)
    status = F.when(F.size("failed_rules") == 0, "passed").otherwise("quarantined")
    obs = Observation(f"validate_{source}")
    metrics = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.array_contains("failed_rules", name)).alias(f"rule_{i}") for i, name in enumerate(rules)
    ]
    observed = flagged.withColumn("status", status).observe(obs, *metrics)
    write_table(observed, f"{out_dir}/{source}", partition_by=["status"])
    got = obs.get
    checked = int(got["checked"])
    return [
        (source, name, int(got[f"rule_{i}"]), checked) for i, name in enumerate(rules) if int(got[f"rule_{i}"]) > 0
    ]


def summary_frame(spark: SparkSession, rows: Sequence[tuple[str, str, int, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), "source string, rule string, failed bigint, checked bigint")
