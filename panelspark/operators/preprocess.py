"""Training-statistics preprocessing as ``pyspark.ml`` estimators.

MLlib's ``Imputer`` takes an approximate median and its ``StandardScaler``
the sample deviation; these estimators use the exact median and the
population deviation, and learn them on training rows only. Both fit with
aggregates whose result is one number per column, and transform with plain
column arithmetic, so they slot into a ``Pipeline`` before ``VectorAssembler``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.quantiles import exact_medians


class MedianImputerModel(Model):
    """Fills nulls with learned medians; columns without a median are dropped."""

    def __init__(self, medians: Mapping[str, float | None]):
        super().__init__()
        self.medians = dict(medians)

    @property
    def kept(self) -> list[str]:
        return [c for c, m in self.medians.items() if m is not None]

    @property
    def dropped(self) -> list[str]:
        return [c for c, m in self.medians.items() if m is None]

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in self.medians.items() if m is not None}
        out = df.withColumns(fills) if fills else df
        return out.drop(*self.dropped) if self.dropped else out


class MedianImputer(Estimator):
    """Learns the exact median of each column on the rows it is fitted on.

    A column with no value at all is dropped by the fitted model.
    """

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(exact_medians(df, self.columns))


class PopulationScalerModel(Model):
    """``(x - mean) / scale`` with learned means and population deviations."""

    def __init__(self, stats: Mapping[str, tuple[float | None, float]]):
        super().__init__()
        self.stats = dict(stats)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {
            c: (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
            for c, (mean, scale) in self.stats.items()
            if mean is not None
        }
        return df.withColumns(cols) if cols else df


def scaling_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: mean and population deviation of non-null values, as rows
    ``(feature, mean, scale)``; ``scale`` is 1 when the deviation is 0."""
    from panelspark.operators.audits import unpivot_struct

    long = unpivot_struct(df, [], {c: F.col(c).cast("double") for c in columns}, "feature", "_v")
    stats = long.groupBy("feature").agg(F.avg("_v").alias("mean"), F.stddev_pop("_v").alias("_sd"))
    scale = F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(1.0)).otherwise(F.col("_sd"))
    return stats.select("feature", "mean", scale.alias("scale"))


class PopulationScaler(Estimator):
    """Learns each column's mean and population deviation (zero deviation -> 1)."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        rows = scaling_stats(df, self.columns).collect()
        got = {r["feature"]: (r["mean"], r["scale"]) for r in rows}
        return PopulationScalerModel({c: got.get(c, (None, 1.0)) for c in self.columns})
