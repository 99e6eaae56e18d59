"""Multi-target partial least squares from distributed cross-products.

The data never leaves the executors: MLlib computes the column means and
deviations, then the correlation matrix of predictors and targets in one
tree aggregate, which gives the cross-product matrices ``A = X'X`` and
``C = X'Y`` of the standardised data. Only these small
(predictors x predictors, predictors x targets) matrices reach the driver,
where the kernel form of PLS (Lindgren, Geladi and Wold 1993; Dayal and
MacGregor 1997) extracts the components: each weight vector is the leading
left singular vector of ``C``, and ``A`` and ``C`` are deflated in place of
the data. This gives the same weights, loadings and coefficients as NIPALS
on the rows. Predictions are column arithmetic with the coefficients as
literals, so in-sample R² is one more aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PLSResult:
    """Fitted PLS in standardised units with the statistics to undo scaling."""

    features: list[str]
    targets: list[str]
    x_mean: np.ndarray
    x_scale: np.ndarray
    y_mean: np.ndarray
    y_scale: np.ndarray
    weights: np.ndarray  # W, features x components (unit columns)
    x_loadings: np.ndarray  # P, features x components
    y_loadings: np.ndarray  # Q, targets x components
    n: int

    @property
    def components(self) -> int:
        return self.weights.shape[1]

    @property
    def coefficients(self) -> np.ndarray:
        """Standardised-space coefficients ``W (P'W)^-1 Q'`` (features x targets)."""
        w, p, q = self.weights, self.x_loadings, self.y_loadings
        return w @ np.linalg.pinv(p.T @ w) @ q.T

    def vip(self, usual: bool = False, x_scores_ss: np.ndarray | None = None) -> np.ndarray:
        """Variable importance in projection per feature.

        By default each component is weighted by the sum of its squared
        Y loadings; with ``usual`` also by its score sum of squares.
        """
        s = (self.y_loadings**2).sum(axis=0)
        if usual and x_scores_ss is not None:
            s = s * x_scores_ss
        p = self.weights.shape[0]
        return np.sqrt(p * (self.weights**2 @ s) / s.sum())

    def prediction_columns(self) -> dict[str, F.Column]:
        """One column per target: the prediction in original units."""
        b = self.coefficients
        out = {}
        for k, t in enumerate(self.targets):
            expr = F.lit(float(self.y_mean[k]))
            for j, f in enumerate(self.features):
                coef = float(b[j, k] * self.y_scale[k] / self.x_scale[j])
                expr = expr + F.lit(coef) * (F.col(f).cast("double") - F.lit(float(self.x_mean[j])))
            out[t] = expr
        return out


def _standardised_gram(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Row count, means, population scales and ``Z'Z`` of the standardised columns.

    Two MLlib passes over one assembled vector: ``Summarizer`` for count, mean
    and variance, ``Correlation`` for the correlation matrix, which is
    ``Z'Z / n`` for standardised data. A column without spread has scale 1, so
    its standardised values are 0 and its row and column of ``Z'Z`` are 0.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(df.select(*cols)).select("_v")
    stats = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("s")).first()["s"]
    n = int(stats["count"])
    mean = stats["mean"].toArray()
    var_pop = stats["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
    sd = np.sqrt(np.maximum(var_pop, 0.0))
    spread = sd > 0
    scale = np.where(spread, sd, 1.0)
    corr = Correlation.corr(vec, "_v").first()[0].toArray()
    corr = np.where(np.outer(spread, spread), np.nan_to_num(corr), 0.0)
    return n, mean, scale, n * corr


def fit_pls(df: DataFrame, features: Sequence[str], targets: Sequence[str], components: int = 3) -> PLSResult:
    """Fit PLS with ``min(components, p, n - 1)`` components on complete rows.

    ``df`` must have no nulls in ``features`` and ``targets`` (fill first).
    Columns are standardised with the population deviation (a zero deviation
    scales by 1).
    """
    features, targets = list(features), list(targets)
    cols = features + targets
    n, mean, scale, s = _standardised_gram(df, cols)
    p = len(features)
    a_mat = s[:p, :p].copy()
    c_mat = s[:p, p:].copy()
    ncomp = max(0, min(components, p, n - 1))
    ws, ps, qs = [], [], []
    for _ in range(ncomp):
        u, _sv, _vt = np.linalg.svd(c_mat, full_matrices=False)
        w = u[:, 0]
        w = w if w[np.argmax(np.abs(w))] >= 0 else -w
        ss = float(w @ a_mat @ w)
        if ss <= 1e-12 * max(1.0, np.trace(a_mat)):
            break
        p_vec = a_mat @ w / ss
        q_vec = c_mat.T @ w / ss
        a_mat = a_mat - ss * np.outer(p_vec, p_vec)
        c_mat = c_mat - ss * np.outer(p_vec, q_vec)
        ws.append(w)
        ps.append(p_vec)
        qs.append(q_vec)
    if not ws:
        raise ValueError("no PLS component could be extracted")
    return PLSResult(
        features,
        targets,
        mean[:p],
        scale[:p],
        mean[p:],
        scale[p:],
        np.column_stack(ws),
        np.column_stack(ps),
        np.column_stack(qs),
        n,
    )


def in_sample_r2(df: DataFrame, model: PLSResult) -> dict[str, float | None]:
    """R² of each target on the rows, in original units."""
    preds = model.prediction_columns()
    aggs = []
    for i, t in enumerate(model.targets):
        err = F.col(t).cast("double") - preds[t]
        aggs += [F.sum(err * err).alias(f"e{i}"), F.var_pop(F.col(t).cast("double")).alias(f"v{i}"), F.count(F.col(t)).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    out: dict[str, float | None] = {}
    for i, t in enumerate(model.targets):
        sst = (row[f"v{i}"] or 0.0) * row[f"n{i}"]
        out[t] = None if sst == 0 else 1.0 - row[f"e{i}"] / sst
    return out


def vip_tier(score: float) -> str:
    """``high`` above 1.0, ``moderate`` above 0.8, else ``low``."""
    return "high" if score > 1.0 else "moderate" if score > 0.8 else "low"
