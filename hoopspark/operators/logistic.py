"""Many logistic regressions at once, each on its own groups of the same rows.

Rows belong to small groups such as folds or seasons, and a model trains on
some of the groups.  One aggregation gives the scaling of all models, and each
Newton step is one pass over the rows that sums every model's gradient and
curvature.  The cost hardly depends on the number of models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Logistic:
    """Standardized weights with the intercept last; a NULL feature counts as its training mean."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray


def _scaling(rows: DataFrame, features: list[str], group: str) -> dict[object, np.ndarray]:
    """Per group and feature: rows, values, sum, sum of squares, least and greatest value."""
    aggs = [F.array(*(F.coalesce(a.cast("double"), F.lit(empty)) for a, empty in (
        (F.count(F.lit(1)), 0.0), (F.count(f), 0.0), (F.sum(f), 0.0), (F.sum(F.col(f).cast("double") * F.col(f)), 0.0),
        (F.min(f), float("inf")), (F.max(f), float("-inf")),
    ))).alias(f) for f in features]
    return {r[group]: np.array([r[f] for f in features]) for r in rows.groupBy(group).agg(*aggs).collect()}


def fit_logistics(rows: DataFrame, features: list[str], group: str, trains: dict[str, tuple[Iterable, float]],
                  tolerance: float = 1e-9, most_steps: int = 50) -> dict[str, Logistic]:
    """Fit one L2-regularized model for each entry of ``trains``: its groups and ``C``.

    ``rows`` has ``home_win``, the features and the string column ``group``; it is read once a
    step, so callers pass stored rows.  The optimum is that of ``models.fit_logistic``.
    """
    stats = _scaling(rows, features, group)
    models, members = {}, {}
    for name, (groups, _) in trains.items():
        members[name] = [g for g in groups if g in stats]
        own = np.stack([stats[g] for g in members[name]])
        n, values, total, squares = own[:, :, :4].sum(axis=0).T
        means = total / np.maximum(values, 1)
        spread = np.sqrt(np.maximum(squares - values * means**2, 0) / n)
        constant = own[:, :, 4].min(axis=0) >= own[:, :, 5].max(axis=0)
        models[name] = Logistic(means, np.where(constant | (spread == 0), 1.0, spread), np.zeros(len(features) + 1))
    size = len(features) + 1
    data = rows.select(F.col(group).cast("string"), F.col("home_win").cast("double"), *(F.col(f).cast("double") for f in features))
    moving = set(models)
    for _ in range(most_steps):
        current = {name: (models[name], [str(g) for g in members[name]]) for name in moving}

        def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {name: np.zeros(size + size * size) for name in current}
            for batch in batches:
                groups = batch.column(0).to_numpy(zero_copy_only=False)
                y, *x = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns))
                x = np.column_stack(x)
                for name, (model, own) in current.items():
                    inside = np.isin(groups, own)
                    z = np.nan_to_num((x[inside] - model.means) / model.deviations)
                    z = np.column_stack([z, np.ones(len(z))])
                    p = 1 / (1 + np.exp(-z @ model.weights))
                    sums[name][:size] += z.T @ (p - y[inside])
                    sums[name][size:] += ((z * (p * (1 - p))[:, None]).T @ z).ravel()
            yield pa.record_batch([pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()])], names=["model", "sums"])

        parts = data.mapInArrow(slopes, "model string, sums array<double>").select("model", F.posexplode("sums").alias("at", "value"))
        found = {name: np.zeros(size + size * size) for name in moving}
        for r in parts.groupBy("model", "at").agg(F.sum("value").alias("value")).collect():
            found[r["model"]][r["at"]] = r["value"]
        for name, sums in found.items():
            penalty = np.append(np.full(size - 1, 1 / trains[name][1]), 0.0)
            weights = models[name].weights
            step = np.linalg.solve(sums[size:].reshape(size, size) + np.diag(penalty), sums[:size] + penalty * weights)
            models[name].weights = weights - step
            if np.abs(step).max() < tolerance:
                moving = moving - {name}
        if not moving:
            return models
    raise RuntimeError(f"no optimum after {most_steps} steps for {sorted(moving)}; does their training data hold both labels?")


def probability(model: Logistic, features: list[str]) -> Column:
    """The model's home-win probability as a column expression."""
    total = F.lit(float(model.weights[-1]))
    for f, mean, deviation, weight in zip(features, model.means, model.deviations, model.weights):
        value = F.coalesce(F.col(f).cast("double"), F.lit(float(mean)))
        total = total + (value - float(mean)) / float(deviation) * float(weight)
    return 1 / (1 + F.exp(-total))
