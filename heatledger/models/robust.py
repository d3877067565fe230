"""Baselines fitted with the Huber loss, which is robust to outliers in meter readings.

The fit is iterative and buildings converge at different rates. A building has one row per day of the
training period, so its rows are collected into one small array and fitted inside a task. This avoids
shuffling all rows on every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    when,
)

from heatledger.models.baselines import COEFFICIENTS, join_baseline_coefficients

# Residuals above this fraction of a building's mean daily energy are penalised linearly instead of quadratically.
THRESHOLD_SHARE = 0.05

_RELATIVE_GAP = 1e-6
_ABSOLUTE_GAP = 1e-8
_RESULTS = (*COEFFICIENTS, "loss")


def huber_fit(
    design_matrix: np.ndarray,
    energy: np.ndarray,
    threshold: float,
    max_steps: int = 20_000,
) -> tuple[np.ndarray, float]:
    """Compute coefficients and loss by iteratively reweighted least squares. All-zero columns get coefficient 0.

    Each iteration's weighted residuals are orthogonal to the design matrix, so scaling them to within the threshold
    makes them dual feasible. This gives a lower bound on the optimal loss; the duality gap is the stopping criterion.
    """
    nonzero_mask = design_matrix.any(axis=0)
    q, r = np.linalg.qr(design_matrix[:, nonzero_mask])
    weights = np.ones(len(energy))
    for _ in range(max_steps):
        weighted_qt = q.T * weights
        solution = np.linalg.solve(weighted_qt @ q, weighted_qt @ energy)
        residuals = energy - q @ solution
        clipped = residuals.clip(-threshold, threshold)
        loss = clipped @ (residuals - clipped / 2)
        dual = weights * residuals
        dual *= threshold / max(threshold, np.abs(dual).max())
        if loss - dual @ (residuals - dual / 2) <= _RELATIVE_GAP * loss + _ABSOLUTE_GAP:
            break
        weights = threshold / np.maximum(np.abs(residuals), threshold)
    else:
        raise ArithmeticError(f"the robust fit has not settled after {max_steps} steps")
    coefficients = np.zeros(len(nonzero_mask))
    coefficients[nonzero_mask] = np.linalg.solve(r, solution)
    return coefficients, float(loss)


def _fit_buildings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = np.empty((len(_RESULTS), batch.num_rows))
        for row, (packed_days, threshold) in enumerate(
            zip(batch["packed_days"], batch["threshold"].to_pylist())
        ):
            samples = packed_days.values.to_numpy().reshape(-1, len(COEFFICIENTS) + 1)
            results[:-1, row], results[-1, row] = huber_fit(
                samples[:, :-1], samples[:, -1], threshold
            )
        passthrough_cols = {
            name: batch[name] for name in ("building_id", "days", "threshold")
        }
        yield pa.record_batch(passthrough_cols | dict(zip(_RESULTS, results)))


def fit_robust(daily_df: DataFrame) -> DataFrame:
    """Fit a robust baseline for each building with nonzero energy use and an OLS baseline, using the same terms."""
    terms = (
        when(col(f"{term}_mean") > 0, col(term)).otherwise(0.0)
        for term in ("hdd", "cdd")
    )
    buildings = (
        join_baseline_coefficients(daily_df)
        .groupBy("building_id")
        .agg(
            count("*").alias("days"),
            (THRESHOLD_SHARE * avg(F.abs("energy"))).alias("threshold"),
            flatten(sort_array(collect_list(array(lit(1.0), *terms, "energy")))).alias(
                "packed_days"
            ),
        )
        .filter(col("threshold") > 0)
    )
    double_fields = ", ".join(f"{name} double" for name in ("threshold", *_RESULTS))
    return buildings.mapInArrow(
        _fit_buildings, f"building_id bigint, days bigint, {double_fields}"
    )
