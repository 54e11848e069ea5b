"""A GARCH(1,1) volatility model per symbol, with its long-run variance ``V`` fixed at the mean squared return.

Given a return ``r`` with variance ``s``, the next variance is ``V * (1 - alpha - beta) + alpha * r**2 + beta * s``.
The Gaussian loss has flat regions and several local minima, so fitting starts with a full grid search and then
refines the best point with decreasing step sizes.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators import series
from quoteloom.operators.prices import MIN_RETURNS

MAX_PERSISTENCE = 0.999
_GRID_STEPS = 20
_REFINEMENTS = 5
_SCHEMA = (
    "company string, return_days long, long_variance double, "
    "alpha double, beta double, loss double, next_volatility double"
)


def _evaluate_candidates(
    squared_returns: np.ndarray,
    valid_mask: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> list[np.ndarray]:
    """Compute the loss and next variance of each candidate (rows) for each symbol (columns), in units of ``V``."""
    omega = 1 - alpha - beta
    variance = np.ones((len(alpha), squared_returns.shape[1]))
    total_loss = np.zeros_like(variance)
    for squared_return, is_valid in zip(squared_returns, valid_mask):
        np.add(
            total_loss,
            np.log(variance) + squared_return / variance,
            out=total_loss,
            where=is_valid,
        )
        np.copyto(
            variance, omega + alpha * squared_return + beta * variance, where=is_valid
        )
    return [total_loss / valid_mask.sum(axis=0), variance]


def _fit_batch(batch: pa.RecordBatch) -> dict:
    returns, valid_mask = series.to_padded_matrix(batch["values"])
    long_variance = batch["long_variance"].to_numpy()
    squared_returns = returns**2 / long_variance

    def select_best_candidate(
        alphas: np.ndarray, betas: np.ndarray
    ) -> list[np.ndarray]:
        losses, variances = _evaluate_candidates(
            squared_returns, valid_mask, alphas, betas
        )
        best_indices = losses.argmin(axis=0), np.arange(batch.num_rows)
        return [
            np.broadcast_to(values, losses.shape)[best_indices]
            for values in (alphas, betas, losses, variances)
        ]

    grid = np.array(
        [
            pair
            for pair in product(range(_GRID_STEPS), repeat=2)
            if sum(pair) < _GRID_STEPS
        ]
    )
    alpha, beta, loss, variance = select_best_candidate(
        *(grid.T[:, :, None] / _GRID_STEPS)
    )
    offsets = np.array(list(product((0, -1, 1), repeat=2))).T[:, :, None]
    for refinement in range(1, _REFINEMENTS + 1):
        alpha_offsets, beta_offsets = offsets / (_GRID_STEPS * 2**refinement)
        alphas, betas = alpha + alpha_offsets, beta + beta_offsets
        is_feasible = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alpha, beta, loss, variance = select_best_candidate(
            np.where(is_feasible, alphas, alpha), np.where(is_feasible, betas, beta)
        )
    return {
        "company": batch["company"],
        "return_days": valid_mask.sum(axis=0),
        "long_variance": long_variance,
        "alpha": alpha,
        "beta": beta,
        "loss": loss + np.log(long_variance),
        "next_volatility": np.sqrt(variance * long_variance),
    }


def fit(returns: DataFrame) -> DataFrame:
    """Fit each symbol and return its parameters, ``loss`` (mean of ``ln(s) + r**2 / s``) and next-day volatility."""
    return_series = series.aggregate_series(
        returns, "day_return", F.avg(F.col("day_return") ** 2).alias("long_variance")
    )
    eligible_series = return_series.where(
        (F.size("values") >= MIN_RETURNS) & (F.col("long_variance") > 0)
    )
    return series.map_batches(eligible_series.drop("days"), _fit_batch, _SCHEMA)
