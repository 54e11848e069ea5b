"""Common factors of daily returns. Takes the output of ``operators.prices.returns``.

The symbol-by-day matrix stays distributed, and the day-by-day Gram matrix is never built. Each pass multiplies a few
trial vectors by the matrix and its transpose, transferring days x vectors values regardless of the symbol count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.operators import series
from quoteloom.operators.correlation import collect_trading_days, normalize_returns
from quoteloom.runtime import materialize
from quoteloom.schemas import DOUBLE, INT, STRING
from quoteloom.sources.landed import empty_dataframe

_FACTOR_SCHEMA = schemas.columns(
    company=STRING, factor=INT, loading=DOUBLE, variance_share=DOUBLE
)

# Oversampling is cheap and reduces the number of passes.
_OVERSAMPLING_VECTORS = 29
_MAX_SUBSPACE_BLOCKS = 6
# Relative to the largest eigenvalue; anything smaller is treated as rounding error.
_TOLERANCE = 1e-12


def _compute_top_eigenpairs(
    apply_operator: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest positive eigenvalues of a symmetric operator, with their eigenvectors as columns.

    Uses restarted block Lanczos: expand the subspace with the residuals of the leading Ritz vectors, truncate it
    to the leading vectors, and repeat until the top ``k`` residuals are within tolerance.
    """
    block_size = k + _OVERSAMPLING_VECTORS
    basis = images = np.empty((dim, 0))
    residuals = np.random.default_rng(0).standard_normal((dim, block_size))
    while True:
        trial_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, trial_vectors])
        images = np.hstack([images, apply_operator(trial_vectors)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ images)
        eigvals = eigvals[::-1]
        eigvecs = eigvecs[:, ::-1][:, : _MAX_SUBSPACE_BLOCKS * block_size]
        basis, images = basis @ eigvecs, images @ eigvecs
        residuals = (
            images[:, :block_size] - basis[:, :block_size] * eigvals[:block_size]
        )
        atol = _TOLERANCE * eigvals[0]
        if (
            len(eigvals) == dim
            or np.linalg.norm(residuals[:, :k], axis=0).max() <= atol
        ):
            top_indices = np.flatnonzero(eigvals[:k] > atol)
            return eigvals[top_indices], basis[:, top_indices]


def compute_factor_loadings(returns: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading singular vectors of the standardized returns.

    Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    normalized_returns = normalize_returns(returns)
    calendar = collect_trading_days(normalized_returns)
    if not len(calendar):
        return empty_dataframe(returns.sparkSession, _FACTOR_SCHEMA)

    def apply_gram_matrix(trial_vectors: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix, _ = series.to_calendar_matrix(batch, calendar)
            return matrix.T @ (matrix @ trial_vectors)

        return series.sum_over_symbols(
            normalized_returns, multiply_batch, trial_vectors.shape
        )

    eigvals, eigvecs = _compute_top_eigenpairs(
        apply_gram_matrix, len(calendar), num_factors
    )
    variance_shares = eigvals / normalized_returns.count()

    def project_batch(batch: pa.RecordBatch) -> dict:
        loadings = series.to_calendar_matrix(batch, calendar)[0] @ eigvecs
        symbol_indices, factor_indices = np.indices(loadings.shape, np.int32).reshape(
            2, -1
        )
        return {
            "company": batch["company"].take(symbol_indices),
            "factor": factor_indices + 1,
            "loading": loadings.ravel(),
            "variance_share": variance_shares[factor_indices],
        }

    loadings = materialize(
        series.map_batches(normalized_returns, project_batch, _FACTOR_SCHEMA)
    )
    signs = loadings.groupBy("factor").agg(
        F.max_by(F.signum("loading"), F.abs("loading")).alias("sign")
    )
    signed_loadings = loadings.join(F.broadcast(signs), "factor").withColumn(
        "loading", F.col("loading") * F.col("sign")
    )
    return signed_loadings.select(*_FACTOR_SCHEMA.names)
