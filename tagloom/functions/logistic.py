"""Logistic regression numerics: per-block statistics and the Newton step.

Weights have one row per label. Inputs have one row per example, with a trailing 1 for the bias.
"""

import numpy as np

SOFTMAX = "softmax"
SIGMOID = "sigmoid"

_MAX_CG_ITERATIONS = 100
_MIN_CURVATURE = 1e-10


def _log_normaliser(logits: np.ndarray, activation: str) -> np.ndarray:
    if activation == SOFTMAX:
        return np.logaddexp.reduce(logits, axis=1, keepdims=True)
    return np.logaddexp(0, logits)


def compute_block_stats(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, activation: str
) -> np.ndarray:
    """Return the count and the summed cross-entropy, label variances and gradient as one vector."""
    logits = inputs @ weights.T
    normaliser = _log_normaliser(logits, activation)
    probs = np.exp(logits - normaliser)
    loss = normaliser.sum() - (logits * targets).sum()
    variances = (probs * (1 - probs)).sum(axis=0)
    return np.hstack(
        [len(inputs), loss, variances, ((probs - targets).T @ inputs).ravel()]
    )


def newton_step(
    sample: np.ndarray,
    weights: np.ndarray,
    gradient: np.ndarray,
    variances: np.ndarray,
    ridge: np.ndarray,
    activation: str,
) -> np.ndarray:
    """Compute a Newton step from the full gradient and a subsampled Hessian.

    Uses preconditioned conjugate gradients without forming the Hessian (Byrd, Chin, Neveitt and
    Nocedal, 2011). The sample affects only the step, not the optimum that training converges to.
    """
    logits = sample @ weights.T
    probs = np.exp(logits - _log_normaliser(logits, activation))
    moments = sample.T @ sample / len(sample)
    # Labels that are underrepresented in the sample take their curvature from the full dataset.
    variance_deficit = np.maximum(variances - 2 * (probs * (1 - probs)).mean(axis=0), 0)
    diagonal = ridge + variance_deficit[:, None] * np.trace(moments) + _MIN_CURVATURE

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        delta = probs * (sample @ direction.T)
        normaliser_delta = (
            delta.sum(axis=1, keepdims=True) if activation == SOFTMAX else delta
        )
        return (delta - probs * normaliser_delta).T @ sample / len(
            sample
        ) + diagonal * direction

    preconditioner = np.linalg.inv(
        variances.mean() * moments + np.diag(diagonal.mean(axis=0))
    )
    step, residual = np.zeros_like(weights), -gradient
    direction = residual @ preconditioner
    rho = initial_rho = np.vdot(residual, direction)
    for _ in range(_MAX_CG_ITERATIONS):
        hvp = hessian_vector_product(direction)
        step_size = rho / np.vdot(direction, hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp
        preconditioned_residual = residual @ preconditioner
        prev_rho = rho
        rho = np.vdot(residual, preconditioned_residual)
        if rho < 1e-6 * initial_rho:
            break
        direction = preconditioned_residual + rho / prev_rho * direction
    return step
