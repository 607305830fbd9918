"""Damped Newton solver for the meta-learners' small convex optimization problems."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_EVALUATIONS = 200


class ObjectiveEvaluation(NamedTuple):
    """An objective's value, gradient and Hessian at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def add_l2_penalty(
    loss: ObjectiveEvaluation, coefficients: np.ndarray
) -> ObjectiveEvaluation:
    """Add an L2 penalty of 0.5 * ||w||^2 to ``loss``, excluding the intercept (the first coefficient)."""
    penalty_mask = np.arange(len(coefficients)) > 0
    weights = coefficients * penalty_mask
    return ObjectiveEvaluation(
        loss.value + weights @ weights / 2,
        loss.gradient + weights,
        loss.hessian + np.diag(penalty_mask),
    )


def minimize(
    evaluate: Callable[[dict[int, np.ndarray]], dict[int, ObjectiveEvaluation]],
    initial_points: dict[int, np.ndarray],
    tolerance: float,
    min_gain: float = 0.0,
) -> dict[int, np.ndarray]:
    """Minimize several objectives together, sharing one pass over the data per iteration.

    A step that increases an objective is halved. A problem converges when every component of its full step is below
    ``tolerance`` in magnitude, or the predicted relative improvement is below ``min_gain``. The final step is still
    applied, leaving an error of roughly the squared step length.
    """
    trials = dict(initial_points)
    accepted = {}
    solutions = {}
    for _ in range(MAX_EVALUATIONS):
        if not trials:
            return solutions
        for key, evaluation in evaluate(trials).items():
            point = trials.pop(key)
            last_point, last_value = accepted.get(key, (None, np.inf))
            if evaluation.value > last_value * (1 + 1e-10):
                trials[key] = (point + last_point) / 2
                continue
            accepted[key] = point, evaluation.value
            step = np.linalg.solve(
                evaluation.hessian + 1e-12 * np.eye(len(point)), evaluation.gradient
            )
            converged = (
                np.abs(step).max() < tolerance
                or step @ evaluation.gradient / 2 < min_gain * evaluation.value
            )
            (solutions if converged else trials)[key] = point - step
    raise ArithmeticError(f"no minimum within {MAX_EVALUATIONS} evaluations")
