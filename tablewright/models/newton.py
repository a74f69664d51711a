"""A batched Newton solver that fits many logistic models in shared passes over the data.

Rows are cached as blocks with the columns ``[label, fold, *features]``. In each pass, tasks sum the
loss, gradient and Hessian of every unfinished model, and the results are merged by tree reduction.
Coefficients have one row for binary models and otherwise one per class: the intercept, then slopes.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tablewright.operators.blocks import tree_reduce

MAX_PASSES = 100

# A fit has converged when the next step would lower its objective by less than either tolerance.
_RELATIVE_GAIN, _ABSOLUTE_GAIN = 1e-13, 1e-10
_MAX_LASSO_SWEEPS = 200

# Larger softmax models use a block-diagonal Hessian with one block per class. They take shorter
# steps and converge linearly, so they use a looser tolerance.
MAX_JOINT_PARAMETERS = 256
_CLASSWISE_STEP, _CLASSWISE_GAIN = 0.7, 1e-6

_HESSIAN_ROWS = 4096

# Warm-start rows per partition: the total budget across problems, and the minimum per problem.
_WARM_START_ROWS = 200_000
_MIN_WARM_START_ROWS = 4096


class Problem(NamedTuple):
    """A model specification: minimise ``log_loss + l2 / 2 * sum(slope**2) + l1 * sum(|slope|)``.

    ``columns`` lists the feature indices to use, and fold ``held_out`` is excluded from training.
    """

    columns: Sequence[int]
    l2: float = 1.0
    l1: float = 0.0
    held_out: int | None = None

    def penalty(self, coefficients: np.ndarray) -> float:
        slopes = coefficients[:, 1:]
        return self.l2 / 2 * (slopes**2).sum() + self.l1 * np.abs(slopes).sum()


class Solution(NamedTuple):
    """A problem's optimum and total loss; ``coefficients`` is None if none exists or was found.

    ``out_of_passes`` indicates that the solver had not converged after ``MAX_PASSES``.
    """

    class_sizes: np.ndarray
    n_right: int = 0
    loss: float = math.nan
    coefficients: np.ndarray | None = None
    out_of_passes: bool = False


class SolverState(NamedTuple):
    """Per-problem state. ``trial`` holds the next coefficients to evaluate, or None when done."""

    trial: np.ndarray | None
    solution: Solution | None = None
    accepted: tuple[np.ndarray, float] | None = None


class LossStats(NamedTuple):
    """Aggregates from one pass. ``curvature`` stacks the Hessian's diagonal blocks (usually one)."""

    class_sizes: np.ndarray
    n_right: int
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


# The next coefficients to evaluate, keyed by problem index.
type _Trials = Mapping[int, np.ndarray]

# Problem index, design matrix (a row of ones followed by the centred features) and labels.
type _Design = tuple[int, np.ndarray, np.ndarray]


def relative_margins(margins: np.ndarray) -> np.ndarray:
    """Return per-class margins minus their maximum. A single input row is the positive class."""
    if len(margins) == 1:
        margins = np.vstack([np.zeros_like(margins), margins])
    return margins - margins.max(axis=0)


def _hessian(design: np.ndarray, chances: np.ndarray) -> np.ndarray:
    class_blocks = np.array(
        [(design * (prob * (1 - prob))) @ design.T for prob in chances]
    )
    output_dim, width = class_blocks.shape[:2]
    if output_dim == 1 or output_dim * width > MAX_JOINT_PARAMETERS:
        return class_blocks
    hessian = np.zeros((output_dim * width, output_dim * width))
    for start in range(0, design.shape[1], _HESSIAN_ROWS):
        rows = slice(start, start + _HESSIAN_ROWS)
        weighted = (chances[:, None, rows] * design[:, rows]).reshape(len(hessian), -1)
        hessian -= weighted @ weighted.T
    hessian.reshape(output_dim, width, output_dim, width)[
        range(output_dim), :, range(output_dim)
    ] = class_blocks
    return hessian[None]


def _derivatives(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> LossStats:
    output_dim = len(coefficients)
    margins = relative_margins(coefficients @ design)
    odds = np.exp(margins)
    one_hot = labels == np.arange(len(margins))[:, None]
    totals = odds.sum(axis=0)
    probabilities = odds[-output_dim:] / totals
    return LossStats(
        one_hot.sum(axis=1),
        int(np.count_nonzero(margins.argmax(axis=0) == labels)),
        float(np.log(totals).sum() - np.vdot(margins, one_hot)),
        ((probabilities - one_hot[-output_dim:]) @ design.T).ravel(),
        _hessian(design, probabilities),
    )


def _iter_designs(
    block: np.ndarray,
    centre: np.ndarray,
    problems: Sequence[Problem],
    problem_indices: Iterable[int],
) -> Iterator[_Design]:
    """Yield design matrices, shared by consecutive problems with the same rows and columns."""
    for held_out, fold_group in groupby(
        problem_indices, lambda index: problems[index].held_out
    ):
        rows = block if held_out is None else block[block[:, 1] != held_out]
        full_design = np.ones((rows.shape[1] - 1, len(rows)))
        full_design[1:], labels = (rows[:, 2:] - centre).T, rows[:, 0].astype(int)
        for columns, column_group in groupby(
            fold_group, lambda index: list(problems[index].columns)
        ):
            design = full_design[[0, *(column + 1 for column in columns)]]
            yield from ((index, design, labels) for index in column_group)


def _evaluate_trials(
    designs: Iterable[_Design], trials: _Trials
) -> dict[int, LossStats]:
    with np.errstate(all="ignore"):
        return {
            i: _derivatives(*design, trials[i]) for i, *design in designs if i in trials
        }


def compute_block_stats(
    block: np.ndarray, centre: np.ndarray, problems: Sequence[Problem], trials: _Trials
) -> dict[int, LossStats]:
    """Compute loss statistics at each problem's trial point, with features centred on ``centre``."""
    return _evaluate_trials(_iter_designs(block, centre, problems, trials), trials)


def merge_stats(
    left: dict[int, LossStats], right: dict[int, LossStats]
) -> dict[int, LossStats]:
    return {
        index: LossStats(*map(operator.add, left[index], right[index]))
        for index in left
    }


def _newton_step(
    problem: Problem, coefficients: np.ndarray, sums: LossStats
) -> np.ndarray:
    """Return the step that minimises the penalty plus the quadratic approximation of the loss."""
    start = coefficients.ravel()
    is_slope = np.arange(len(start)) % coefficients.shape[1] > 0
    gradient = sums.gradient + problem.l2 * is_slope * start
    # Slight damping keeps the system solvable despite collinearity and the shared softmax offset.
    blocks = sums.curvature.copy()
    diagonals = np.einsum("bii->bi", blocks)
    diagonals += (
        1e-12 * diagonals + 1e-200 + problem.l2 * is_slope.reshape(diagonals.shape)
    )
    if not problem.l1:
        scale = diagonals[..., None] ** -0.5
        scaled = np.linalg.solve(
            blocks * scale * scale.mT, gradient.reshape(scale.shape) * scale
        )
        return -(scale * scaled).ravel() * (_CLASSWISE_STEP if len(blocks) > 1 else 1)
    (hessian,), (diagonal,) = blocks, diagonals
    step = np.zeros_like(start)
    thresholds = problem.l1 * is_slope / diagonal
    for _ in range(_MAX_LASSO_SWEEPS):
        previous_step = step.copy()
        for j, threshold in enumerate(thresholds):
            unthresholded = (
                start[j] + step[j] - (gradient[j] + hessian[j] @ step) / diagonal[j]
            )
            step[j] = (
                math.copysign(max(abs(unthresholded) - threshold, 0.0), unthresholded)
                - start[j]
            )
        if diagonal @ (step - previous_step) ** 2 <= 1e-8 * diagonal @ step**2:
            break
    return step


def advance_solver(
    problem: Problem, state: SolverState, sums: LossStats
) -> SolverState:
    """Accept or reject the trial using statistics over all rows, and return the next state."""
    trial = state.trial
    unconverged = Solution(sums.class_sizes, out_of_passes=True)
    if np.count_nonzero(sums.class_sizes) < 2 or not np.isfinite(sums.curvature).all():
        return SolverState(None, Solution(sums.class_sizes))
    objective = sums.loss + problem.penalty(trial)
    baseline_loss = sums.class_sizes.sum() * math.log(len(sums.class_sizes))
    last_accepted, best_objective = state.accepted or (None, baseline_loss)
    if not objective <= best_objective * (1 + 1e-11):
        backtracked = (
            np.zeros_like(trial)
            if last_accepted is None
            else (trial + 3 * last_accepted) / 4
        )
        return SolverState(backtracked, unconverged, state.accepted)
    step = _newton_step(problem, trial, sums)
    is_classwise = len(sums.curvature) > 1
    updated = trial + step.reshape(trial.shape)
    hessian_step = (sums.curvature @ step.reshape(len(sums.curvature), -1, 1)).ravel()
    loss = sums.loss + step @ (sums.gradient + hessian_step / 2)
    gain = objective - loss - problem.penalty(updated)
    relative_tolerance = _CLASSWISE_GAIN if is_classwise else _RELATIVE_GAIN
    if not gain > max(relative_tolerance * objective, _ABSOLUTE_GAIN):
        return SolverState(
            None, Solution(sums.class_sizes, sums.n_right, max(loss, 0.0), updated)
        )
    # The objective is non-negative, so shrink any step whose predicted decrease exceeds it.
    next_trial = trial + (updated - trial) * min(objective / gain, 1)
    return SolverState(
        next_trial - is_classwise * next_trial.mean(axis=0),
        unconverged,
        (trial, objective),
    )


def pending_trials(states: Sequence[SolverState]) -> dict[int, np.ndarray]:
    return {
        index: state.trial
        for index, state in enumerate(states)
        if state.trial is not None
    }


def minimise(
    problems: Sequence[Problem],
    trials: _Trials,
    evaluate: Callable[[_Trials], dict[int, LossStats]],
) -> list[Solution]:
    """Iterate all problems to convergence or ``MAX_PASSES``; ``evaluate`` runs one data pass."""
    states = [SolverState(trial) for trial in trials.values()]
    for _ in range(MAX_PASSES):
        for index, stats in evaluate(trials).items():
            states[index] = advance_solver(problems[index], states[index], stats)
        if not (trials := pending_trials(states)):
            break
    return [state.solution for state in states]


def recentre_coefficients(
    coefficients: np.ndarray, problem: Problem, origin: np.ndarray
) -> np.ndarray:
    """Adjust the intercepts to give an equivalent model for features centred on ``origin``."""
    intercepts = coefficients[:, 0]
    slopes = coefficients[:, 1:]
    return np.column_stack(
        [intercepts + slopes @ origin[list(problem.columns)], slopes]
    )


def fit_subsample(
    rows: np.ndarray, share: float, problems: Sequence[Problem], output_dim: int
) -> tuple[np.ndarray, list[Solution], list[np.ndarray]]:
    """Solve each problem on ``rows``, a sample containing the fraction ``share`` of the data.

    Return the feature means, the solutions, and warm starts for the full fit. All coefficients
    apply to features centred on those means.
    """
    zeros = {
        i: np.zeros((output_dim, len(p.columns) + 1)) for i, p in enumerate(problems)
    }
    scaled = [p._replace(l2=p.l2 * share, l1=p.l1 * share) for p in problems]
    centre = rows[:, 2:].mean(axis=0)
    # Solve one problem at a time so its rows are filtered and centred only once.
    solutions = [
        minimise([scaled[i]], {0: zeros[i]}, partial(_evaluate_trials, [(0, *design)]))[
            0
        ]
        for i, *design in _iter_designs(rows, centre, scaled, zeros)
    ]
    fits = (solution.coefficients for solution in solutions)
    return (
        centre,
        solutions,
        [zeros[i] if fit is None else fit for i, fit in enumerate(fits)],
    )


def _starting_points(
    blocks: RDD[np.ndarray], problems: Sequence[Problem], output_dim: int
) -> tuple[np.ndarray, _Trials] | None:
    """Return a feature centre and warm starts averaged from fits to each partition's first rows.

    Warm starting saves most of the passes, especially when a feature separates the classes.
    """
    n_partitions = blocks.getNumPartitions()

    def fit_first_rows(partition: Iterable[np.ndarray]) -> Iterator[list]:
        block_iter = iter(partition)
        if (first_block := next(block_iter, None)) is None:
            return
        rows = first_block[
            : max(_WARM_START_ROWS // len(problems), _MIN_WARM_START_ROWS)
        ]
        fraction = (
            len(rows) / (len(first_block) + sum(map(len, block_iter))) / n_partitions
        )
        centre, _, warm_starts = fit_subsample(rows, fraction, problems, output_dim)
        fits = (
            recentre_coefficients(start, problem, -centre)
            for start, problem in zip(warm_starts, problems)
        )
        yield [len(rows) * value for value in (1, centre, *fits)]

    weighted_fits = blocks.mapPartitions(fit_first_rows)
    totals = tree_reduce(
        weighted_fits, lambda left, right: list(map(operator.add, left, right))
    )
    if totals is None:
        return None
    centre, *fits = (total / totals[0] for total in totals[1:])
    return centre, {
        i: recentre_coefficients(fits[i], problem, centre)
        for i, problem in enumerate(problems)
    }


def solve(
    blocks: RDD[np.ndarray], problems: Sequence[Problem], output_dim: int
) -> list[Solution]:
    """Solve every problem over all blocks, with ``output_dim`` rows of coefficients each."""
    warm_start = _starting_points(blocks, problems, output_dim)
    if warm_start is None:
        return [Solution(np.zeros(1, int))] * len(problems)
    centre, initial_trials = warm_start

    def evaluate(trials: _Trials) -> dict[int, LossStats]:
        compute_stats = partial(
            compute_block_stats, centre=centre, problems=problems, trials=trials
        )
        return tree_reduce(blocks.map(compute_stats), merge_stats)

    def undo_centring(solution: Solution, problem: Problem) -> Solution:
        if solution.coefficients is None:
            return solution
        return solution._replace(
            coefficients=recentre_coefficients(solution.coefficients, problem, -centre)
        )

    return list(
        map(undo_centring, minimise(problems, initial_trials, evaluate), problems)
    )
