"""Least absolute deviations (L1) regression by iteratively reweighted least squares (IRLS).

Each round is one pass over the rows, in which tasks accumulate small weighted Gram matrices. The pass is shared by
any number of problems, such as the folds of an ensemble, and evaluates several step lengths for each.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.guards import require_positive
from pairsim.session import temporary_settings
from pairsim.sources.scratch import cached

# An IRLS step is a descent direction but undershoots, so the line search also tries longer steps.
STEP_LENGTHS = (1.0, 2.5, 6.0, 15.0)

# Absolute errors are floored at this fraction of their harmonic mean to keep the row weights finite.
FLOOR_SHARE = 0.1
SMALLEST_FLOOR = 1e-12

STALLED_ROUNDS = 3

# With fewer rows, Python task startup costs more than the aggregation itself.
MIN_TASK_ROWS = 20_000

# With many features, whole-stage codegen emits a method too large to JIT-compile. This makes Spark use smaller ones.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class RegressionProblem:
    """A regression of `label` on `features`, over the rows that match the SQL predicate `rows`.

    The weights are an intercept, then for each feature its slope and a change of slope at each knot; features listed
    in `straight` have no knots. With `convex` there is no intercept, and the weights are non-negative and sum to 1.
    """

    features: Sequence[str]
    knots: Sequence[float] = ()
    rows: str = "true"
    rate: float = 1.0
    ridge: float = 0.0
    convex: bool = False
    straight: Sequence[str] = ()

    def start(self) -> np.ndarray:
        size = len(self.features) + (len(self.features) - len(self.straight)) * len(
            self.knots
        )
        return np.full(size, 1 / size) if self.convex else np.zeros(size + 1)

    def design(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        terms = [] if self.convex else [np.ones(len(columns["label"]))]
        for name in self.features:
            knots = () if name in self.straight else self.knots
            terms += [
                columns[name],
                *(np.maximum(columns[name] - knot, 0) for knot in knots),
            ]
        return np.array(terms)


@dataclass
class FitResult:
    """A problem's row count, and its weights and mean absolute error after each round."""

    n: int
    weights: list[np.ndarray] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def best(self) -> tuple[list[float], float]:
        index = int(np.argmin(self.losses))
        return self.weights[index].tolist(), self.losses[index]

    def stalled(self, tolerance: float) -> bool:
        recent = self.losses[-STALLED_ROUNDS:]
        return (
            len(recent) == STALLED_ROUNDS
            and np.ptp(recent) <= tolerance * min(recent) + SMALLEST_FLOOR
        )


def _solve_simplex_step(
    gram: np.ndarray, neg_gradient: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the least-squares step that keeps the weights non-negative and summing to 1 (active-set method)."""
    solution = weights.copy()
    free = np.ones(len(weights), bool)
    for _ in range(10 * len(weights)):
        # Directions that change only the free weights and preserve their sum.
        directions = (
            np.eye(len(weights))[free] - np.eye(len(weights))[free.argmax()]
        ).T
        gradient = gram @ (solution - weights) - neg_gradient
        step = (
            directions
            @ np.linalg.lstsq(
                directions.T @ gram @ directions, -directions.T @ gradient, rcond=None
            )[0]
        )
        step_limits = np.divide(
            solution, -step, out=np.full(len(step), np.inf), where=step < 0
        )
        solution = np.maximum(solution + min(step_limits.min(), 1) * step, 0)
        if step_limits.min() < 1:
            free[step_limits.argmin()] = False
            continue
        steepest = np.argmin(gram @ (solution - weights) - neg_gradient)
        if free[steepest]:
            break
        free[steepest] = True
    return solution - weights


class _SolverState:
    """The solver state of one problem between passes."""

    def __init__(self, problem: RegressionProblem, n: int, label_scale: float):
        self.problem = problem
        self.fit = FitResult(n)
        self.label_scale = label_scale
        # A high initial floor makes the first step ordinary least squares, with outlier labels downweighted.
        self.floor = 4 * label_scale
        self.candidates = problem.start()[None]

    def advance(self, sums: np.ndarray, record: bool) -> None:
        """Select the candidate with the lowest loss and generate the next candidates."""
        best = np.argmin(sums[:, 0])
        weights, (error, row_weight), size = (
            self.candidates[best],
            sums[best, :2],
            self.candidates.shape[1],
        )
        neg_gradient = sums[best, 2 : 2 + size]
        gram = sums[best, 2 + size :].reshape(size, size)
        loss = float(error / self.fit.n)
        if record:
            self.fit.weights.append(weights)
            self.fit.losses.append(loss)
        self.floor = max(
            FLOOR_SHARE * min(self.fit.n / row_weight, loss),
            SMALLEST_FLOOR * self.label_scale,
        )

        step_lengths = self.problem.rate * np.array(STEP_LENGTHS)[:, None]
        if self.problem.convex:
            clipped = np.maximum(
                weights
                + step_lengths * _solve_simplex_step(gram, neg_gradient, weights),
                0,
            )
            self.candidates = clipped / clipped.sum(axis=1, keepdims=True)
        else:
            penalty = (
                np.diag(np.arange(size) > 0) * self.problem.ridge / self.label_scale
            )
            step = np.linalg.lstsq(
                gram + penalty, neg_gradient - penalty @ weights, rcond=1e-13
            )[0]
            self.candidates = weights + step_lengths * step


def _aggregate_candidate_stats(
    table: DataFrame, states: Mapping[int, _SolverState]
) -> dict[int, np.ndarray]:
    """Sum each candidate's absolute error, row weight, weighted negative gradient and weighted Gram matrix in one pass."""
    params = {
        index: (state.problem, state.candidates, state.floor)
        for index, state in states.items()
    }

    def accumulate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for index, (problem, candidates, floor) in params.items():
                rows = batch.filter(batch[f"_in_{index}"])
                columns = {
                    name: rows[name].to_numpy() for name in ("label", *problem.features)
                }
                design, sums = problem.design(columns), []
                for residual in columns["label"] - candidates @ design:
                    error = np.abs(residual)
                    row_weight = 1 / np.maximum(error, floor)
                    weighted = design * row_weight
                    gram = weighted @ design.T
                    sums.append(
                        np.r_[
                            error.sum(),
                            row_weight.sum(),
                            weighted @ residual,
                            gram.ravel(),
                        ]
                    )
                totals[index] = totals.get(index, 0) + np.concatenate(sums)
        for index, total in totals.items():
            yield pa.record_batch({"problem": [index], "sums": [total]})

    entries = (
        table.mapInArrow(accumulate_stats, "problem BIGINT, sums ARRAY<DOUBLE>")
        .select("problem", F.posexplode("sums"))
        .groupBy("problem", "pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    problem_ids = entries[0].to_numpy()
    values = entries[2].to_numpy()
    return {
        index: values[problem_ids == index].reshape(len(params[index][1]), -1)
        for index in params
    }


def _start_searches(
    table: DataFrame, problems: Sequence[RegressionProblem]
) -> list[_SolverState]:
    """Build each problem's solver state from its row count and label scale, averaged in log space to resist outliers."""
    stats = table.selectExpr(
        *[
            f"struct(count_if(_in_{index}), expm1(avg(log1p(abs(label))) FILTER (WHERE _in_{index})))"
            for index in range(len(problems))
        ]
    ).first()
    return [
        _SolverState(problem, n, scale or 1.0)
        for problem, (n, scale) in zip(problems, stats)
    ]


def minimise_absolute_error(
    df: DataFrame,
    problems: Sequence[RegressionProblem],
    rounds: int,
    tolerance: float | None = None,
) -> list[FitResult]:
    """Run `rounds` rounds of IRLS for every problem that has rows. Features and labels must be finite.

    If `tolerance` is set, a problem stops early once the relative change in its loss is within that tolerance.
    """
    require_positive(rounds=rounds)
    column_names = dict.fromkeys(
        name for problem in problems for name in ("label", *problem.features)
    )
    masks = [
        f"coalesce({problem.rows}, false) AS _in_{index}"
        for index, problem in enumerate(problems)
    ]
    numeric_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in column_names), *masks
    )
    with ExitStack() as stack:
        with temporary_settings(df.sparkSession, SHORT_METHODS):
            table = stack.enter_context(cached(numeric_df))
            states = _start_searches(table, problems)
        coalesced_df = table.coalesce(
            max(state.fit.n for state in states) // MIN_TASK_ROWS + 1
        )
        for round_no in range(rounds + 1):
            active = {
                index: state
                for index, state in enumerate(states)
                if state.fit.n and not (tolerance and state.fit.stalled(tolerance))
            }
            if not active:
                break
            for index, sums in _aggregate_candidate_stats(coalesced_df, active).items():
                active[index].advance(sums, record=round_no > 0)
    return [state.fit for state in states]
