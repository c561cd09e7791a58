"""Ensemble selection and weighting, fitted on dev labels. Test labels are used only for reporting."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.arrays import create_local_dataframe
from pairsim.models.least_absolute import RegressionProblem, minimise_absolute_error
from pairsim.sources.scratch import cached

# Losses within this tolerance count as a tie.
TIE_TOLERANCE = 1e-9

# Each pass over the pairs precomputes losses for as many rounds as fit within this number of candidate bags.
BAGS_PER_PASS = 40

Bag = tuple[int, ...]


def _compute_ensemble_losses(
    labelled_scores: DataFrame, ensembles: Sequence[dict[int, float]]
) -> list[tuple[float | None, float | None]]:
    """Compute the dev and test loss of each ensemble, given as `{model index: weight}`, in a single pass."""
    mean_exprs = (
        " + ".join(f"scores[{i}] * {weight!r}D" for i, weight in ensemble.items())
        for ensemble in ensembles
    )
    losses = F.expr(
        f"array({', '.join(f'avg(abs({mean} - label))' for mean in mean_exprs)})"
    )
    losses_by_split = dict(labelled_scores.groupBy("split").agg(losses).collect())
    return list(
        zip(
            *(
                losses_by_split.get(split, [None] * len(ensembles))
                for split in ("dev", "test")
            )
        )
    )


def _enumerate_candidate_bags(bag: Bag, n_models: int, rounds_left: int) -> list[Bag]:
    bags = []
    for depth in range(1, rounds_left + 1):
        extended_bags = [
            tuple(sorted(bag + added))
            for added in combinations_with_replacement(range(n_models), depth)
        ]
        if bags and len(bags) + len(extended_bags) > BAGS_PER_PASS:
            break
        bags += extended_bags
    return bags


def fit_greedy_ensemble(
    labelled_scores: DataFrame, models: Sequence[str], rounds: int = 10
) -> DataFrame:
    """Select models greedily, each round adding the one that minimises the dev loss of the unweighted mean.

    Selection is with replacement, and ties go to the earlier model (Caruana et al., 2004). `labelled_scores` comes
    from `get_labelled_scores`. Output columns: round_no, model, dev_l1, test_l1.
    """
    bag, losses, rows = (), {}, []
    with cached(labelled_scores):
        while models and len(bag) < rounds:
            candidates = [
                tuple(sorted((*bag, model_idx))) for model_idx in range(len(models))
            ]
            if candidates[0] not in losses:
                bags = _enumerate_candidate_bags(bag, len(models), rounds - len(bag))
                ensembles = [
                    {
                        i: count / len(candidate)
                        for i, count in Counter(candidate).items()
                    }
                    for candidate in bags
                ]
                losses = dict(
                    zip(bags, _compute_ensemble_losses(labelled_scores, ensembles))
                )
            dev_losses = [losses[candidate][0] for candidate in candidates]
            if None in dev_losses:
                break
            best_idx = next(
                model_idx
                for model_idx, loss in enumerate(dev_losses)
                if loss <= min(dev_losses) + TIE_TOLERANCE
            )
            bag = candidates[best_idx]
            rows.append((len(bag), models[best_idx], *losses[bag]))
    return create_local_dataframe(
        labelled_scores.sparkSession,
        rows,
        "round_no INT, model STRING, dev_l1 DOUBLE, test_l1 DOUBLE",
    )


def fit_ensemble_weights(
    labelled_scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimise the dev loss of the weighted mean.

    `labelled_scores` comes from `get_labelled_scores`. Output columns: model, weight, n_dev, dev_l1, test_l1.
    """
    rows = []
    if models:
        with cached(labelled_scores):
            score_columns = {
                f"score_{i}": F.col("scores")[i] for i in range(len(models))
            }
            dev_scores = labelled_scores.filter(F.col("split") == "dev").withColumns(
                score_columns
            )
            fit = minimise_absolute_error(
                dev_scores,
                [RegressionProblem(list(score_columns), convex=True)],
                rounds=100,
                tolerance=5e-5,
            )[0]
            if fit.n:
                weights, _ = fit.best()
                losses = _compute_ensemble_losses(
                    labelled_scores, [dict(enumerate(weights))]
                )[0]
                rows = [
                    (model, weight, fit.n, *losses)
                    for model, weight in zip(models, weights)
                ]
    schema = "model STRING, weight DOUBLE, n_dev BIGINT, dev_l1 DOUBLE, test_l1 DOUBLE"
    return create_local_dataframe(labelled_scores.sparkSession, rows, schema)
