from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pairsim.models.least_absolute import RegressionProblem, minimise_absolute_error
from pairsim.models.stacking import fit_ensemble_weights, fit_greedy_ensemble
from pairsim.plans import ensembles
from pairsim.plans.common_sql import MEMBER_SCORES
from pairsim.plans.profiles_sql import PAIR_FEATURES
from pairsim.plans.training import fit_linear_l1
from tests.support import l1, pair, collect_sorted_rows, run_sql, write_tables


def _brute_force_min_loss(design_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Return the minimum L1 loss by exhaustive search.

    At least one optimal fit interpolates as many points as it has free weights, so try every subset of that size.
    """
    subsets = np.array(
        list(combinations(range(len(labels)), np.linalg.matrix_rank(design_matrix)))
    )
    weights = (np.linalg.pinv(design_matrix[subsets]) @ labels[subsets, None])[..., 0]
    return np.abs(weights @ design_matrix.T - labels).mean(axis=1).min()


def _random_sentence(rng: np.random.Generator) -> str:
    return " ".join(rng.choice(["a", "bb", "ccc", "dd d", ""], rng.integers(0, 6)))


@pytest.mark.parametrize(
    ("n", "draw_label"),
    [
        (1, lambda rng: 3.0),
        (6, lambda rng: rng.uniform(0, 5)),
        (25, lambda rng: rng.choice([2.0, 2.0, 2.0, 5.0])),
        (35, lambda rng: 1000 + rng.standard_cauchy()),
    ],
)
def test_linear_fit_converges_to_minimum_l1_loss(spark, tmp_path, n, draw_label):
    rng = np.random.default_rng(n)
    rows = [
        pair(
            pair_no,
            "train",
            _random_sentence(rng),
            _random_sentence(rng),
            draw_label(rng),
        )
        for pair_no in range(n)
    ]
    excluded_rows = [
        pair(n, "train", None, "", 1.0),
        pair(n + 1, "train", "", "", np.inf),
        pair(n + 2, "dev", "", "", 9.0),
    ]
    data_dir = write_tables(tmp_path, sentence_pairs=rows + excluded_rows)
    features = (
        run_sql(PAIR_FEATURES, data_dir).to_pandas().set_index("pair_no").loc[range(n)]
    )
    design_matrix = np.c_[np.ones(n), features]
    labels = np.array([row[6] for row in rows])

    count, *weights, loss = fit_linear_l1(spark, data_dir).first()
    assert (count, loss) == (
        n,
        pytest.approx(l1(design_matrix @ weights, labels), abs=1e-9),
    )
    assert loss <= 1.005 * _brute_force_min_loss(design_matrix, labels) + 1e-9


def test_fits_return_no_rows_for_empty_input(spark, empty_dir):
    for query in (
        fit_linear_l1,
        ensembles.greedy_ensemble,
        ensembles.fit_ensemble_weights,
    ):
        assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_batched_regressions_apply_their_own_filters_and_are_robust_to_outliers(spark):
    x = np.linspace(0, 1, 2000)
    labels = np.where(np.arange(2000) % 2, 1 + 2 * x, 4 * np.abs(x - 0.5))
    labels[::101] = 1e9
    df = spark.createDataFrame(
        pd.DataFrame({"no": range(2000), "x": x, "label": labels})
    )
    problems = [
        RegressionProblem(["x"], rows="no % 2 = 1"),
        RegressionProblem(["x"], [0.5], "no % 2 = 0"),
        RegressionProblem(["x"], rows="no < 0"),
    ]
    linear_fit, piecewise_fit, empty_fit = minimise_absolute_error(
        df, problems, rounds=8
    )
    assert linear_fit.weights[-1] == pytest.approx([1, 2], abs=0.01)
    assert piecewise_fit.weights[-1] == pytest.approx([2, -4, 8], abs=0.01)
    assert (linear_fit.n, empty_fit.n, empty_fit.weights) == (1000, 0, [])


def _member_scores(
    data_dir: str,
) -> tuple[list[str], dict[str, tuple[np.ndarray, np.ndarray]]]:
    sql = f"""
        WITH {MEMBER_SCORES}
        SELECT split, label, list(model ORDER BY model) AS models, list(prediction ORDER BY model) AS scores
        FROM scores JOIN members USING (model) JOIN blended USING (pair_no) JOIN sentence_pairs USING (pair_no)
        WHERE complete AND isfinite(label) GROUP BY pair_no, split, label"""
    scores_pdf = run_sql(sql, data_dir).to_pandas()
    splits = {
        split: (np.stack(split_pdf.scores), split_pdf.label.values)
        for split, split_pdf in scores_pdf.groupby("split")
    }
    return list(scores_pdf.models[0]), splits


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_greedy_ensemble_matches_local_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    models, splits = _member_scores(data_dir)

    def compute_loss(members, split):
        return l1(splits[split][0][:, members].mean(axis=1), splits[split][1])

    selected, expected = [], []
    for round_no in range(1, 11):
        losses = [
            compute_loss([*selected, member], "dev") for member in range(len(models))
        ]
        selected.append(
            next(
                member
                for member, loss in enumerate(losses)
                if loss <= min(losses) + 1e-9
            )
        )
        expected.append(
            (
                round_no,
                models[selected[-1]],
                pytest.approx(compute_loss(selected, "dev")),
                pytest.approx(compute_loss(selected, "test")),
            )
        )
    assert collect_sorted_rows(ensembles.greedy_ensemble(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "odd_dir"])
def test_ensemble_weights_reach_grid_search_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    models, splits = _member_scores(data_dir)
    scores, labels = splits["dev"]
    cut_points = np.array(
        list(combinations(range(60 + len(models) - 1), len(models) - 1))
    )
    weight_grid = (
        np.diff(cut_points, prepend=-1, append=60 + len(models) - 1) - 1
    ) / 60

    result = ensembles.fit_ensemble_weights(spark, data_dir).toPandas()
    assert result.model.tolist() == models and (result.n_dev == len(labels)).all()
    assert result.weight.min() >= 0 and result.weight.sum() == pytest.approx(1)
    for split in ("dev", "test"):
        assert result[f"{split}_l1"][0] == pytest.approx(
            l1(splits[split][0] @ result.weight, splits[split][1])
        )
    assert (
        result.dev_l1[0]
        <= 1.002 * np.abs(weight_grid @ scores.T - labels).mean(axis=1).min()
    )


def test_ensemble_breaks_ties_by_name_and_gives_dominated_model_zero_weight(spark):
    rows = [
        ("dev", float(label), [label + 1.0, label + 1.0, label + 3.0])
        for label in range(5)
    ]
    labelled_df = spark.createDataFrame(rows, ["split", "label", "scores"])
    assert collect_sorted_rows(
        fit_greedy_ensemble(labelled_df, ["a", "b", "c"], rounds=2)
    ) == [(1, "a", 1.0, None), (2, "a", 1.0, None)]
    assert collect_sorted_rows(fit_ensemble_weights(labelled_df, ["a", "b", "c"]))[
        2
    ] == ("c", 0.0, 5, pytest.approx(1.0), None)


def test_recovers_true_weights_with_barely_more_pairs_than_models(spark):
    rng = np.random.default_rng(8)
    scores = 3 + rng.normal(size=(7, 1)) + 0.1 * rng.normal(size=(7, 6))
    true_weights = np.array([0.5, 0, 0.3, 0, 0.05, 0.15])
    rows = [("dev", float(row @ true_weights), row.tolist()) for row in scores]
    result = fit_ensemble_weights(
        spark.createDataFrame(rows, ["split", "label", "scores"]), list("abcdef")
    )
    assert [row.weight for row in result.collect()] == pytest.approx(
        true_weights, abs=1e-6
    )
