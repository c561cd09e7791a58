import numpy as np
import pytest
from pairsim.models.store import load_scorer
from pairsim.operators.pairs import held_out, usable
from pairsim.operators.scoring import score_pairs
from pairsim.plans import training as plans
from pairsim.plans.pair_files_sql import INGEST_PAIR_FILES
from pairsim.plans.vectors_sql import POOLED_COSINE_SCORES
from pairsim.sources.tables import read_table
from tests.support import (
    assert_beats_baseline,
    l1,
    pearson,
    collect_sorted_rows,
    run_sql,
    load_valid_pairs,
)


@pytest.fixture(scope="module")
def labels(small_dir) -> dict[str, dict[int, float]]:
    splits = ("train", "dev", "test", "predict")
    return {
        split: {
            row["pair_no"]: row["label"] for row in load_valid_pairs(small_dir, split)
        }
        for split in splits
    }


def _assert_beats_baseline_on(
    split: str, predictions: dict[int, float], labels
) -> None:
    split_labels = labels[split]
    assert_beats_baseline(
        [predictions[pair_no] for pair_no in split_labels],
        list(split_labels.values()),
        list(labels["train"].values()),
    )


def _read_output_table(spark, out_dir: str, table_name: str, index_col: str):
    return (
        spark.read.parquet(f"{out_dir}/{table_name}")
        .toPandas()
        .set_index(index_col)
        .sort_index()
    )


@pytest.mark.parametrize("query", [plans.fit_scorer, plans.fit_boosted_scorer])
def test_fitted_scorer_beats_baseline_on_held_out_pairs(
    spark, small_dir, labels, query
):
    predictions = dict(
        collect_sorted_rows(query(spark, small_dir), "pair_no", "prediction")
    )
    assert (
        len(predictions)
        == held_out(read_table(spark, small_dir, "sentence_pairs")).count()
    )
    for split in ("dev", "test"):
        _assert_beats_baseline_on(split, predictions, labels)


def test_validation_curve_matches_per_round_predictions(
    spark, small_dir, labels, out_dir
):
    predictions = (
        plans.validation_curve(spark, small_dir, out_dir)
        .toPandas()
        .sort_values("pair_no")
    )
    curve = _read_output_table(spark, out_dir, "curve", "round_no")
    by_round = dict(list(predictions.groupby("round_no")))
    assert list(by_round) == curve.index.tolist() == list(range(1, 11))
    for group in by_round.values():
        expected_metrics = [
            l1(group.prediction, group.label),
            pearson(group.prediction, group.label),
        ]
        assert group.pair_no.tolist() == sorted(labels["dev"])
        assert np.allclose(group[["val_loss", "val_pearson"]], expected_metrics)
    assert curve.train_loss[10] < curve.train_loss[1]
    _assert_beats_baseline_on(
        "dev", dict(zip(by_round[10].pair_no, by_round[10].prediction)), labels
    )


def test_tuning_saves_trial_with_best_dev_correlation(
    spark, small_dir, labels, out_dir
):
    predictions = plans.tune_scorer(spark, small_dir, out_dir).toPandas()
    pearson_by_trial = {
        params: pearson(group.prediction, group.label)
        for params, group in predictions.groupby(["model_size", "rate"])
    }
    assert len({round(value, 6) for value in pearson_by_trial.values()}) == 4
    assert _read_output_table(
        spark, out_dir, "trials", ["model_size", "rate"]
    ).dev_pearson.to_dict() == pytest.approx(pearson_by_trial)
    best_trial = predictions[predictions.best]
    assert set(zip(best_trial.model_size, best_trial.rate)) == {
        max(pearson_by_trial, key=pearson_by_trial.get)
    }
    dev_pairs = usable(read_table(spark, small_dir, "sentence_pairs"), "dev")
    reloaded_predictions = dict(
        collect_sorted_rows(
            score_pairs(dev_pairs, load_scorer(spark, f"{out_dir}/scorer")),
            "pair_no",
            "prediction",
        )
    )
    assert reloaded_predictions == dict(zip(best_trial.pair_no, best_trial.prediction))
    _assert_beats_baseline_on("dev", reloaded_predictions, labels)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_pooled_head_scores_every_encoded_pair(spark, request, tables, labels):
    data_dir = request.getfixturevalue(tables)
    predictions = dict(
        collect_sorted_rows(
            plans.fit_pooled_head(spark, data_dir), "pair_no", "prediction"
        )
    )
    encoded_pairs = run_sql(
        f"FROM ({POOLED_COSINE_SCORES}) WHERE cosine IS NOT NULL AND split <> 'train'",
        data_dir,
    )
    assert sorted(predictions) == sorted(encoded_pairs["pair_no"].to_pylist())
    assert np.isfinite(list(predictions.values())).all()
    if tables == "small_dir":
        dev_labels = {
            pair_no: label
            for pair_no, label in labels["dev"].items()
            if pair_no in predictions
        }
        _assert_beats_baseline_on("dev", predictions, {**labels, "dev": dev_labels})
