import numpy as np
import pandas as pd
import pytest

from pairsim.operators import metrics
from pairsim.operators.bootstrap import bootstrap_pearson_interval
from pairsim.operators.leaderboard import assign_boards
from pairsim.plans import evaluation
from pairsim.plans.common_sql import LABELLED_PREDICTIONS
from pairsim.plans.profiles import distinct_sentence_estimate
from tests.support import load, pearson, collect_sorted_rows, run_sql, split_words


def _make_scored_df(spark, predictions, labels):
    rows = [
        (pair_no, "m", *values)
        for pair_no, values in enumerate(zip(predictions, labels))
    ]
    return spark.createDataFrame(
        rows, "pair_no BIGINT, model STRING, prediction DOUBLE, label DOUBLE"
    )


def test_mean_batch_pearson_differs_from_global_pearson(spark):
    scored_df = _make_scored_df(
        spark,
        map(float, [1, 2, 3, 2, 4, 3, 5, 2]),
        map(float, [0, 2, 1, 3, 5, 4, 4, 5]),
    )
    batch_metrics_df = metrics.batch_metrics(scored_df, "pair_no", batch_size=3)
    expected = [(0, 3, 1, 0.5), (1, 3, 1, 1), (2, 2, 2, -1)]
    assert np.allclose(
        collect_sorted_rows(batch_metrics_df, "batch_id", "n", "l1", "pearson"),
        expected,
    )
    assert collect_sorted_rows(metrics.aggregate_epoch_metrics(batch_metrics_df)) == [
        pytest.approx((3, 8, 1.25, 0.541736, 0.3125, 0))
    ]
    assert collect_sorted_rows(metrics.l1_loss(scored_df)) == [(1.25,)]
    assert collect_sorted_rows(metrics.pearson(scored_df, by=["model"])) == [
        ("m", pytest.approx(0.541736))
    ]


@pytest.mark.parametrize(
    ("predictions", "labels"),
    [
        ([], []),
        ([1.0], [2.0]),
        ([0.1] * 999, map(float, range(999))),
        ([1.0, 1.0, 2.0], [1.0, 2.0, None]),
    ],
)
def test_pearson_is_null_for_empty_or_constant_input(spark, predictions, labels):
    assert collect_sorted_rows(
        metrics.pearson(_make_scored_df(spark, predictions, labels).repartition(7))
    ) == [(None,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_pearson_of_near_constant_predictions_is_independent_of_partitioning(
    spark, partitions
):
    rng = np.random.default_rng(4)
    ulp_offsets = rng.integers(0, 3, 500)
    labels = rng.uniform(0, 5, 500)
    scored_df = _make_scored_df(
        spark,
        (np.float32(2.3).item() + 2.0**-22 * ulp_offsets).tolist(),
        labels.tolist(),
    )
    assert metrics.evaluate(
        scored_df.repartition(partitions)
    ).first().pearson == pytest.approx(pearson(ulp_offsets, labels), abs=1e-11)


def test_merged_moments_are_numerically_stable_for_near_constant_predictions(spark):
    rng = np.random.default_rng(3)
    labels = np.sort(rng.uniform(0, 5, 1000))
    predictions = 2.5 + 1e-8 * (labels + rng.normal(size=1000))
    batch_metrics_df = metrics.batch_metrics(
        _make_scored_df(spark, predictions.tolist(), labels.tolist()),
        "pair_no",
        ["model"],
    )
    for merged_df in (
        metrics.aggregate_epoch_metrics(batch_metrics_df),
        metrics.merge_moments(batch_metrics_df, ["model"]),
    ):
        assert merged_df.first().pearson == pytest.approx(
            pearson(predictions, labels), abs=1e-5
        )


@pytest.mark.parametrize("n", [30, 400, 20_000])
def test_confidence_interval_matches_reference_bootstrap(spark, n):
    rng = np.random.default_rng(n)
    labels = rng.uniform(0, 5, n)
    predictions = labels + rng.standard_t(3, n)
    replicates = [
        pearson(predictions[indices], labels[indices])
        for indices in (rng.integers(n, size=n) for _ in range(3000))
    ]
    scored_df = _make_scored_df(spark, predictions.tolist(), labels.tolist())
    row = bootstrap_pearson_interval(scored_df).first()
    assert (row.n, row.pearson) == (n, pytest.approx(pearson(predictions, labels)))
    assert np.quantile(replicates, 0.005) < row.low < np.quantile(replicates, 0.06)
    assert np.quantile(replicates, 0.94) < row.high < np.quantile(replicates, 0.995)
    assert bootstrap_pearson_interval(scored_df.repartition(3)).first()[
        2:
    ] == pytest.approx(row[2:], abs=1e-12)


def test_confidence_interval_is_null_for_small_or_constant_groups(spark, odd_dir):
    small_group = bootstrap_pearson_interval(
        _make_scored_df(spark, [1.0, 2.0, 4.0], [1.0, 2.0, 3.0])
    ).first()
    assert small_group.pearson > 0.9 and (small_group.low, small_group.high) == (
        None,
        None,
    )
    constant_group = (
        evaluation.pearson_confidence(spark, odd_dir)
        .where("model = 'constant'")
        .first()
    )
    assert constant_group.n >= 30 and constant_group[2:] == (None, None, None)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {LABELLED_PREDICTIONS} SELECT model, split, abs(prediction - label) AS loss FROM judged"
    groups = run_sql(sql, data_dir).to_pandas().groupby(["model", "split"]).loss
    rows = evaluation.error_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * groups.ngroups
    for row in rows:
        errors = groups.get_group((row.model, row.split)).to_numpy()
        assert row.n == len(errors) and row.abs_error in errors
        assert 100 * np.mean(errors <= row.abs_error) >= row.pct - 0.5
        assert 100 * np.mean(errors < row.abs_error) <= row.pct + 0.5


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distinct_estimate_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    occurrences_pdf = pd.DataFrame(
        (split, text)
        for row in load(data_dir, "sentence_pairs")
        for text in (row["sentence_1"], row["sentence_2"])
        for split in (row["split"], "all")
        if split_words(text or "")
    )
    expected = [
        (split, len(texts), pytest.approx(texts.nunique(), rel=0.03))
        for split, texts in occurrences_pdf.groupby(0)[1]
    ]
    assert collect_sorted_rows(distinct_sentence_estimate(spark, data_dir)) == expected


def test_distinct_estimate_returns_total_row_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(distinct_sentence_estimate(spark, empty_dir)) == [
        ("all", 0, 0)
    ]


@pytest.mark.parametrize(
    ("n", "fraction", "public"), [(1110, 0.5, 555), (7, 0.5, 3), (100, 0.29, 29)]
)
def test_leaderboard_splits_have_exact_sizes(spark, n, fraction, public):
    pairs_df = spark.range(n).selectExpr("id AS pair_no", "'test' AS split")
    board_counts_df = (
        assign_boards(pairs_df, public_fraction=fraction).groupBy("board").count()
    )
    assert collect_sorted_rows(board_counts_df) == [
        ("private", n - public),
        ("public", public),
    ]


def test_leaderboard_output_is_partitioned_by_board(spark, tiny_dir, out_dir):
    standings_df = evaluation.leaderboard(spark, tiny_dir, out_dir)
    public_df = spark.read.parquet(f"{out_dir}/standings/board=public")
    assert (
        collect_sorted_rows(public_df)
        == collect_sorted_rows(standings_df.where("board = 'public'").drop("board"))
        != []
    )
