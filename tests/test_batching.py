import numpy as np
import pytest
from pyspark.sql import functions as F

from pairsim.jobs.examples import store_training_batches
from pairsim.operators.batching import collate, make_batches, shuffle_rows, unbatch
from pairsim.operators.tokenizers import WholeWords
from pairsim.plans.batches import shuffle_epochs, shuffled_train_batches
from pairsim.plans.tokens_sql import PREPARE_EXAMPLES
from tests.support import make_input_df, pair, pearson, collect_sorted_rows, run_sql


def test_each_epoch_is_an_independent_uniform_permutation(spark, small_dir):
    shuffled_pdf = shuffle_epochs(spark, small_dir).toPandas()
    assert (shuffled_pdf.batch_id == shuffled_pdf.row_idx // 16).all()
    positions = (
        shuffled_pdf.pivot(index="pair_no", columns="epoch", values="row_idx")
        .sort_index()
        .to_numpy()
        .T
    )
    n = positions.shape[1]
    for epoch, order in enumerate(positions):
        assert sorted(order) == list(range(n))
        assert np.mean(order[1:] // 16 == order[:-1] // 16) < 0.1
        for other_order in (np.arange(n), positions[epoch - 1]):
            assert abs(pearson(order, other_order)) <= 5 / np.sqrt(n)


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark, setting):
    pairs_df = spark.range(500).toDF("pair_no")
    baseline = collect_sorted_rows(shuffle_rows(pairs_df, seed=1))
    assert collect_sorted_rows(shuffle_rows(pairs_df, seed=2)) != baseline
    setting("spark.sql.shuffle.partitions", 50)
    assert (
        collect_sorted_rows(
            shuffle_rows(pairs_df.orderBy(F.desc("pair_no")).repartition(3), seed=1)
        )
        == baseline
    )


@pytest.mark.parametrize(("n_rows", "sizes"), [(0, []), (16, [16]), (17, [16, 1])])
def test_collate_and_unbatch_round_trip(spark, n_rows, sizes):
    df = spark.range(n_rows).selectExpr("id AS row_idx", "nullif(-id, -3) AS value")
    batches_df = collate(make_batches(df), {"values": "value"})
    assert collect_sorted_rows(batches_df, "batch_id", "n") == list(enumerate(sizes))
    assert collect_sorted_rows(
        unbatch(batches_df, {"value": "values"}, "batch_id"), "row_idx", "value"
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_training_batches_contain_each_example_once_per_epoch(
    spark, request, tables, out_dir
):
    data_dir = request.getfixturevalue(tables)
    examples = run_sql(PREPARE_EXAMPLES, data_dir).to_pylist()
    expected = sorted(
        (row["pair_no"], row["input_ids"], *row["targets"])
        for row in examples
        if row["split"] == "train" and row["targets"]
    )
    shuffled_train_batches(spark, data_dir, out_dir)
    epochs = []
    for epoch in (0, 1):
        batches = (
            spark.read.parquet(f"{out_dir}/batches/epoch={epoch}")
            .orderBy("batch_id")
            .collect()
        )
        assert [batch.batch_id for batch in batches] == list(range(len(batches)))
        assert {batch.n for batch in batches[:-1]} == {16}
        epochs.append(
            [
                row
                for b in batches
                for row in zip(b.pair_nos, b.input_ids, b.targets, strict=True)
            ]
        )
        assert sorted(epochs[-1]) == expected != epochs[-1]
    assert epochs[0] != epochs[1]


def test_unshuffled_batches_preserve_file_order(spark, out_dir):
    pairs_df = make_input_df(
        spark,
        "sentence_pairs",
        [pair(pair_no, "train", "a", "b", 1.0) for pair_no in (9, 1, 5)],
    )
    batches_df = store_training_batches(
        pairs_df, WholeWords(["a"]), out_dir, batch_size=2, epochs=2, shuffle=False
    )
    expected = [(0, 0, [1, 5]), (0, 1, [9]), (1, 0, [1, 5]), (1, 1, [9])]
    assert collect_sorted_rows(batches_df, "epoch", "batch_id", "pair_nos") == expected
