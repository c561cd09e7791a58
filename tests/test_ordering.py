import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairsim.operators.lookup import detect_hot_keys, lookup_join
from pairsim.operators.ordering import (
    position_order,
    sequence_order,
    value_order,
    with_mean_ranks,
    with_row_index,
    with_running_totals,
    with_trailing_sums,
)
from pairsim.operators.selection import get_latest_records, top_k
from tests.support import largest_task_share, collect_sorted_rows


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Return test data with dense and sparse sequence numbers, a null group key, and mostly tied values."""
    rng = np.random.default_rng(1)
    sparse_numbers = rng.integers(-(2**63), 2**63 - 1, 2000)
    numbers = rng.permutation(
        np.unique(
            np.r_[np.arange(-20_000, 40_000, 7), sparse_numbers, -(2**63), 2**63 - 1]
        )
    )
    extreme_values = rng.normal(size=len(numbers)) * 10.0 ** rng.integers(
        -320, 300, len(numbers)
    )
    tied_values = rng.choice([0.0, -0.0, 2.5, 2.5, 2.5 + 1e-15, -1.0], len(numbers))
    return pd.DataFrame(
        {
            "number": numbers,
            "group": rng.choice(["hot", "hot", "other", None], len(numbers)),
            "epoch": rng.integers(0, 3, len(numbers)),
            "weight": rng.integers(0, 2**40, len(numbers)),
            "value": np.where(
                rng.random(len(numbers)) < 0.3, extreme_values, tied_values
            ),
        }
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_index_and_running_totals_match_pandas(spark, table, partitions):
    df = spark.createDataFrame(table).repartition(partitions)
    weights = {"row_idx": F.lit(1), "before": "weight"}
    result = with_running_totals(
        df, weights, sequence_order("number", after=["epoch"]), ["group"], total="n"
    )
    result_pdf = result.toPandas().sort_values(["epoch", "number"])
    groups = result_pdf.groupby("group", dropna=False)
    assert len(result_pdf) == len(table)
    assert result_pdf.row_idx.equals(groups.cumcount())
    assert result_pdf.before.equals(groups.weight.cumsum() - result_pdf.weight)
    assert result_pdf.n.equals(groups.weight.transform("size"))


def test_row_index_uses_tiebreaker_for_equal_values(spark, table):
    result_pdf = with_row_index(
        spark.createDataFrame(table), value_order("value", "number")
    ).toPandas()
    assert result_pdf.sort_values(["value", "number"]).row_idx.tolist() == list(
        range(len(table))
    )


def test_mean_ranks_match_pandas(spark, table):
    rank_cols = {"value_rank": "value", "epoch_rank": "epoch"}
    result_pdf = with_mean_ranks(
        spark.createDataFrame(table), rank_cols, ["group"], "number"
    ).toPandas()
    assert len(result_pdf) == len(table)
    for rank_col, source_col in rank_cols.items():
        assert result_pdf[rank_col].equals(
            result_pdf.groupby("group", dropna=False)[source_col].rank()
        )


@pytest.mark.parametrize("span", [1, 50])
def test_trailing_sums_span_block_boundaries(spark, span):
    result_pdf = (
        with_trailing_sums(spark.range(40_000), {"recent": "id"}, "id", span)
        .toPandas()
        .sort_values("id")
    )
    assert (
        result_pdf.recent.tolist()
        == pd.Series(range(40_000)).rolling(span, min_periods=1).sum().tolist()
    )


def test_row_index_distributes_single_group_across_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = with_row_index(
        spark.range(0, 3_000_000, 20).withColumn("split", F.lit("train")),
        "id",
        ["split"],
    )
    assert largest_task_share(indexed_df, "row_idx") < 0.25


@pytest.mark.parametrize("hot_value", ["0", None])
def test_lookup_join_on_hot_key_is_correct_and_avoids_skew(spark, setting, hot_value):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_value)).otherwise(
        F.col("id").cast("string")
    )
    skewed_df = spark.range(40_000).withColumn("text", join_key)
    lookup_df = spark.range(30_000).selectExpr("string(id)", "-id")
    joined_df = lookup_join(skewed_df, lookup_df, {"found": "text"}, "id")

    assert len(detect_hot_keys(skewed_df, ["text"])) == 1
    assert largest_task_share(joined_df, "found") < 0.25
    result = collect_sorted_rows(joined_df)
    assert len(result) == 40_000
    assert all(
        value == (-int(key) if key and int(key) < 30_000 else None)
        for _, key, value in result
    )


def test_get_latest_records_and_top_k(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("a", 2, 1, None),
        ("a", 2, 0, "tie"),
        (None, 0, 0, "x"),
    ]
    df = spark.createDataFrame(rows, "key STRING, day INT, number INT, value STRING")
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["day", "number"])) == [
        (None, 0, 0, "x"),
        ("a", 2, 1, None),
    ]
    top_k_df = top_k(df, ["key"], ["day", "number"], 2)
    assert collect_sorted_rows(top_k_df, "key", "place", "value") == [
        (None, 1, "x"),
        ("a", 1, "old"),
        ("a", 2, "tie"),
    ]


def test_row_index_can_overwrite_its_sort_column(spark):
    df = spark.range(50).selectExpr("id", "(49 - id) * 30000 AS row_idx")
    assert collect_sorted_rows(with_row_index(df, position_order())) == [
        (i, 49 - i) for i in range(50)
    ]
