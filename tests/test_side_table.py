import pytest

from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY, MaterializedTable
from pairsim.operators.sieve import MAX_BLOOM_FILTER_BYTES_KEY, BloomFilter
from tests.support import largest_task_share, collect_sorted_rows, count_shuffled_rows


def test_size_estimate_includes_nested_values(spark):
    table = MaterializedTable(
        spark.sql(
            "SELECT 1 AS key, array('abc', NULL) AS texts, struct('de' AS text) AS inner"
        ),
        "test",
    )
    assert (table.n_rows, table.n_bytes) == (1, 8 + 8 + (8 + 11 + 8) + (8 + 10))
    assert (
        MaterializedTable(
            spark.sql("SELECT map(1, repeat('x', 1000)) AS texts"), "test"
        ).n_bytes
        > 1000
    )
    assert MaterializedTable(spark.range(0), "test").n_bytes == 0


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_join_above_broadcast_limit_returns_same_rows_and_salts_skewed_key(
    spark, setting, capsys, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "'own' AS salt"
    )
    table = MaterializedTable(
        spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value"), "test"
    )
    broadcast_rows = collect_sorted_rows(
        table.join_to(df, ["key"], how, spread_by=["id"])
    )

    setting(MAX_BROADCAST_BYTES_KEY, table.n_bytes - 1)
    shuffled = table.join_to(df, ["key"], how, spread_by=["id"])
    shuffled.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(shuffled)
        == broadcast_rows
        == collect_sorted_rows(df.join(table.rows, "key", how))
    )
    assert largest_task_share(shuffled, "id") < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_above_broadcast_limit_shuffles_only_candidate_matches(
    spark, setting, how
):
    setting(MAX_BROADCAST_BYTES_KEY, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(30_000).selectExpr(
        "int(nullif(id, 7)) AS key", "string(id) AS text", "0 AS passes"
    )
    table = MaterializedTable(
        spark.range(0, 60_000, 20).selectExpr("nullif(id, 20) AS key", "id AS value"),
        "listed",
    )
    joined = table.join_sparsely(df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(table.rows, "key", how)
    )
    assert 1499 <= count_shuffled_rows(joined, "text") < 1600


def test_over_capacity_bloom_filter_respects_size_limit_without_false_negatives(
    spark, setting
):
    setting(MAX_BLOOM_FILTER_BYTES_KEY, 720)
    bloom_filter = BloomFilter(spark.range(0, 2000, 2), "id", 1000)
    candidates = {
        key
        for key, passes in bloom_filter.mark(
            spark.range(2000), "id", "passes"
        ).collect()
        if passes
    }
    assert (
        bloom_filter.blocks.count() == 10
        and candidates > set(range(0, 2000, 2))
        and len(candidates) < 1300
    )
