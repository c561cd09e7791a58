import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, to_matrix
from pairsim.operators import neighbours
from pairsim.operators.ball_tree import BallTree
from pairsim.operators.neighbours import find_exact_neighbours, nearest_neighbours
from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY
from pairsim.operators.vector_blocks import pack_block, search_block
from pairsim.plans.vectors import suggest_from_pooled_vectors
from pairsim.plans.vectors_sql import MEAN_POOL
from tests.support import assert_rows, collect_sorted_rows, run_sql, stage_figures


def _recall(rows: list[tuple], ids: np.ndarray, vectors: np.ndarray) -> float:
    """Validate (id, place, neighbour, cosine) rows against a brute-force search and return recall@k."""
    ids, vectors = ids[vectors.any(axis=1)], vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(ids))
    k = min(5, len(ids) - 1)
    index_by_id = {vector_id: row for row, vector_id in enumerate(ids)}
    thresholds = np.sort(cosines, axis=1)[:, -k]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    for previous, (vector_id, rank, neighbour, cosine) in zip([None, *rows], rows):
        assert (
            abs(cosine - cosines[index_by_id[vector_id], index_by_id[neighbour]]) < 1e-5
            and rank <= k
        )
        assert rank == 1 or (
            previous[:2] == (vector_id, rank - 1) and previous[3] >= cosine
        )
    return sum(
        cosine >= thresholds[index_by_id[vector_id]] - 1e-5
        for vector_id, _, _, cosine in rows
    ) / (k * len(ids))


def _search_recall(spark, vectors: np.ndarray, **search_options) -> float:
    ids = 3 * np.arange(len(vectors))
    df = spark.createDataFrame(pa.table({"id": ids, "vector": from_matrix(vectors)}))
    matches = nearest_neighbours(df, 5, **search_options)
    return _recall(
        collect_sorted_rows(matches, "id", "place", "neighbour", "cosine"), ids, vectors
    )


@pytest.mark.parametrize(("tables", "least"), [("small_dir", 0.88), ("odd_dir", 1.0)])
def test_suggestions_for_latest_states_meet_minimum_recall(
    spark, request, tables, least
):
    data_dir = request.getfixturevalue(tables)
    latest_state_sql = "SELECT max(state_no) FROM sentence_states GROUP BY sentence"
    latest_states = run_sql(
        f"FROM ({MEAN_POOL}) WHERE n_tokens > 0 AND state_no IN ({latest_state_sql})",
        data_dir,
    )
    rows = collect_sorted_rows(suggest_from_pooled_vectors(spark, data_dir))
    assert (
        _recall(
            rows,
            latest_states["state_no"].to_numpy(),
            to_matrix(latest_states["pooled"]),
        )
        >= least
    )


def test_search_handles_tiny_and_empty_inputs(spark, empty_dir):
    assert (
        _search_recall(spark, np.array([[1.0, 0], [-1, 0], [0, 0], [0, 1e-30], [5, 0]]))
        == 1
    )
    assert collect_sorted_rows(suggest_from_pooled_vectors(spark, empty_dir)) == []


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of cosine similarities computed in each search pass."""
    counts = []
    original_compare = neighbours._compare_within_groups

    def compare_spy(memberships, k):
        sizes = memberships.groupBy("group").agg(
            F.count_distinct("member.id").alias("size")
        )
        counts.append(sizes.selectExpr("sum(size * size)").first()[0])
        return original_compare(memberships, k)

    monkeypatch.setattr(neighbours, "_compare_within_groups", compare_spy)
    return counts


def test_recall_with_many_exact_and_near_duplicates_is_high_and_independent_of_partitioning(
    spark, setting
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 16))
    vectors[:1500] = vectors[0]
    vectors[1500:2500] = vectors[1500] + 0.05 * rng.normal(size=(1000, 16))
    recall = _search_recall(spark, vectors)
    setting("spark.sql.shuffle.partitions", 13)
    assert recall == _search_recall(spark, vectors) >= 0.9


def test_many_near_duplicates_do_not_add_search_passes(spark, comparisons):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(7000, 16))
    vectors[1000:] = vectors[0] + 1e-6 * vectors[1000:]
    assert _search_recall(spark, vectors) >= 0.95
    assert len(comparisons) <= 2


def test_near_duplicates_with_highest_ids_can_be_returned_as_neighbours(spark):
    vectors = np.array([[0.0, 1.0], *[[1.0, 1e-5 * step] for step in range(40)]])
    matches = nearest_neighbours(
        spark.createDataFrame(
            pa.table({"id": range(41), "vector": from_matrix(vectors)})
        ),
        5,
    )
    assert collect_sorted_rows(matches.filter("id = 0"), "place", "neighbour") == [
        (1, 40),
        (2, 39),
        (3, 38),
        (4, 37),
        (5, 36),
    ]


def test_comparisons_per_pass_scale_linearly_with_input_size(spark, comparisons):
    vectors = np.random.default_rng(4).normal(size=(10_000, 8))
    comparisons_per_vector = []
    for size in (1000, 10_000):
        assert _search_recall(spark, vectors[:size]) >= 0.9
        comparisons_per_vector.append(max(comparisons) / size)
        comparisons.clear()
    assert comparisons_per_vector[1] < 1.5 * comparisons_per_vector[0]


def test_full_recall_matches_brute_force_on_clustered_duplicate_and_random_vectors(
    spark,
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 24))
    vectors[:1300] = vectors[0]
    vectors[1300:2600] = vectors[1300:1313].repeat(100, axis=0) + 0.2 * rng.normal(
        size=(1300, 24)
    )
    assert _search_recall(spark, vectors, recall=1, block_rows=150) == 1


def test_exact_search_deduplicates_vectors_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    def search_spy(unique_vectors, *args, **kwargs):
        input_counts.append(unique_vectors.count())
        return nearest_neighbours(unique_vectors, *args, **kwargs)

    rng, input_counts = np.random.default_rng(8), []
    monkeypatch.setattr(neighbours, "nearest_neighbours", search_spy)
    distinct = rng.normal(size=(400, 6))
    distinct[1], distinct[2] = 2 * distinct[0], distinct[0] + 0.01
    vectors = rng.permutation(
        distinct.repeat([2000, 2, 1, *[3] * 20, *[1] * 377], axis=0)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    top_k = np.argsort(-cosines.round(9), kind="stable")[:, :5]
    expected = [
        (query_id, rank + 1, int(neighbour), cosines[query_id, neighbour])
        for (query_id, rank), neighbour in np.ndenumerate(top_k)
    ]

    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": from_matrix(vectors)})
    )
    assert_rows(
        collect_sorted_rows(
            find_exact_neighbours(df, 5, block_rows=150),
            "id",
            "place",
            "neighbour",
            "cosine",
        ),
        expected,
    )
    assert input_counts == [400]


def test_stalled_nn_descent_widens_then_falls_back_to_exact_search(spark, monkeypatch):
    breadths = []
    original_neighbourhoods = neighbours._neighbourhoods
    monkeypatch.setattr(
        neighbours,
        "_neighbourhoods",
        lambda *args: breadths.append(args[-1]) or original_neighbourhoods(*args),
    )
    monkeypatch.setattr(neighbours, "BREADTHS", (1, 2))
    monkeypatch.setattr(neighbours, "STALLED", 0.5)
    assert _search_recall(spark, np.random.default_rng(6).normal(size=(3000, 200))) == 1
    assert (breadths[0], breadths[-1]) == (5, 10)


def test_ball_tree_prunes_other_clusters_and_skips_queries_for_duplicates(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(30, 16)).repeat(150, axis=0) + 0.02 * rng.normal(
        size=(4500, 16)
    )
    vectors[:1500] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points = {
        "id": range(4500),
        "vector": from_matrix(unit_vectors.astype("f")),
        "bar": np.sort(unit_vectors @ unit_vectors.T)[:, -6],
    }
    tree = BallTree(spark.createDataFrame(pa.table(points)), block_rows=200)
    max_block_size, n_comparisons = (
        tree.block_pairs()
        .selectExpr("max(asked.size)", "sum(asking.size * asked.size)")
        .first()
    )
    assert max_block_size <= 200 and n_comparisons < 0.05 * 4500**2


def test_unpruned_blocks_are_not_replicated_per_block_pair(spark, setting):
    setting(MAX_BROADCAST_BYTES_KEY, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    vectors = np.random.default_rng(9).normal(size=(2000, 128))
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        "f"
    )
    cosines = unit_vectors.astype(float) @ unit_vectors.astype(float).T - 9 * np.eye(
        2000
    )
    points = pa.table(
        {
            "id": range(2000),
            "vector": from_matrix(unit_vectors),
            "bar": cosines.max(axis=1) - 1e-9,
        }
    )
    tree = BallTree(spark.createDataFrame(points), block_rows=250)
    with stage_figures(spark) as metrics:
        assert collect_sorted_rows(tree.matches(1), "id", "neighbour") == list(
            enumerate(cosines.argmax(axis=1))
        )
    assert (
        unit_vectors.nbytes
        < metrics["shuffled"] + metrics["written"]
        < 3 * unit_vectors.nbytes
    )


@pytest.mark.parametrize("rank", [6, 2900])
def test_pruning_within_block_preserves_matches_at_high_and_low_thresholds(rank):
    vectors = np.random.default_rng(10).normal(size=(3000, 4))
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        "f"
    )
    cosines = unit_vectors.astype(float) @ unit_vectors.astype(float).T - 9 * np.eye(
        3000
    )
    thresholds = np.sort(cosines)[:, -rank]
    points = {
        "id": range(3000),
        "vector": from_matrix(unit_vectors),
        "bar": thresholds,
        "reach": np.arccos(thresholds),
    }
    block = pack_block(pa.table({**points, "cell": ["0"] * 3000}))["block"][0].as_py()
    matches = search_block(block, block, 5).sort_by("id")
    assert (
        matches["neighbour"].to_pylist() == np.argsort(-cosines)[:, :5].ravel().tolist()
    )


def test_overlapping_leaves_meet_recall_target_with_bounded_shuffle_size(spark):
    vectors = np.random.default_rng(11).normal(size=(6000, 16))
    with stage_figures(spark) as metrics:
        assert _search_recall(spark, vectors) >= 0.93
    assert 0 < metrics["shuffled"] < 1500 * len(vectors)
