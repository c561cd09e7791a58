"""Nearest neighbours of all vectors by cosine similarity, using NN-Descent (Dong, Charikar and Li, 2011).

Each vector is first assigned to the leaves of its nearest k-means centroids, and each leaf is compared pairwise.
This often reaches the target recall. Otherwise, each iteration compares every vector's neighbours with one another,
since a neighbour's neighbour is also likely to be close. An iteration needs a bounded number of comparisons per vector
at any scale, but shuffles about thirty copies of each vector, so the leaves are tuned for high initial recall.

NN-Descent can stall below the target recall. It then continues with a larger candidate list and, if it stalls again,
falls back to an exact search. That search uses the neighbours found so far as thresholds for pruning blocks.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix, to_matrix
from pairsim.defaults import SEED
from pairsim.functions.draws import Draws
from pairsim.functions.features import cosine
from pairsim.functions.vectors import has_direction, unit_vector
from pairsim.operators.ball_tree import (
    MATCHES_SCHEMA,
    BallTree,
    select_top_matches,
    choose_block_size,
)
from pairsim.operators.lookup import detect_hot_keys, lookup_join
from pairsim.operators.selection import top_k
from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.vector_blocks import (
    SAMPLE_PER_CENTRE,
    k_means,
    find_nearest_centres,
    row_slices,
    pop_top_k,
)
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize_and_clean_shuffle

RECALL = 0.93
TRIAL_ROWS = 512

# Number of leaves per vector. An exact search needs fewer, as they only provide its pruning thresholds.
OVERLAP, EXACT_OVERLAP = 6, 2

# Target leaf size scales with the square root of the vector count, balancing assignment cost against comparison cost.
# It is capped at `LEAF_NUMBERS` floats, but never below `LEAF_ROWS` rows. Leaves over `CROWDED` times that are split.
LEAF_ROWS, LEAF_NUMBERS, CROWDED = 256, 2**16, 4

# Approximate cap on the floats sampled to fit the leaf centroids (8 MB). All vectors are then assigned to leaves.
SAMPLE_NUMBERS = 2**21

# NN-Descent candidate list sizes as multiples of `k`: initially, and after the first stall.
BREADTHS = (3, 6)

# NN-Descent has stalled when an iteration changes at most this fraction of the edges.
STALLED = 0.03

# The sample recall must exceed the target by this many standard errors.
MARGIN_ERRORS = 2

# Cosines within this tolerance count as a tie when measuring recall.
TIE = 1e-5

# Exact ranking rounds cosines to `RANKED_DECIMALS` decimals and reranks `RERANKED` * `k` candidates.
RANKED_DECIMALS, RERANKED = 9, 2


def _find_nearest_in_group(
    units: np.ndarray, columns: np.ndarray, rows: slice, k: int
) -> list[np.ndarray]:
    """Return the indices and cosines of the `k` nearest other group members for `rows` of units[group, member]."""
    cosines = units[:, rows] @ columns
    row_idx = np.arange(cosines.shape[1])
    cosines[:, row_idx, rows.start + row_idx] = -np.inf
    return [
        result.reshape(len(units), -1, k)
        for result in pop_top_k(cosines.reshape(-1, units.shape[1]), k)
    ]


def _compare_within_groups(memberships: DataFrame, k: int) -> DataFrame:
    """For each `member` (id, vector, bar), return its top `k` matches in its `group` with a cosine above `bar`."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for size in np.unique(sizes).tolist():
                same_size_idx = np.flatnonzero(sizes == size)
                for chunk in row_slices(len(same_size_idx), size**2):
                    ids, vectors, thresholds = (
                        batch["members"].take(same_size_idx[chunk]).flatten().flatten()
                    )
                    ids = ids.to_numpy().reshape(-1, size)
                    thresholds = (
                        thresholds.fill_null(-np.inf).to_numpy().reshape(-1, size)
                    )
                    unit_vectors = (
                        to_matrix(vectors).reshape(len(ids), size, -1).astype(float)
                    )
                    transposed = np.ascontiguousarray(unit_vectors.transpose(0, 2, 1))
                    top_matches = [
                        _find_nearest_in_group(unit_vectors, transposed, rows, k)
                        for rows in row_slices(size, size)
                    ]
                    neighbour_idx, cosines = (
                        np.concatenate(parts, axis=1) for parts in zip(*top_matches)
                    )
                    group_idx, row_idx, _ = match_idx = np.nonzero(
                        cosines > thresholds[:, :, None]
                    )
                    neighbours = ids[group_idx, neighbour_idx[match_idx]]
                    yield pa.record_batch(
                        {
                            "id": ids[group_idx, row_idx],
                            "neighbour": neighbours,
                            "cosine": cosines[match_idx],
                        }
                    )

    groups = memberships.repartition(
        get_shuffle_partitions(memberships.sparkSession), "group"
    ).groupBy("group")
    members = F.sort_array(F.collect_set("member")).alias("members")
    return groups.agg(members).drop("group").mapInArrow(find_matches, MATCHES_SCHEMA)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    partitioned_df = matches_df.repartition(
        get_shuffle_partitions(matches_df.sparkSession), "id"
    )
    deduplicated_df = partitioned_df.groupBy("id", "neighbour").agg(
        F.max("cosine").alias("cosine")
    )
    return top_k(deduplicated_df, ["id"], [F.desc("cosine"), "neighbour"], k)


def _assign_leaves(
    points: MaterializedTable, n_dims: int, overlap: int, seed: int
) -> DataFrame:
    """Assign each point to the leaves of its `overlap` nearest centroids. Oversized leaves are split randomly."""
    n, rng = points.n_rows, Draws(seed, ["id"])
    leaf_size = max(min(2 * math.isqrt(n), LEAF_NUMBERS // n_dims), LEAF_ROWS)
    n_leaves = math.ceil(overlap * n / leaf_size) if n > leaf_size else 1
    n_leaves = min(n_leaves, math.ceil(SAMPLE_NUMBERS / (SAMPLE_PER_CENTRE * n_dims)))
    candidates_df = points.rows.select("vector", rng.fraction("centres").alias("draw"))
    sample = (
        candidates_df.filter(
            F.col("draw") < max(SAMPLE_PER_CENTRE * n_leaves, TRIAL_ROWS) / n
        )
        .toArrow()
        .sort_by("draw")
    )
    centroids = k_means(to_matrix(sample["vector"]), n_leaves)

    @F.arrow_udf("array<bigint>")
    def find_nearest_leaves(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            find_nearest_centres(
                to_matrix(vectors), centroids, min(overlap, len(centroids))
            )
        )

    assigned_df = points.rows.withColumn(
        "leaf", F.explode_outer(find_nearest_leaves("vector"))
    )
    salt_counts_df = assigned_df.groupBy("leaf").agg(
        F.ceil(F.count("*") / (CROWDED * leaf_size)).alias("n_lots")
    )
    joined_df = MaterializedTable(
        salt_counts_df.filter("n_lots > 1"), "leaves"
    ).join_to(assigned_df, ["leaf"], "left", spread_by=["id"])
    salt = rng.below(F.coalesce("n_lots", F.lit(1)), "lot", "leaf")
    member = F.struct("id", "vector", F.lit(None).cast("double").alias("bar"))
    return joined_df.select(
        F.xxhash64("leaf", salt).alias("group"), member.alias("member")
    )


def _with_thresholds(points: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Add the threshold `bar`: the cosine of each point's current `k`-th neighbour, or null if it has fewer."""
    return points.join(
        graph.filter(F.col("place") == k).select("id", F.col("cosine").alias("bar")),
        "id",
        "left",
    )


def _neighbourhoods(graph: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Group each point with its `k` neighbours and its `k` nearest reverse neighbours."""
    reverse_edges_df = top_k(graph, ["neighbour"], [F.desc("cosine"), "id"], k).select(
        "neighbour", "id"
    )
    memberships_df = (
        graph.select("id", "neighbour")
        .union(reverse_edges_df)
        .union(points.select("id", "id"))
        .toDF("group", "id")
    )
    members_df = _with_thresholds(points, graph, k).select(
        "id", F.struct("id", "vector", "bar")
    )
    return lookup_join(
        memberships_df,
        members_df,
        {"member": "id"},
        "group",
        "inner",
        detect_hot_keys(graph, ["neighbour"]),
    )


def _compute_exact_thresholds(
    points: DataFrame, sample: pa.Table, k: int
) -> dict[int, float]:
    """Compute the cosine of each sampled point's true `k`-th neighbour by brute force."""
    ids = sample["id"].to_numpy()[None]
    unit_vectors = to_matrix(sample["vector"]).astype(float)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size := 4 * TRIAL_ROWS):
                chunk = batch.slice(start, chunk_size)
                yield select_top_matches(
                    (unit_vectors @ to_matrix(chunk["vector"]).T)[None],
                    ids,
                    chunk["id"].to_numpy()[None],
                    k,
                )

    exact_df = top_k(
        points.mapInArrow(find_matches, MATCHES_SCHEMA), ["id"], [F.desc("cosine")], k
    )
    return dict(exact_df.groupBy("id").agg(F.min("cosine")).collect())


def _estimate_recall_lower_bound(
    found: list[Row], thresholds: dict[int, float], k: int, n_points: int
) -> float:
    """Estimate a lower bound on overall recall from the sampled points' neighbours, allowing for sampling error."""
    hits = Counter(
        row.id
        for row in found
        if row.place <= k and row.cosine >= thresholds[row.id] - TIE
    )
    recalls = np.array([hits[point_id] for point_id in thresholds]) / min(
        k, n_points - 1
    )
    # Rule of three: a sample of size n with no misses is still consistent with a miss rate of 3 / n.
    margin = MARGIN_ERRORS * recalls.std() / math.sqrt(len(thresholds)) + 3 / len(
        thresholds
    )
    return recalls.mean() - margin * math.sqrt(1 - len(thresholds) / n_points)


def nearest_neighbours(
    vectors_df: DataFrame,
    k: int,
    recall: float = RECALL,
    seed: int = SEED,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to `k` neighbours for each `id` with a non-zero `vector`, as id, neighbour, cosine and place.

    The search stops when a sample checked by brute force reaches `recall` with a margin for sampling error, or when
    all vectors have been searched exactly. `recall=1` therefore matches brute force, except among cosines that differ
    only by rounding. Every vector is eligible as a neighbour, and cosines are computed rather than approximated.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    normalised = unit_vector("vector").cast("array<float>").alias("vector")
    points = MaterializedTable(
        vectors_df.filter(has_direction("vector")).select("id", normalised), "points"
    )
    if points.n_rows < 2:
        return vectors_df.sparkSession.createDataFrame(
            [], f"{MATCHES_SCHEMA}, place INT"
        )
    sample = (
        points.rows.orderBy(Draws(seed, ["id"]).number("trial"))
        .limit(TRIAL_ROWS)
        .toArrow()
    )
    thresholds = _compute_exact_thresholds(points.rows, sample, k) if recall < 1 else {}
    n_dims = len(sample["vector"][0])
    overlap, candidate_sizes = (
        (OVERLAP, [factor * k for factor in BREADTHS])
        if recall < 1
        else (EXACT_OVERLAP, [k])
    )

    matches_df = _compare_within_groups(
        _assign_leaves(points, n_dims, overlap, seed), k
    )
    graph = materialize_and_clean_shuffle(
        _rank_matches(matches_df, candidate_sizes[0]), "neighbours"
    )
    previous_edges = set()
    while recall < 1:
        sample_matches = graph.filter(F.col("id").isin(list(thresholds))).collect()
        if (
            _estimate_recall_lower_bound(sample_matches, thresholds, k, points.n_rows)
            >= recall
        ):
            return graph.filter(F.col("place") <= k)
        edges = {(row.id, row.neighbour) for row in sample_matches}
        if len(edges - previous_edges) <= STALLED * len(edges) and not (
            candidate_sizes := candidate_sizes[1:]
        ):
            break
        candidates_df = _compare_within_groups(
            _neighbourhoods(graph, points.rows, candidate_sizes[0]), candidate_sizes[0]
        )
        graph = materialize_and_clean_shuffle(
            _rank_matches(graph.drop("place").union(candidates_df), candidate_sizes[0]),
            "neighbours",
        )
        previous_edges = edges

    block_rows = block_rows or choose_block_size(points.n_rows, n_dims)
    candidates_df = BallTree(
        _with_thresholds(points.rows, graph, k), block_rows, seed
    ).matches(k)
    return _rank_matches(
        graph.filter(F.col("place") <= k).drop("place").union(candidates_df), k
    )


def find_exact_neighbours(
    vectors_df: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Run `nearest_neighbours` at full recall and rerank by 64-bit cosine, breaking nine-decimal ties by lowest id.

    Identical vectors are deduplicated into one row holding their `k` + 1 lowest ids, so duplicates add no
    comparisons. The search itself uses 32-bit floats: if more than `k` additional distinct vectors are within 0.000001
    of the last-ranked cosine, any of them may take that rank.
    """
    points_df = vectors_df.filter(has_direction("vector")).select(
        "id", F.col("vector").cast("array<double>")
    )
    points_df = materialize_and_clean_shuffle(points_df, "vectors")
    ids = F.sort_array(F.collect_list("id")).alias("ids")
    distinct_df = (
        top_k(points_df, ["vector"], ["id"], k + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), ids)
    )
    distinct_df = materialize_and_clean_shuffle(distinct_df, "spots")

    candidates_df = nearest_neighbours(
        distinct_df, RERANKED * k, recall=1, block_rows=block_rows
    )
    # Only extra candidates within rounding error of rank `k` can overtake it, so drop the rest before the vector join.
    kth_cosine = F.min(F.when(F.col("place") <= k, F.col("cosine"))).over(
        Window.partitionBy("id")
    )
    candidates_df = (
        candidates_df.withColumn("last", kth_cosine)
        .filter(F.col("cosine") >= F.col("last") - TIE)
        .select("id", "neighbour")
    )
    candidates_df = materialize_and_clean_shuffle(
        candidates_df.union(distinct_df.select("id", "id")), "near"
    )
    joined_df = lookup_join(
        candidates_df,
        distinct_df.select("id", F.struct("vector", "ids")),
        {"other": "neighbour"},
        "id",
        "inner",
    )
    matches_df = joined_df.join(distinct_df, "id").select(
        "id",
        "vector",
        F.explode("other.ids").alias("neighbour"),
        cosine("vector", "other.vector").alias("cosine"),
    )
    sort_key = -F.round("cosine", RANKED_DECIMALS)
    top_matches = F.slice(
        F.sort_array(
            F.collect_list(F.struct(sort_key.alias("rank"), "neighbour", "cosine"))
        ),
        1,
        k + 1,
    )
    top_matches_df = (
        matches_df.groupBy("id").agg(F.first("vector"), top_matches).drop("id")
    )

    non_self_matches = F.slice(
        F.filter("best", lambda match: match["neighbour"] != F.col("id")), 1, k
    )
    neighbours_df = lookup_join(
        points_df, top_matches_df, {"best": "vector"}, "id", "inner"
    ).select("id", F.posexplode(non_self_matches))
    return neighbours_df.selectExpr(
        "id", "col.neighbour", "col.cosine", "pos + 1 AS place"
    )
