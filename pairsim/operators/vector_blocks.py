"""Task-level routines for blocks of unit vectors: clustering, serialization and nearest-neighbour search."""

import io
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pairsim.arrays import to_matrix

K_MEANS_ITERATIONS = 8
SAMPLE_PER_CENTRE = 16

# Each block is clustered into bounding balls of about this many vectors, so a query can prune most of the block.
BALL_ROWS = 256
BALLS_PER_BATCH = 16

# Number of similarity matrix entries a task holds at a time, small enough to fit in the CPU cache.
ENTRIES_PER_SLICE = 2**17


def row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Split a matrix into row slices of about `ENTRIES_PER_SLICE` entries each."""
    step = math.ceil(ENTRIES_PER_SLICE / n_columns)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def pop_top_k(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's `k` largest entries, padding the values with -inf.

    Modifies `matrix` in place: the selected entries are overwritten with -inf.
    """
    rows = np.arange(len(matrix))
    indices = np.empty((k, len(matrix)), int)
    values = np.empty((k, len(matrix)))
    for max_indices, max_values in zip(indices, values):
        matrix.argmax(axis=1, out=max_indices)
        max_values[:], matrix[rows, max_indices] = matrix[rows, max_indices], -np.inf
    return indices.T, values.T


def compute_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 2 * np.arctan2(
        np.linalg.norm(left - right, axis=1), np.linalg.norm(left + right, axis=1)
    )


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the `k` nearest centres for each unit vector."""
    columns = np.ascontiguousarray(centres.T)
    return np.concatenate(
        [
            pop_top_k(vectors[rows] @ columns, k)[0]
            for rows in row_slices(len(vectors), len(centres))
        ]
    )


def k_means(sample: np.ndarray, n_centres: int) -> np.ndarray:
    centres = sample[:n_centres].copy()
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros(centres.shape)
        np.add.at(sums, find_nearest_centres(sample, centres)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    return centres


def _build_pruning_vectors(
    vectors: np.ndarray, radii: np.ndarray, sign: int
) -> np.ndarray:
    """Augment unit vectors with their angular radii, so a dot product tests whether two balls overlap.

    The dot product of rows built with opposite `sign` is cos(angle) - cos(sum of radii), which is negative for
    disjoint balls. The test is only valid when the radii sum to at most pi, so rows with a radius above pi / 2
    are zeroed and prune nothing.
    """
    augmented = np.column_stack([vectors, sign * np.cos(radii), np.sin(radii)])
    return (augmented * (radii <= np.pi / 2)[:, None]).astype(np.float32)


def pack_block(points: pa.Table) -> pa.Table:
    """Serialize the points of one `cell`, ordered by ball, into a single row with a binary `block` column."""
    points = points.sort_by("id")
    vectors = to_matrix(points["vector"])
    n_balls = math.ceil(len(points) / BALL_ROWS)
    sample_indices = np.random.default_rng(0).permutation(len(vectors))[
        : SAMPLE_PER_CENTRE * n_balls
    ]
    centres = k_means(vectors[sample_indices], n_balls)
    ball_ids = find_nearest_centres(vectors, centres)[:, 0]
    order = np.argsort(ball_ids, kind="stable")
    points, vectors, ball_ids = points.take(order), vectors[order], ball_ids[order]
    starts = np.flatnonzero(
        (np.arange(len(ball_ids)) - np.searchsorted(ball_ids, ball_ids))
        % (4 * BALL_ROWS)
        == 0
    )
    radii = np.maximum.reduceat(
        compute_angles(vectors.astype(float), centres[ball_ids]), starts
    )
    buffer = io.BytesIO()
    columns = {name: points[name].to_numpy() for name in ("id", "bar", "reach")}
    np.savez(
        buffer,
        **columns,
        vector=vectors,
        starts=starts,
        balls=_build_pruning_vectors(centres[ball_ids[starts]], radii, 1),
    )
    return pa.table({"cell": points["cell"][:1], "block": [buffer.getvalue()]})


def search_block(query_block: bytes, candidate_block: bytes, k: int) -> pa.RecordBatch:
    """Return each query's `k` nearest neighbours in `candidate_block` that exceed its similarity threshold (`bar`).

    Float32 dot products are only used to select the queries whose results a ball may improve, with a tolerance
    for rounding error.
    """
    queries, candidates = (
        dict(np.load(io.BytesIO(block))) for block in (query_block, candidate_block)
    )
    is_active = ~np.isnan(queries["reach"])
    query_ids, vectors, thresholds, radii = (
        queries[name][is_active] for name in ("id", "vector", "bar", "reach")
    )
    probes = _build_pruning_vectors(vectors, radii, -1)
    tolerance = (vectors.shape[1] + 4) * 2.0**-22
    neighbours = np.zeros((len(query_ids), k), np.int64)
    top_cosines = np.full((len(query_ids), k), -np.inf)
    for ball_idx, (start, stop) in enumerate(
        pairwise([*candidates["starts"], len(candidates["id"])])
    ):
        if ball_idx % BALLS_PER_BATCH == 0:
            overlaps = (
                candidates["balls"][ball_idx : ball_idx + BALLS_PER_BATCH] @ probes.T
                >= -tolerance
            )
        if not len(query_rows := np.flatnonzero(overlaps[ball_idx % BALLS_PER_BATCH])):
            continue
        candidate_ids, ball_vectors, query_vectors = (
            candidates["id"][start:stop],
            candidates["vector"][start:stop],
            vectors.take(query_rows, axis=0),
        )
        approx_max = [
            (ball_vectors @ query_vectors[rows].T).max(axis=0)
            for rows in row_slices(len(query_rows), len(ball_vectors))
        ]
        rerank_rows = query_rows[
            np.concatenate(approx_max) > thresholds[query_rows] - tolerance
        ]
        for rows in (
            rerank_rows[chunk]
            for chunk in row_slices(len(rerank_rows), len(ball_vectors))
        ):
            cosines = vectors[rows].astype(float) @ ball_vectors.astype(float).T
            cosines[query_ids[rows, None] == candidate_ids] = -np.inf
            indices, values = pop_top_k(np.hstack([top_cosines[rows], cosines]), k)
            previous_ids = np.take_along_axis(
                neighbours[rows], np.minimum(indices, k - 1), axis=1
            )
            neighbours[rows] = np.where(
                indices < k, previous_ids, candidate_ids[np.maximum(indices - k, 0)]
            )
            top_cosines[rows], thresholds[rows] = values, np.maximum(
                thresholds[rows], values[:, -1]
            )
    hits = np.nonzero(top_cosines > queries["bar"][is_active, None])
    return pa.record_batch(
        {
            "id": query_ids[hits[0]],
            "neighbour": neighbours[hits],
            "cosine": top_cosines[hits],
        }
    )
