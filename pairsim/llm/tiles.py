"""Per-tile candidate generation and verification for the similarity join.

A tile is either a self-join of one block of texts or a cross join of two blocks. Its rows have `tile`, `band`,
`block`, `other_block`, `node` (the text's id), `family`, `copies` and `signature`, plus `shingles` for exact
verification. Candidate pairs are materialized only within a task, in batches of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsim.llm.components import find_local_roots
from pairsim.llm.minhash import SimilarityConfig, jaccard
from pairsim.llm.texts import lengths_to_offsets, slice_by_weight

# A block holds about this many texts, or fewer if they have over `MIN_TEXT_WEIGHT` shingles each.
TEXTS_PER_BLOCK = 512
MIN_TEXT_WEIGHT = 2048

PAIRS_PER_BATCH = 2**18

TileFunction = Callable[[pa.RecordBatch, SimilarityConfig], Iterator[pa.RecordBatch]]


def weight_in_block(n_shingles: Column | str) -> Column:
    return F.greatest(n_shingles, F.lit(MIN_TEXT_WEIGHT))


def map_tiles(
    tiles: DataFrame,
    function: TileFunction,
    similarity: SimilarityConfig,
    schema: StructType | str,
) -> DataFrame:
    """Repartition by tile and apply `function` to batches of complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield from function(rows, similarity)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "block")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if buffered and buffered[-1]["tile"][-1].as_py() != tiles[-1]:
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered, batch = [], batch[last_tile_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values in `columns`."""
    run_ids = lengths_to_offsets(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    return np.searchsorted(run_ids, run_ids, side="right")


def _generate_candidate_pairs(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that pass pruning, ordered by left row, skipping those that share a family or an earlier band."""
    tile, block, band = (rows[name].to_numpy() for name in ("tile", "block", "band"))
    family = pc.dictionary_encode(rows["family"]).indices.fill_null(-1).to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(
        rows.num_rows, -1
    )
    band_keys = similarity.band_keys(signatures)

    is_self_join = rows["other_block"].to_numpy() == block
    first_candidate = np.where(
        is_self_join, np.arange(rows.num_rows) + 1, _run_ends(tile, block)
    )
    n_candidates = _run_ends(tile) - first_candidate
    for chunk in slice_by_weight(n_candidates, PAIRS_PER_BATCH):
        counts = n_candidates[chunk]
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        right = np.arange(len(left)) + np.repeat(
            first_candidate[chunk] - lengths_to_offsets(counts)[:-1], counts
        )
        for band_idx, keys in enumerate(band_keys[: band[chunk].max()]):
            is_new_pair = (keys[left] != keys[right]) | (band[left] <= band_idx)
            left = left[is_new_pair]
            right = right[is_new_pair]
        needs_verification = (family[left] != family[right]) | (family[left] < 0)
        yield similarity.prune(
            signatures, left[needs_verification], right[needs_verification]
        )


def _verify_candidate_pairs(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the candidate pairs that meet the threshold, with their exact Jaccard similarity."""
    tile = rows["tile"].to_numpy()
    shingle_sets = rows["shingles"]
    for left, right in _generate_candidate_pairs(rows, similarity):
        scores = np.empty(len(left))
        for start, stop in pairwise(
            [0, *np.unique(_run_ends(tile[left]))] if len(left) else []
        ):
            row_indices, endpoints = np.unique(
                [left[start:stop], right[start:stop]], return_inverse=True
            )
            shingles = [
                np.frombuffer(shingle_sets[row_idx].as_buffer(), np.uint64)
                for row_idx in row_indices
            ]
            scores[start:stop] = jaccard(shingles, *endpoints.reshape(2, -1))
        is_match = scores >= similarity.threshold
        yield left[is_match], right[is_match], scores[is_match]


def suspect_rows(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair after pruning, without the `signature` column."""
    is_candidate = np.zeros(rows.num_rows, bool)
    for left, right in _generate_candidate_pairs(rows, similarity):
        is_candidate[left] = is_candidate[right] = True
    yield rows.drop_columns("signature").filter(is_candidate)


def pair_rows(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per verified pair."""
    node = rows["node"].to_numpy()
    for left, right, scores in _verify_candidate_pairs(rows, similarity):
        min_ids, max_ids = np.sort([node[left], node[right]], axis=0)
        yield pa.record_batch(
            {"doc_id_1": min_ids, "doc_id_2": max_ids, "jaccard": scores}
        )


def tally_rows(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per matched text, with its component root (smallest id) in these tiles and matching document count."""
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right, _ in _verify_candidate_pairs(rows, similarity):
        np.add.at(n_links, node_indices[left], copies[right])
        np.add.at(n_links, node_indices[right], copies[left])
        roots = find_local_roots(
            len(nodes), roots[node_indices[left]], roots[node_indices[right]]
        )[roots]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)
