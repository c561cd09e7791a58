"""Exact blockwise top-k search over unit vectors, using distance bounds to prune most block pairs.

Vectors are recursively partitioned into cells around k-means centres until each cell is a block of bounded size.
Angular distance obeys the triangle inequality, so a cell pair is pruned if its centres are further apart than one
cell's radius plus the search range of the other's queries. The dual-tree traversal (Gray and Moore, 2001) is
implemented as joins on parent cells. Within a remaining block pair, each query skips balls outside its search radius.
Each block is stored once and read by every task that needs it, so block pairs are never shuffled or written.

Pruning depends on the data. Vectors that are clustered or have low intrinsic dimension cost far less than an all-pairs
search. For uniform high-dimensional vectors no bound helps; the work is then quadratic, in balanced, bounded units.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.arrays import create_local_dataframe, to_matrix
from pairsim.defaults import SEED
from pairsim.functions.draws import Draws
from pairsim.functions.vectors import angle_between
from pairsim.operators.selection import top_k
from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.vector_blocks import (
    compute_angles,
    k_means,
    pack_block,
    search_block,
    pop_top_k,
)
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize, materialize_and_clean_shuffle

BLOCK_ROWS = 2048
FANOUT = 16

# Blocks larger than `BLOCK_ROWS` are capped at this many vector elements (8 MB).
MAX_BLOCK_ELEMENTS = 2**21

# Vectors sampled per cell to fit its centres. The centres affect only pruning efficiency, never the result.
SAMPLE_ROWS = 256

# Cosines of 32-bit vectors within this tolerance count as a tie.
ROUNDING_TOLERANCE = 1e-6

MATCHES_SCHEMA = "id BIGINT, neighbour BIGINT, cosine DOUBLE"


def select_top_matches(
    cosines: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select each id's top `k` candidates from cosines[group, id, candidate], excluding self-matches and -inf."""
    cosines[ids[:, :, None] == candidates[:, None, :]] = -np.inf
    top_indices, top_cosines = (
        array.reshape(*ids.shape, k)
        for array in pop_top_k(cosines.reshape(ids.size, -1), k)
    )
    group, row, _ = valid_indices = np.nonzero(top_cosines > -np.inf)
    neighbours = candidates[group, top_indices[valid_indices]]
    return pa.record_batch(
        {
            "id": ids[group, row],
            "neighbour": neighbours,
            "cosine": top_cosines[valid_indices],
        }
    )


def choose_block_size(n_points: int, n_dims: int) -> int:
    """Choose the rows per block. Larger blocks mean fewer reads, but a full tree level preserves parallelism."""
    return max(min(2 * n_points // FANOUT, MAX_BLOCK_ELEMENTS // n_dims), BLOCK_ROWS)


def _fit_centres(samples: pa.Array, counts: pa.Array) -> pa.Array:
    centres = (
        k_means(to_matrix(sample.values).astype(float), n).tolist()
        for sample, n in zip(samples, counts.tolist())
    )
    return pa.array(centres, pa.list_(pa.list_(pa.float32())))


def _assign_nearest_centre(
    vectors: pa.Array, choices: pa.Array, lots: pa.Array
) -> pa.Array:
    """Return the index (`child`) of each vector's nearest centre in `choices`, and the `angle` to it.

    The random indices in `lots` break ties, spreading large groups of duplicate vectors across children.
    """
    unit_vectors = to_matrix(vectors).astype(float)
    centres = to_matrix(choices.flatten()).astype(float)
    counts = pc.list_value_length(choices).to_numpy()
    cosines = np.full((len(unit_vectors), FANOUT), -np.inf)
    cosines[np.arange(FANOUT) < counts[:, None]] = np.vecdot(
        np.repeat(unit_vectors, counts, axis=0), centres
    )
    cosines[np.arange(len(unit_vectors)), lots.to_numpy()] += ROUNDING_TOLERANCE
    children = cosines.argmax(axis=1)
    angles = compute_angles(unit_vectors, centres[counts.cumsum() - counts + children])
    return pa.StructArray.from_arrays(
        [children.astype(np.int32), angles], ["child", "angle"]
    )


def _pack_block_with_partners(points: pa.Table, pairs: pa.Table) -> pa.Table:
    return pack_block(points).append_column(
        "partners", pa.array([pairs["partner"].to_pylist()], pa.list_(pa.utf8()))
    )


def _compare_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_block, reference_block in zip(*batch.columns):
            yield search_block(query_block.as_py(), reference_block.as_py(), k)


def _search_radius(threshold: Column) -> Column:
    """Return the angle within which cosines exceed `threshold` by more than rounding error, or null if none can."""
    return F.when(
        threshold + ROUNDING_TOLERANCE < 1,
        F.acos(F.greatest(threshold + ROUNDING_TOLERANCE, F.lit(-1.0))),
    )


class BallTree:
    """Ball tree over `points`, which have a unique `id`, a unit `vector` and a cosine threshold `bar`.

    A match must exceed the threshold; a null threshold accepts any match. Each level is materialized, so losing an
    executor requires recomputing at most one level.
    """

    def __init__(
        self, points: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = SEED
    ):
        self.block_rows = block_rows
        self.draws = Draws(seed, ["id", "parent"])
        threshold = F.coalesce("bar", F.lit(-np.inf))
        self.points = points.select("id", "vector", "bar").withColumns(
            dict(bar=threshold, reach=_search_radius(threshold), cell=F.lit(""))
        )
        self.levels = [
            self._divide(self.points.groupBy("cell").agg(F.count("*").alias("size")))
        ]
        while not self.levels[-1].rows.filter(F.col("size") > block_rows).isEmpty():
            self.levels.append(self._divide(self.levels[-1].rows))

    def _divide(self, cells: DataFrame) -> MaterializedTable:
        """Assign points to child cells and return the new cells' metadata. A cell that fits a block has one child."""
        points = self.points.withColumnRenamed("cell", "parent")
        size = F.col("size")
        n_children = F.when(
            size > self.block_rows,
            F.least(F.ceil(2 * size / self.block_rows), F.lit(FANOUT)),
        )
        fitted_centres = F.arrow_udf(_fit_centres, "ARRAY<ARRAY<FLOAT>>")(
            "sample.vector", n_children.otherwise(1)
        )
        centres = MaterializedTable(
            top_k(points, ["parent"], [self.draws.number("sample")], SAMPLE_ROWS)
            .groupBy("parent")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "vector"))).alias(
                    "sample"
                )
            )
            .join(cells.selectExpr("cell AS parent", "size"), "parent")
            .select("parent", fitted_centres.alias("centres")),
            "centres",
        )
        tie_breaker = self.draws.below(F.array_size("centres"), "lot")
        nearest = F.arrow_udf(_assign_nearest_centre, "child INT, angle DOUBLE")(
            "vector", "centres", tie_breaker
        )
        assigned = centres.join_to(points, ["parent"], spread_by=["id"]).withColumn(
            "nearest", nearest
        )
        assigned = materialize(assigned.select(*points.columns, "nearest.*"), "cells")

        cell = F.concat("parent", F.hex("child")).alias("cell")
        self.points = assigned.select("id", "vector", "bar", "reach", cell)
        children = assigned.groupBy("parent", "child").agg(
            F.count("*").alias("size"),
            F.max("angle").alias("radius"),
            F.expr("max(angle + reach) AS span"),
        )
        centre = F.get("centres", "child").alias("centre")
        cell_metadata = centres.join_to(children, ["parent"]).select(
            "parent", cell, "size", centre, "radius", "span"
        )
        return MaterializedTable(cell_metadata, "level")

    def block_pairs(self) -> DataFrame:
        """Return the unpruned block pairs: queries in `asking` may have a match in the reference block `asked`."""
        spark = self.points.sparkSession
        root = {"cell": ""}
        pairs = create_local_dataframe(
            spark,
            [(root, root)],
            "asking STRUCT<cell: STRING>, asked STRUCT<cell: STRING>",
        )
        in_range = angle_between("asking.centre", "asked.centre") <= F.col(
            "asking.span"
        ) + F.col("asked.radius")
        for level in self.levels:
            for side, other in (("asking", "asked"), ("asked", "asking")):
                children = level.join_to(
                    pairs.select(F.col(side)["cell"].alias("parent"), other), ["parent"]
                )
                pairs = children.select(
                    F.struct("cell", "size", "centre", "radius", "span").alias(side),
                    other,
                )
            pairs = pairs.filter(in_range).repartition(
                get_shuffle_partitions(spark), "asking.cell", "asked.cell"
            )
        return pairs

    def matches(self, k: int) -> DataFrame:
        """Return id, neighbour and cosine for matches above their threshold, a superset of each point's top `k`."""
        candidate_cells = (
            self.block_pairs()
            .selectExpr("asking.cell", "asked.cell AS partner")
            .groupBy("cell")
        )
        cells = self.points.repartition(
            get_shuffle_partitions(self.points.sparkSession), "cell"
        ).groupBy("cell")
        packed = cells.cogroup(candidate_cells).applyInArrow(
            _pack_block_with_partners,
            "cell STRING, block BINARY, partners ARRAY<STRING>",
        )
        blocks = materialize_and_clean_shuffle(packed, "blocks", ["cell"])
        # Despite the hint's name, this join does not shuffle: each task reads one file split from each side.
        reference_blocks = blocks.selectExpr("cell", "block AS asked").hint(
            "shuffle_replicate_nl"
        )
        block_pairs = blocks.selectExpr("partners", "block AS asking").join(
            reference_blocks, F.expr("array_contains(partners, cell)")
        )
        return block_pairs.select("asking", "asked").mapInArrow(
            partial(_compare_blocks, k), MATCHES_SCHEMA
        )
