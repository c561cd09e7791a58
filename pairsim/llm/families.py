"""Match texts in a large near-duplicate cluster (`family`), such as templated pages, by diffing against its centroid.

A text's `differences` are the symmetric difference between its shingles and the centroid's. Its `surplus` is the
number of centroid shingles it contains minus the number it lacks. The intersection size of two texts is then the mean
of their surpluses plus the number of differences they share. A shingle that is unique to one text in the cluster can
never be shared. These bounds divide the texts into zones:

- Two `CLOSE` texts always match, even if they share no differences.
- Two `REMOTE` texts never match, even if they share every possible difference.
- Only pairs with a `BETWEEN` text, or with one `CLOSE` and one `REMOTE` text, need to be compared.

Texts of equal size that differ only in unique shingles have the same `shape` key and are compared once, so filling a
template with new unique values adds no comparisons. Shapes are compared once per cluster rather than once per band,
in tiles of two size-bounded blocks. The tiles are never materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsim.llm.components import find_local_roots
from pairsim.llm.minhash import SimilarityConfig, intersection_sizes
from pairsim.llm.tiles import weight_in_block
from pairsim.operators.selection import top_k, union_all
from pairsim.operators.side_table import MaterializedTable
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize

# A centroid holds the shingles found in a majority of this many sampled texts. Any centroid gives correct results.
CENTROID_SAMPLE_SIZE = 7

# Texts below this Jaccard similarity to the centroid are excluded from the cluster and paired per band instead.
MIN_CENTROID_SIMILARITY = 0.5

ZONES = BETWEEN, CLOSE, REMOTE = range(3)

SHINGLES_TYPE = pa.list_(pa.int64())
CENTROID_DIFF_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "n_kept": pa.int64(),
        "lacking": SHINGLES_TYPE,
        "added": SHINGLES_TYPE,
    }
)


def _compare_to_centroid(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Diff each text against its candidate cluster's centroid, dropping texts below `MIN_CENTROID_SIMILARITY`."""

    @F.arrow_udf("BINARY")
    def compute_centroid(samples: pa.Array) -> pa.Array:
        centroids = []
        for texts in samples.to_pylist():
            shingles, counts = np.unique(
                np.concatenate([*map(similarity.shingles, texts)]), return_counts=True
            )
            centroids.append(shingles[2 * counts > len(texts)].tobytes())
        return pa.array(centroids, pa.binary())

    @F.arrow_udf(
        "size BIGINT, n_kept BIGINT, lacking ARRAY<BIGINT>, added ARRAY<BIGINT>"
    )
    def compute_diff(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        diffs = []
        for text, packed in zip(texts, centroids):
            shingles = similarity.shingles(text.as_py()).view(np.int64)
            centroid = np.frombuffer(packed.as_buffer(), np.int64)
            common, text_idx, centroid_idx = np.intersect1d(
                shingles, centroid, assume_unique=True, return_indices=True
            )
            is_member = len(common) >= MIN_CENTROID_SIMILARITY * (
                len(shingles) + len(centroid) - len(common)
            )
            differences = (
                (np.delete(centroid, centroid_idx), np.delete(shingles, text_idx))
                if is_member
                else (None, None)
            )
            diffs.append((len(shingles), len(common), *differences))
        return pa.array(diffs, CENTROID_DIFF_TYPE)

    samples = (
        top_k(candidates, ["family"], ["node"], CENTROID_SAMPLE_SIZE)
        .groupBy("family")
        .agg(F.collect_list("text").alias("texts"))
    )
    centroids = MaterializedTable(
        samples.select("family", compute_centroid("texts").alias("centre")), "centres"
    )
    return (
        centroids.join_to(candidates, ["family"], spread_by=["node"])
        .withColumn("measures", compute_diff.asNondeterministic()("text", "centre"))
        .select("node", "copies", "family", "measures.*")
        .filter(F.isnotnull("added"))
    )


def _with_shapes(diffs: DataFrame, threshold: float) -> DataFrame:
    """Add each text's `shape`, `zone` and nullable `core`, which identifies a clique of texts guaranteed to match."""
    unique_shingles = (
        diffs.select("family", "node", F.explode("added").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.count("*").alias("n_texts"), F.min("node").alias("node"))
        .filter(F.col("n_texts") == 1)
        .groupBy("node")
        .agg(F.collect_list("shingle").alias("unshared"))
    )
    size = F.col("size")
    surplus = F.col("surplus")
    n_unique = F.size("unshared")
    zone = (
        F.when(surplus / (2 * size - surplus) >= threshold, CLOSE).when(
            (size - n_unique) / (size + n_unique) >= threshold, BETWEEN
        )
        # A text with even more unique shingles cannot match anything in its cluster, so its zone is null.
        .when((size - n_unique) / size >= threshold, REMOTE)
    )
    differences = F.sort_array(F.concat("lacking", F.array_except("added", "unshared")))
    shape = F.md5(F.struct("family", "size", "differences").cast("string"))
    clique_id = F.when(zone == CLOSE, F.col("family").cast("string")).when(
        zone == BETWEEN, shape
    )
    return (
        diffs.join(unique_shingles, "node", "left")
        .withColumn("unshared", F.coalesce("unshared", F.array().cast("array<bigint>")))
        .withColumns(
            {"surplus": F.col("n_kept") - F.size("lacking"), "differences": differences}
        )
        .withColumns({"zone": zone, "shape": shape, "core": clique_id})
        .drop("n_kept", "lacking", "added", "unshared")
    )


def _find_tile_edges(
    tiles: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    """Yield each tile's shapes, the left and right row indices of its matches, and their Jaccard similarities."""
    for batch in tiles:
        for block, other_block in zip(*batch.columns):
            blocks = (
                [block.values, other_block.values]
                if other_block.is_valid
                else [block.values]
            )
            shapes = pa.RecordBatch.from_struct_array(pa.concat_arrays(blocks))
            left = np.arange(len(block))[:, None]
            right = np.arange(len(shapes) - len(blocks[-1]), len(shapes))
            size = shapes["size"].to_numpy()
            surplus = shapes["surplus"].to_numpy()
            n_shared_diffs = intersection_sizes(
                shapes["differences"].to_numpy(zero_copy_only=False), left, right
            )
            n_common = (surplus[left] + surplus[right]) // 2 + n_shared_diffs
            jaccard = n_common / (size[left] + size[right] - n_common)
            rows, columns = np.nonzero((jaccard >= threshold) & (left < right))
            yield shapes, rows, right[columns], jaccard[rows, columns]


def _emit_similar_pairs(
    threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shapes, left, right, jaccard in _find_tile_edges(tiles, threshold):
        yield pa.record_batch(
            dict(
                shape=shapes["shape"].take(left),
                other=shapes["shape"].take(right),
                jaccard=jaccard,
            )
        )


def _aggregate_edges(
    threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shapes, left, right, _ in _find_tile_edges(tiles, threshold):
        nodes, node_idx = np.unique(shapes["node"].to_numpy(), return_inverse=True)
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(
            n_links,
            node_idx[np.append(left, right)],
            shapes["copies"].to_numpy()[np.append(right, left)],
        )
        roots = nodes[find_local_roots(len(nodes), node_idx[left], node_idx[right])]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)


class CandidateClusters:
    """Finds all within-cluster matches among `candidates`: texts with a `node`, `copies` and a candidate `family`."""

    def __init__(
        self, candidates: DataFrame, similarity: SimilarityConfig, block_weight: int
    ):
        self.threshold = similarity.threshold
        self.block_weight = block_weight
        diffs = materialize(_compare_to_centroid(candidates, similarity), "differences")
        self.members = materialize(_with_shapes(diffs, self.threshold), "families")

    def _shapes(self) -> DataFrame:
        """Aggregate to one row per shape, with its smallest `node` and its total document count as `copies`."""
        shape_cols = [
            F.any_value(name).alias(name)
            for name in ("family", "zone", "size", "surplus", "differences")
        ]
        by_shape = self.members.filter(F.isnotnull("zone")).groupBy("shape")
        return by_shape.agg(
            F.min("node").alias("node"), F.sum("copies").alias("copies"), *shape_cols
        )

    def tiles(self) -> DataFrame:
        """Return one row per pair of shape blocks to compare. `others` is null when a block is paired with itself."""
        shapes, zone = self._shapes(), F.col("zone")
        weights = [
            F.sum(
                F.when(
                    zone == zone_id, weight_in_block(F.size("differences"))
                ).otherwise(0)
            )
            for zone_id in ZONES
        ]
        block_counts = shapes.groupBy("family").agg(
            *[F.ceil(weight / self.block_weight) for weight in weights]
        )
        block_counts = MaterializedTable(
            block_counts.toDF("family", "n_between", "n_close", "n_remote"), "zones"
        )

        # Number blocks in zone order, so each pairs with a contiguous range that ends at the cluster's last block.
        offsets = F.expr(
            "array(0, n_between, n_between + n_close, n_between + n_close + n_remote)"
        )
        block = offsets[zone] + F.pmod(
            F.xxhash64("node"), offsets[zone + 1] - offsets[zone]
        )
        start = F.when(zone == BETWEEN, block).otherwise(offsets[zone + 1])
        stop = offsets[len(ZONES)]
        blocks = MaterializedTable(
            block_counts.join_to(shapes, ["family"], spread_by=["node"])
            .groupBy(
                "family", block.alias("block"), start.alias("first"), stop.alias("stop")
            )
            .agg(
                F.collect_list(
                    F.struct(
                        "shape", "node", "copies", "size", "surplus", "differences"
                    )
                ).alias("shapes")
            ),
            "blocks",
        )
        other_block = F.explode(F.sequence("first", F.col("stop") - 1)).alias("partner")
        block_pairs = blocks.rows.filter("first < stop").select(
            "family", "block", other_block
        )
        left = blocks.join_to(
            block_pairs.repartition(
                get_shuffle_partitions(block_pairs.sparkSession), *block_pairs
            ),
            ["family", "block"],
        )
        left = left.selectExpr(
            "family", "partner AS block", "shapes AS own", "block = partner AS alone"
        )
        joined = blocks.join_to(left, ["family", "block"])
        return joined.select(
            "own", F.when(~F.col("alone"), F.col("shapes")).alias("others")
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs (`doc_id_1` < `doc_id_2`) with their `jaccard`, excluding pairs in the same `core`."""
        emit_pairs = partial(_emit_similar_pairs, self.threshold)
        texts = self.members.select("shape", "node")
        shape_pairs = self.tiles().mapInArrow(
            emit_pairs, "shape STRING, other STRING, jaccard DOUBLE"
        )
        joined = shape_pairs.join(texts, "shape").join(
            texts.toDF("other", "partner"), "other"
        )
        return joined.selectExpr(
            "least(node, partner) AS doc_id_1",
            "greatest(node, partner) AS doc_id_2",
            "jaccard",
        )

    def tallies(self) -> DataFrame:
        """Return (`node`, `root`) edges with partial counts `n_links` that sum to each node's matching documents."""
        tile_edges = self.tiles().mapInArrow(
            partial(_aggregate_edges, self.threshold),
            "node LONG, root LONG, n_links LONG",
        )
        # Connect all of a shape's roots to the smallest, so it emits one row regardless of how many tiles it is in.
        edges = materialize(
            tile_edges.withColumn(
                "smallest", F.min("root").over(Window.partitionBy("node"))
            )
            .selectExpr(
                "stack(2, node, n_links, root, 0L) AS (node, n_links)",
                "smallest AS root",
            )
            .groupBy("node", "root")
            .agg(F.sum("n_links").alias("n_links")),
            "shape-links",
        )
        totals = (
            edges.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(self.members, "node")
        )
        shape_totals = MaterializedTable(
            totals.selectExpr("shape", "node AS root", "n_links"), "shape-totals"
        )
        clique_members = self.members.filter(F.isnotnull("core"))
        cliques = clique_members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
        edge_dfs = [
            edges.withColumn("n_links", F.lit(0)),
            shape_totals.join_to(self.members, ["shape"], spread_by=["node"]),
            MaterializedTable(cliques, "cores")
            .join_to(clique_members, ["core"], spread_by=["node"])
            .withColumn("n_links", F.col("documents") - F.col("copies")),
        ]
        return union_all(df.select("node", "root", "n_links") for df in edge_dfs)
