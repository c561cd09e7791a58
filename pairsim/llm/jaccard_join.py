"""A similarity self-join on word n-grams with Bayesian pruning (BayesLSH-Lite, Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts.
2. Bucket texts by each band of their MinHash signature. Large buckets are split into blocks, and each pair of
   blocks forms a tile, which bounds every unit of work without dropping any candidates.
3. Assign each pair to the tile of its first matching band. Compare its signatures incrementally, and prune the pair
   once it is too unlikely to reach the threshold.
4. Send shingles to a tile only for texts that still have a candidate pair there, and compute the exact similarity.

Buckets larger than one block are first searched for clusters (`family`) of texts around a centroid. The `families`
module finds the pairs within each cluster once for all bands, so no tile is built here for two blocks of one cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.llm.components import find_component_roots
from pairsim.llm.families import CandidateClusters
from pairsim.llm.minhash import SimilarityConfig
from pairsim.llm.texts import text_udf, sanitize_text, exclude_documents
from pairsim.llm.tiles import (
    TEXTS_PER_BLOCK,
    MIN_TEXT_WEIGHT,
    TileFunction,
    pair_rows,
    map_tiles,
    suspect_rows,
    tally_rows,
    weight_in_block,
)
from pairsim.operators.selection import get_latest_records
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.scratch import materialize

# Texts that share this many bands are probably similar overall, rather than just having a passage in common.
CLUSTERING_BANDS = 3

SKETCH_SCHEMA = "STRUCT<size: BIGINT, signature: BINARY, shingles: BINARY>"


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).substr(1, 16).alias("digest")


class JaccardJoin:
    """Finds near-duplicates in `docs` (`doc_id`, `text`). The constructor runs and materializes steps 1 to 3.

    Null, empty and blank texts have no shingles and match nothing. The similarity threshold is inclusive.
    Rows are deduplicated by `doc_id`, keeping the text with the smallest SHA-256 if they differ. Rows with a null
    id cannot be referenced in a pair, so they are dropped. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        texts_per_block: int = TEXTS_PER_BLOCK,
    ):
        self.similarity = similarity
        self.block_weight = texts_per_block * MIN_TEXT_WEIGHT
        self.docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.isnotnull("doc_id")
        )
        self.documents = materialize(self._sketches(), "sketches")
        self.texts = materialize(self._distinct_texts(), "texts")
        members = materialize(self._bucket_members(), "members")
        self.families = CandidateClusters(
            self._crowds(members), similarity, self.block_weight
        )
        tiles = self._tiles(members)
        candidates = map_tiles(
            tiles, suspect_rows, similarity, tiles.drop("signature").schema
        )
        self.suspects = materialize(candidates, "suspects")

    def _sketch(self, with_shingles: bool) -> Column:
        similarity = self.similarity
        return text_udf(
            lambda texts: similarity.sketch(texts, with_shingles), SKETCH_SCHEMA
        )("text").alias("sketch")

    def _sketches(self) -> DataFrame:
        return (
            self.docs.select(
                "doc_id",
                F.struct(_text_digest(), self._sketch(with_shingles=False)).alias(
                    "content"
                ),
            )
            .groupBy("doc_id")
            .agg(F.min("content").alias("content"), F.count("*").alias("n_rows"))
            .select(
                "doc_id",
                "n_rows",
                "content.digest",
                "content.sketch.size",
                "content.sketch.signature",
            )
        )

    def _distinct_texts(self) -> DataFrame:
        """Deduplicate texts that contain words. `node` is the smallest `doc_id` and `copies` is the document count."""
        sketch_cols = [F.any_value(name).alias(name) for name in ("size", "signature")]
        by_digest = self.documents.filter(F.col("size") > 0).groupBy("digest")
        return by_digest.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), *sketch_cols
        )

    def _with_text(self, nodes: DataFrame) -> DataFrame:
        """Look up each row's `text` by `node` and `digest`. `node` must be unique in the input."""
        texts = self.docs.select(
            F.col("doc_id").alias("node"), _text_digest(), sanitize_text().alias("text")
        )
        joined = MaterializedTable(nodes, "wanted").join_sparsely(
            texts, ["node", "digest"]
        )
        return joined.drop("digest").dropDuplicates(["node"])

    def _bucket_members(self) -> DataFrame:
        """Return one row per text and non-singleton bucket, with the bucket's weight and smallest node (`leader`)."""
        band_bytes = 2 * self.similarity.band_size
        bucket = F.xxhash64(
            "band",
            F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
        ).alias("bucket")
        bands = self.texts.withColumn(
            "band", F.explode(F.lit([*range(self.similarity.n_bands)]))
        )
        buckets = bands.groupBy(bucket).agg(
            F.count("*").alias("n_texts"),
            F.sum(weight_in_block("size")).alias("bucket_weight"),
            F.min("node").alias("leader"),
        )
        shared_buckets = MaterializedTable(
            buckets.filter(F.col("n_texts") > 1).drop("n_texts"), "buckets"
        )
        return shared_buckets.join_to(
            bands.select("node", "size", "band", bucket), ["bucket"], spread_by=["node"]
        )

    def _crowds(self, members: DataFrame) -> DataFrame:
        """Return the texts in buckets larger than one block, each with its leader's leader as candidate `family`."""
        leader_counts = (
            members.filter(F.col("bucket_weight") > self.block_weight)
            .groupBy("node", "leader")
            .count()
        )
        leader = F.min(F.struct(F.col("count") < CLUSTERING_BANDS, "leader"))[
            "leader"
        ].alias("leader")
        assignments = materialize(
            leader_counts.groupBy("node").agg(
                leader, F.expr("bool_or(node = leader) AS leads")
            ),
            "led",
        )
        leader_clusters = MaterializedTable(
            assignments.filter("leads").selectExpr(
                "node AS leader", "leader AS family"
            ),
            "heads",
        )
        candidates = leader_clusters.join_to(
            assignments, ["leader"], spread_by=["node"]
        ).join(self.texts, "node")
        return materialize(
            self._with_text(candidates.select("node", "digest", "copies", "family")),
            "crowds",
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return one row per text and tile. Each bucket's largest cluster is assigned to the bucket's last blocks."""
        node_clusters = MaterializedTable(
            self.families.members.select("node", "family"), "kin"
        )
        cluster_weights = node_clusters.join_to(members, ["node"]).groupBy(
            "bucket", F.col("family").alias("largest")
        )
        cluster_weights = cluster_weights.agg(
            F.sum(weight_in_block("size")).alias("inner_weight")
        )
        largest_clusters = get_latest_records(
            cluster_weights, ["bucket"], ["inner_weight", "largest"]
        )
        enriched_texts = node_clusters.join_to(self.texts, ["node"], "left").drop(
            "size"
        )

        cluster_weight = F.zeroifnull("inner_weight")
        in_largest = F.col("family") == F.col("largest")
        n_cluster_blocks = F.ceil(cluster_weight / self.block_weight)
        n_regular_blocks = F.ceil(
            (F.col("bucket_weight") - cluster_weight) / self.block_weight
        )
        node_hash = F.xxhash64("node")
        block = F.when(
            in_largest, n_regular_blocks + F.pmod(node_hash, n_cluster_blocks)
        ).otherwise(F.pmod(node_hash, n_regular_blocks))
        n_tiles = F.when(in_largest, n_regular_blocks).otherwise(
            n_regular_blocks + n_cluster_blocks
        )
        tile = F.xxhash64(
            "bucket",
            F.least("block", "other_block"),
            F.greatest("block", "other_block"),
        )
        return (
            MaterializedTable(largest_clusters, "largest-families")
            .join_to(members, ["bucket"], "left", spread_by=["node"])
            .join(enriched_texts, "node")
            .withColumn("block", block)
            .withColumn(
                "other_block",
                F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1))),
            )
            .select(
                tile.alias("tile"),
                "band",
                "block",
                "other_block",
                *enriched_texts.columns
            )
        )

    def _verify(self, tile_fn: TileFunction, schema: str) -> DataFrame:
        texts = self._with_text(self.suspects.select("node", "digest").distinct())
        sketches = texts.select("node", self._sketch(with_shingles=True)).select(
            "node", "sketch.*"
        )
        return map_tiles(
            self.suspects.drop("digest").join(sketches, "node"),
            tile_fn,
            self.similarity,
            schema,
        )

    def _for_documents(self, per_text: DataFrame) -> DataFrame:
        documents = self.documents.select("doc_id", "digest")
        return MaterializedTable(per_text, "classes").join_to(
            documents, ["digest"], "left", spread_by=["doc_id"]
        )

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `representative` (smallest id among exact duplicates) and nullable `core`."""
        cliques = self.families.members.select("node", "core")
        texts = self.texts.join(cliques, "node", "left").filter(
            "copies > 1 OR core IS NOT NULL"
        )
        documents = self._for_documents(texts.select("digest", "node", "core"))
        return documents.select(
            "doc_id", F.coalesce("node", "doc_id").alias("representative"), "core"
        )

    def pairs(self) -> DataFrame:
        """Return the distinct matching pairs of representatives (`doc_id_1` < `doc_id_2`) with their `jaccard`.

        Texts in the same clique (`core`) always match, so those pairs are omitted.
        """
        return self._verify(
            pair_rows, "doc_id_1 BIGINT, doc_id_2 BIGINT, jaccard DOUBLE"
        ).union(self.families.pairs())

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` (smallest id in its connected component) and `n_links`.

        `n_links` is the number of other documents it matches directly, including exact duplicates.
        """
        tile_edges = self._verify(
            tally_rows, "node BIGINT, root BIGINT, n_links BIGINT"
        )
        edges = materialize(tile_edges.union(self.families.tallies()), "tallies")
        self_edges = self.texts.select(
            "node",
            "digest",
            F.col("node").alias("root"),
            (F.col("copies") - 1).alias("n_links"),
        )
        matched_nodes = (
            self_edges.unionByName(edges, allowMissingColumns=True)
            .unionByName(
                find_component_roots(edges.select("node", "root")),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                F.max("digest").alias("digest"),
                F.min("root").alias("root"),
                F.sum("n_links").alias("n_links"),
            )
            .filter(F.col("n_links") > 0)
        )
        return self._for_documents(matched_nodes.drop("node")).select(
            "doc_id",
            F.coalesce("root", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each `JaccardJoin` connected component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    join = JaccardJoin(docs, similarity)
    canonical_docs = exclude_documents(
        docs, join.classes().filter(F.col("doc_id") != F.col("class_id"))
    )
    duplicate_ids = MaterializedTable(
        join.documents.filter(F.col("n_rows") > 1).select("doc_id"), "repeated"
    )
    if not duplicate_ids.n_rows:
        return canonical_docs
    deduplicated = duplicate_ids.join_sparsely(
        canonical_docs, ["doc_id"], "semi"
    ).dropDuplicates(["doc_id", "text"])
    return exclude_documents(canonical_docs, duplicate_ids.rows).unionByName(
        deduplicated
    )
