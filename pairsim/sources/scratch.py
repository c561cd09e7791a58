"""Fault-tolerant storage of intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.session import is_local, get_shuffle_partitions, temporary_settings
from pairsim.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairsim-"))
    return sc.getCheckpointDir()


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Set the shared checkpoint directory, if none is set, so MLlib can truncate long lineages."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `temporary_scratch` block ends, or else until the application exits.
    """
    path = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/pairsim-{purpose}-{uuid.uuid4().hex}"
    )
    files.make_folder(spark, path)
    files.delete_owned_path_on_exit(spark, path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append((spark, path))
    return path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a new scratch folder for callers that only need the returned rows."""
    return out_dir or create_scratch_folder(spark, "output")


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created by a block or decorated job. Results must be stored elsewhere."""
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for spark, path in scratch_folders:
            files.delete_owned_path(spark, path)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back. Partition columns move to the end of the schema."""
    path = f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffle(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files without waiting for garbage collection."""
    with temporary_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(df, purpose, partition_by)


def split_into_parts(
    df: DataFrame, n_parts: int, position_col: str, n_files: int
) -> list[DataFrame]:
    """Return one DataFrame per `part` value, from 0 to `n_parts - 1`.

    Multiple parts are first materialized as separate partitions, so reading one does not rescan the others.
    Each part's rows are distributed across `n_files` files by `position_col`, so that many tasks can read it.
    """
    file_id = F.col("part") * n_files + F.col(position_col) % n_files
    repartitioned_df = df.repartitionById(
        min(n_parts * n_files, get_shuffle_partitions(df.sparkSession)),
        file_id.cast("int"),
    )
    parts_df = materialize(repartitioned_df, "parts", ["part"]) if n_parts > 1 else df
    return [
        parts_df.filter(F.col("part") == part_id).drop("part")
        for part_id in range(n_parts)
    ]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost cache blocks are recomputed."""
    # Without this, a small result keeps every shuffle partition and each pass runs a task for all of them.
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` for the duration of the block. The caller must check its size first."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
