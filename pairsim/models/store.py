"""Save a scorer with its text preprocessing and load it in a later job, without using pickle."""

import json

from pyspark.sql import SparkSession

from pairsim.models.additive import AdditiveScorer
from pairsim.models.boosted import BoostedScorer
from pairsim.models.text_columns import TextColumnsScorer
from pairsim.models.token_vectors import TokenVectorModel
from pairsim.operators.scoring import Model
from pairsim.sources import files
from pairsim.sources.commits import CommitLog

SCORER_CLASSES = {
    "additive": AdditiveScorer,
    "boosted": BoostedScorer,
    "text_columns": TextColumnsScorer,
    "token_vectors": TokenVectorModel,
}


def write_scorer(spark: SparkSession, scorer: Model, folder: str) -> None:
    kind = {cls: kind for kind, cls in SCORER_CLASSES.items()}.get(type(scorer))
    if kind is None:
        raise TypeError(f"cannot save a {type(scorer).__name__}")
    metadata = {"kind": kind, "settings": scorer.save(spark, folder)}
    files.write_bytes(spark, f"{folder}/scorer.json", json.dumps(metadata).encode())


def read_scorer(spark: SparkSession, folder: str) -> Model:
    metadata = json.loads(files.read_bytes(spark, f"{folder}/scorer.json"))
    return SCORER_CLASSES[metadata["kind"]].load(spark, folder, metadata["settings"])


def save_scorer(spark: SparkSession, scorer: Model, path: str) -> None:
    """Commit `scorer` as the latest version at `path`. Readers load the previous version until the write completes."""
    commit_log = CommitLog(spark, path)
    with commit_log.attempt(commit_log.last() + 1) as folder:
        write_scorer(spark, scorer, folder)


def has_scorer(spark: SparkSession, path: str) -> bool:
    return bool(CommitLog(spark, path).finished())


def load_scorer(spark: SparkSession, path: str) -> Model:
    versions = CommitLog(spark, path).finished()
    if not versions:
        raise FileNotFoundError(f"no scorer has been saved at {path}")
    return read_scorer(spark, versions[max(versions)])
