"""Queries that fit scorers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import LABELLED_SPLITS
from pairsim.jobs import experiments, training
from pairsim.models.additive import AdditiveTrainer, fit_linear
from pairsim.models.boosted import BoostedTrainer
from pairsim.models.epochs import read_step_losses
from pairsim.models.parallel_training import NetworkTrainer
from pairsim.models.synchronous_training import SynchronousTrainer
from pairsim.models.token_vectors import TokenVectorModel
from pairsim.operators.pairs import held_out, usable
from pairsim.operators.scoring import Model, score_pairs
from pairsim.sources.commits import CommitLog
from pairsim.sources.line_archive import restore_files
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_pairs", spread=True)


def _predictions(pairs: DataFrame, scorer: Model) -> DataFrame:
    return score_pairs(pairs, scorer).select("pair_no", "split", "prediction")


def train_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a scorer from the input CSV files with per-round validation, then test and save it."""
    paths = restore_files(read_table(spark, data_dir, "csv_lines"), LABELLED_SPLITS)
    results = training.train_job(spark, paths, resolve_output_folder(spark, out_dir))
    return results.select(
        "split", "file_name", "record_no", "label", "prediction", "l1", "pearson"
    )


def train_then_submit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run training followed by inference, sharing only the saved scorer between them."""
    template = read_table(spark, data_dir, "submission_template")
    submission = training.train_then_submit(
        _read_pairs(spark, data_dir), template, resolve_output_folder(spark, out_dir)
    )
    return submission.select("slot_no", "id", "pair_no", "target")


def fit_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the default scorer on the train split and score the held-out pairs with the saved model."""
    pairs = _read_pairs(spark, data_dir)
    return _predictions(
        held_out(pairs),
        training.fit_scorer(pairs, resolve_output_folder(spark, out_dir)),
    )


def fit_boosted_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit MLlib gradient-boosted trees on the train split and score the held-out pairs with the saved pipeline."""
    pairs = _read_pairs(spark, data_dir)
    scorer = training.fit_scorer(
        pairs, resolve_output_folder(spark, out_dir), BoostedTrainer()
    )
    return _predictions(held_out(pairs), scorer)


def validation_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the scorer after each of ten training rounds to help choose an early stopping point."""
    output_folder = resolve_output_folder(spark, out_dir)
    results = training.validate_rounds(
        _read_pairs(spark, data_dir), output_folder, AdditiveTrainer(rounds=10)
    )
    return results.select(
        "round_no", "pair_no", "label", "prediction", "val_loss", "val_pearson"
    )


def fit_linear_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, interpretable linear scorer that directly minimises L1 loss."""
    return fit_linear(usable(_read_pairs(spark, data_dir), "train")).toDF(
        "n", "intercept", "word_weight", "trigram_weight", "length_weight", "train_l1"
    )


def tune_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a grid search over two model sizes and two learning rates, selecting the best scorer on dev."""
    results = experiments.tune_scorer(
        _read_pairs(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return results.select(
        "model_size", "rate", "pair_no", "label", "prediction", "dev_pearson", "best"
    )


def fold_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a 5-fold ensemble, returning out-of-fold predictions for train and ensemble predictions for other splits."""
    return experiments.fold_ensemble(
        _read_pairs(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def fit_pooled_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a regression head on a frozen encoder's mean-pooled hidden states."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    states = read_table(spark, data_dir, "sentence_states", spread=True)
    return training.fit_pooled_head(
        pairs, states, resolve_output_folder(spark, out_dir)
    )


def train_token_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = NetworkTrainer.shards,
) -> DataFrame:
    """Fine-tune the supplied token embeddings on the train split for three epochs, using `shards` parallel tasks."""
    network = TokenVectorModel.from_table(read_table(spark, data_dir, "wordpieces"))
    trainer = NetworkTrainer(
        network, epochs=3, batch_size=32, learning_rate=0.02, shards=shards
    )
    return training.fine_tune(
        _read_pairs(spark, data_dir), trainer, resolve_output_folder(spark, out_dir)
    ).token_vectors()


def train_with_one_optimizer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps_per_epoch: int = 8,
) -> DataFrame:
    """Fine-tune the token embeddings synchronously for three large-batch epochs, matching single-machine weights."""
    pairs = _read_pairs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    network = TokenVectorModel.from_table(read_table(spark, data_dir, "wordpieces"))
    batch_size = max(math.ceil(usable(pairs, "train").count() / steps_per_epoch), 1)
    trainer = SynchronousTrainer(
        network, epochs=3, batch_size=batch_size, learning_rate=0.01
    )
    embeddings = training.fine_tune(pairs, trainer, output_folder).token_vectors()
    n_steps = read_step_losses(CommitLog(spark, f"{output_folder}/scorer")).count()
    return embeddings.select("token_id", F.lit(n_steps).alias("n_steps"), "embedding")
