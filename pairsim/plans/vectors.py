"""Queries for embedding pooling and sentence similarity search."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.functions.features import overlap_score
from pairsim.jobs.inference import score_by_pooled_states
from pairsim.models.token_vectors import TokenVectorModel
from pairsim.operators import pooling, suggestions
from pairsim.operators.scoring import score_pairs
from pairsim.sources.scratch import resolve_output_folder
from pairsim.sources.tables import read_table


def _read_sentence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_states", spread=True)


def mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each encoder state's token vectors, ignoring padding."""
    return pooling.mean_pool(_read_sentence_states(spark, data_dir)).select(
        "state_no", "n_tokens", "pooled"
    )


def pooled_cosine_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score pairs by the cosine similarity of their mean-pooled encoder states."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    return score_by_pooled_states(
        pairs,
        _read_sentence_states(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def compare_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare masked mean, unmasked mean and first-token pooling by correlation with the labels."""
    return pooling.compare_pooling(
        read_table(spark, data_dir, "sentence_pairs"),
        _read_sentence_states(spark, data_dir),
    )


def score_with_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair with the supplied token embeddings, using mean pooling and cosine similarity."""
    model = TokenVectorModel.from_table(read_table(spark, data_dir, "wordpieces"))
    pairs = read_table(spark, data_dir, "sentence_pairs", spread=True)
    return score_pairs(pairs, model).select("pair_no", "split", "prediction")


def suggest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each question's paired candidates by word overlap and return the top five."""
    return suggestions.suggest_questions(
        read_table(spark, data_dir, "sentence_pairs"), overlap_score()
    )


def suggest_from_pooled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each encoded sentence, without predefined candidates."""
    return suggestions.suggest_similar(_read_sentence_states(spark, data_dir))


def exact_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each encoded sentence, for use cases that require full recall."""
    return suggestions.suggest_similar(_read_sentence_states(spark, data_dir), recall=1)
