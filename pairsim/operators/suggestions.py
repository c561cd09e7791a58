"""Suggest similar sentences from given candidates or from all encoded sentences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import TEXT_COLUMNS
from pairsim.functions.text import has_words
from pairsim.operators.neighbours import (
    RECALL,
    find_exact_neighbours,
    nearest_neighbours,
)
from pairsim.operators.pooling import get_sentence_vectors
from pairsim.operators.scoring import Scorer, score_pairs
from pairsim.operators.selection import top_k

NUM_SUGGESTIONS = 5


def suggest_questions(
    pairs: DataFrame, scorer: Scorer, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the `k` highest-scoring distinct sentences paired with each `sentence_1`, excluding itself."""
    valid_pairs = pairs.filter(
        has_words("sentence_1")
        & has_words("sentence_2")
        & F.expr("sentence_1 != sentence_2")
    )
    candidates = valid_pairs.groupBy(*TEXT_COLUMNS).agg(
        F.min("pair_no").alias("pair_no")
    )
    top_candidates = top_k(
        score_pairs(candidates, scorer),
        ["sentence_1"],
        [F.desc("prediction"), "pair_no"],
        k,
    )
    return top_candidates.selectExpr(
        "sentence_1 AS question",
        "place",
        "sentence_2 AS candidate",
        "prediction AS score",
        "pair_no",
    )


def suggest_similar(
    states: DataFrame, k: int = NUM_SUGGESTIONS, recall: float = RECALL
) -> DataFrame:
    """Return the `k` nearest neighbours of each sentence's latest state, by cosine similarity of pooled vectors.

    With `recall=1` the search is exact, and ties are broken in favour of the older state.
    """
    vectors = get_sentence_vectors(states).withColumnRenamed("state_no", "id")
    neighbours = (
        find_exact_neighbours(vectors, k)
        if recall == 1
        else nearest_neighbours(vectors, k, recall)
    )
    return neighbours.selectExpr(
        "id AS state_no", "place", "neighbour AS suggested_state_no", "cosine"
    )
