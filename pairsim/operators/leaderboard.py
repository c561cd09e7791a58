"""Split the evaluation set into public and private leaderboards and score models on each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import SEED
from pairsim.functions.numbers import is_finite, round_score
from pairsim.operators.comparison import rank_models
from pairsim.operators.metrics import evaluate
from pairsim.operators.ordering import digest_order, with_row_index
from pairsim.operators.pairs import filter_splits
from pairsim.operators.predictions import get_latest_predictions
from pairsim.sources.scratch import materialize

PUBLIC_FRACTION = 0.5


def assign_boards(
    pairs_df: DataFrame, seed: int = SEED, public_fraction: float = PUBLIC_FRACTION
) -> DataFrame:
    """Add `draw_no` and `board` to each test pair, assigning an exact fraction to the public leaderboard.

    Pairs are ordered by the MD5 of "<seed>:<pair_no>", so the split is reproducible with any tool.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("pair_no").cast("string")))
    order = digest_order(pairs_df.sparkSession, digest, ["pair_no"])
    indexed_df = with_row_index(
        filter_splits(pairs_df, "test"),
        order,
        by=["split"],
        name="draw_no",
        total="n_drawn",
    )
    n_public = F.floor(F.col("n_drawn") * F.lit(public_fraction).cast("decimal(10, 9)"))
    board = F.when(F.col("draw_no") < n_public, "public").otherwise("private")
    return indexed_df.withColumn("board", board).drop("n_drawn")


def get_board_labels(
    pairs_df: DataFrame, seed: int = SEED, public_fraction: float = PUBLIC_FRACTION
) -> DataFrame:
    """Return `pair_no`, `board` and `label` for the test pairs with a finite label."""
    boards_df = assign_boards(pairs_df, seed, public_fraction)
    return boards_df.filter(is_finite("label")).select("pair_no", "board", "label")


def holdout_scores(
    scored_df: DataFrame,
    seed: int = SEED,
    public_fraction: float = PUBLIC_FRACTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute loss and correlation per leaderboard for test pairs that already have one `prediction` each."""
    return evaluate(
        assign_boards(scored_df, seed, public_fraction).filter(is_finite("label")),
        ["board", *by],
    )


def standings(
    log_df: DataFrame,
    pairs_df: DataFrame,
    seed: int = SEED,
    public_fraction: float = PUBLIC_FRACTION,
) -> DataFrame:
    """Rank every model on both leaderboards, with predictions rounded as they would be for submission."""
    labels_df = materialize(get_board_labels(pairs_df, seed, public_fraction), "boards")
    rounded_df = get_latest_predictions(log_df).withColumn(
        "prediction", round_score("prediction")
    )
    return rank_models(rounded_df.join(labels_df, "pair_no"), labels_df, "board")


def compute_shakeup(standings_df: DataFrame) -> DataFrame:
    """Pivot `standings` to one row per model, with its metrics on both leaderboards and the public-to-private change.

    A large drop indicates overfitting to the public leaderboard. Changes are null for a model missing from either one.
    """
    metric_exprs = [F.first(name).alias(name) for name in ("n", "pearson", "place")]
    pivoted_df = (
        standings_df.groupBy("model")
        .pivot("board", ["public", "private"])
        .agg(*metric_exprs)
    )
    return pivoted_df.fillna(0, ["public_n", "private_n"]).selectExpr(
        "*",
        "private_pearson - public_pearson AS pearson_change",
        "public_place - private_place AS places_gained",
    )
