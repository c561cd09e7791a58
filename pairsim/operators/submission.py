"""Fill a submission template by row index or by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.functions.columns import quote_column_names
from pairsim.functions.numbers import finite_or_null, round_score
from pairsim.guards import require_unique
from pairsim.operators.lookup import SALTS_PER_TASK, detect_hot_keys, lookup_join
from pairsim.operators.ordering import with_row_index
from pairsim.operators.pairs import filter_splits
from pairsim.operators.predictions import get_latest_predictions
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize
from pairsim.sources.sinks import write_ordered_csv


class RowCountMismatchError(ValueError):
    """Raised when a template row or prediction is unmatched, which could assign scores to the wrong rows."""

    def __init__(self, n_template_rows: int, n_predictions: int):
        super().__init__(
            f"{n_predictions} predictions do not line up with the {n_template_rows} rows of the template"
        )


def round_scores(df: DataFrame, digits: int = 1, col: str = "prediction") -> DataFrame:
    """Add `target`: the score rounded for submission, or null if it is not finite."""
    return df.withColumn("target", round_score(finite_or_null(col), digits))


def index_template_rows(template: DataFrame) -> DataFrame:
    return with_row_index(template, "slot_no")


def index_predict_pairs(pairs: DataFrame) -> DataFrame:
    return with_row_index(filter_splits(pairs, "predict"), "pair_no", by=["split"])


def fill_submission(
    template: DataFrame, predictions: DataFrame, on: str = "row_idx"
) -> DataFrame:
    """Join predictions to the template by row index, ignoring ids, or by unique id with `on="id"`.

    Prediction columns, including `target`, replace matching template columns or are appended. Raises
    `RowCountMismatchError` if any row is unmatched. The result is materialized to avoid recomputing the join.
    """
    if on != "row_idx":
        predictions = predictions.drop("row_idx")
        for df in (template, predictions):
            require_unique(df, on)
    prediction_cols = [name for name in predictions.columns if name != on]
    template_rows = template.drop(*prediction_cols).withColumn("_slot", F.lit(True))
    joined = materialize(
        template_rows.join(predictions.withColumn("_score", F.lit(True)), on, "full"),
        "filled",
    )
    n_rows, n_template_rows, n_predictions = joined.agg(
        F.count("*"), F.count("_slot"), F.count("_score")
    ).first()
    if not n_rows == n_template_rows == n_predictions:
        raise RowCountMismatchError(n_template_rows, n_predictions)
    return joined.select(
        quote_column_names(dict.fromkeys([*template.columns, *prediction_cols]))
    )


def write_submission(
    submission: DataFrame,
    path: str,
    columns: Sequence[str] = ("id", "target"),
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write a submission as CSV in `row_idx` order, without an index column, overwriting existing output."""
    write_ordered_csv(submission, path, columns, "row_idx", partition_by, single_file)


def find_template_mismatches(template: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the row indexes where the template and predict pair ids do not match, with the reason in `problem`."""
    template_rows = index_template_rows(template).select(
        "row_idx", "slot_no", F.col("id").alias("template_id")
    )
    predict_pairs = index_predict_pairs(pairs).select(
        "row_idx", "pair_no", F.col("id").alias("pair_id")
    )
    mismatches = template_rows.join(predict_pairs, "row_idx", "full").filter(
        "(template_id = pair_id) IS NOT TRUE"
    )
    pair_id_counts = filter_splits(pairs, "predict").groupBy("id").count()
    joined = lookup_join(
        mismatches,
        pair_id_counts,
        {"n_pairs": "template_id"},
        "row_idx",
        hot=detect_hot_keys(template, ["id"]),
    )
    problem = (
        F.when(F.isnull("slot_no"), "no_template_row")
        .when(F.isnull("pair_no"), "no_pair")
        .when(F.isnull("template_id") | F.isnull("pair_id"), "null_id")
        .when(F.isnotnull("n_pairs"), "moved")
        .otherwise("unknown_id")
    )
    return joined.select("row_idx", "template_id", "pair_id", problem.alias("problem"))


def fill_by_id(template: DataFrame, pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Fill the template for each logged model by joining on id, with a `status` that explains any null target."""
    predict_pairs = filter_splits(pairs, "predict").select("id", "pair_no")
    grouped_by_id = predict_pairs.unionByName(
        template.select("id", "slot_no"), allowMissingColumns=True
    ).groupBy("id")
    id_stats = F.expr(
        "struct(count(pair_no) AS n_pairs, count(slot_no) AS n_slots, min(pair_no) AS pair_no)"
    )
    template_rows = lookup_join(
        template.select("slot_no", "id"),
        grouped_by_id.agg(id_stats),
        {"uses": "id"},
        "slot_no",
    )
    problem = F.when(F.isnull("uses.pair_no"), "no_pair").when(
        F.greatest("uses.n_pairs", "uses.n_slots") > 1, "ambiguous"
    )
    # Unmatched and ambiguous rows use their own `slot_no` as the join key to avoid skew.
    join_key = F.when(F.isnull(problem), F.col("uses.pair_no")).otherwise(
        F.col("slot_no")
    )

    # Salted cross join of rows and models: hash the rows into blocks and replicate only the model names to each.
    n_blocks = SALTS_PER_TASK * get_shuffle_partitions(log.sparkSession)
    models = (
        log.select("model")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    )
    prediction = F.when(F.isnull("problem"), F.col("prediction"))
    status = F.coalesce(
        "problem", F.when(F.isnull(prediction), "no_prediction").otherwise("ok")
    )
    return (
        template_rows.withColumns(
            {
                "problem": problem,
                "pair_no": join_key,
                "block": F.pmod(F.hash("slot_no"), F.lit(n_blocks)),
            }
        )
        .join(models, "block")
        .join(get_latest_predictions(log), ["model", "pair_no"], "left")
        .select(
            "model",
            "slot_no",
            "id",
            status.alias("status"),
            round_score(prediction).alias("target"),
        )
    )
