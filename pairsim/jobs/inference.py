"""Batch inference jobs that score pairs and write a submission or a table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import TEXT_COLUMNS
from pairsim.guards import require_positive
from pairsim.jobs.pair_files import ingest_by_roles
from pairsim.models.store import load_scorer
from pairsim.models.text_columns import TextColumnsScorer
from pairsim.operators.pairs import filter_splits
from pairsim.operators.pooling import with_pooled_cosines, get_sentence_vectors
from pairsim.operators.scoring import Scorer, score_pairs
from pairsim.operators.submission import (
    fill_submission,
    index_predict_pairs,
    index_template_rows,
    round_scores,
    write_submission,
)
from pairsim.sources import files
from pairsim.sources.commits import CommitLog, TableCommitLog
from pairsim.sources.csv_records import FILE_COLUMNS, CsvFiles
from pairsim.sources.pair_files import (
    TEMPLATE_COLUMNS,
    PairColumns,
    parse_pairs,
    parse_template,
)
from pairsim.sources.scratch import materialize
from pairsim.sources.sinks import write_table

# An interrupted backlog run loses at most one partition of work.
MIN_PARTITIONS = 8
PAIRS_PER_PARTITION = 500_000_000


def run_inference(
    spark: SparkSession,
    scorer: Scorer | str,
    predict_path: str,
    template_path: str,
    out_dir: str,
    template_columns: Sequence[str] | None = TEMPLATE_COLUMNS,
    single_file: bool = False,
    columns: PairColumns = PairColumns(),
) -> DataFrame:
    """Score the predict CSV files, fill the template by row index, and write `out_dir/submission`.

    `scorer` is an expression, a model, or the path of a saved model. Invalid records keep their row index, get a
    null target, and are written to `out_dir/quarantine`. Nothing is written unless the record counts match.
    With `template_columns=None`, all template columns are passed through. `columns` names the columns of the
    predict files.
    """
    scorer = load_scorer(spark, scorer) if isinstance(scorer, str) else scorer
    csv_files = CsvFiles(spark, {"predict": predict_path, "template": template_path})
    template = parse_template(csv_files, template_columns)
    pairs = round_scores(
        score_pairs(parse_pairs(csv_files.records("predict"), columns), scorer)
    )

    target = F.when(F.isnull("fault"), F.col("target")).alias("target")
    scored = materialize(
        pairs.select(*FILE_COLUMNS, "record_no", "row_idx", "fault", "record", target),
        "scored",
    )
    submission = fill_submission(template, scored.select("row_idx", "target"))
    write_table(
        scored.filter(F.isnotnull("fault")).drop("target"), f"{out_dir}/quarantine"
    )
    write_submission(
        submission,
        f"{out_dir}/submission",
        submission.drop("row_idx").columns,
        single_file=single_file,
    )
    return submission


def predict_by_columns(
    spark: SparkSession,
    scorer: TextColumnsScorer | str,
    predict_path: str,
    template: DataFrame,
    out_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Like `run_inference`, for a scorer from `train_on_columns` or its path. Reads the columns saved with the scorer.

    `template` must have a `row_idx` (see `read_template`); its other columns are written to `out_dir/submission`.
    Returns the template rows with `target` and the unrounded `prediction`. Both are null for records quarantined in
    `out_dir/records`.
    """
    scorer = load_scorer(spark, scorer) if isinstance(scorer, str) else scorer
    column_roles = scorer.text_columns, [], scorer.dropped_columns
    records = ingest_by_roles(spark, {"predict": predict_path}, out_dir, *column_roles)
    valid_texts = records.select(
        "row_idx", F.when(F.isnull("fault"), F.col("texts")).alias("texts")
    )
    submission = fill_submission(
        template, round_scores(score_pairs(valid_texts, scorer)).drop("texts")
    )
    columns = submission.drop("row_idx", "prediction").columns
    write_submission(
        submission, f"{out_dir}/submission", columns, single_file=single_file
    )
    return submission


def submit_pairs(
    pairs: DataFrame, template: DataFrame, scorer: Scorer, out_dir: str
) -> DataFrame:
    """Score the predict split of `pairs`, fill the template table by row index, and write `out_dir/submission`."""
    scored = index_predict_pairs(
        round_scores(score_pairs(filter_splits(pairs, "predict"), scorer))
    )
    submission = fill_submission(
        index_template_rows(template), scored.select("row_idx", "pair_no", "target")
    )
    write_submission(submission, f"{out_dir}/submission")
    return submission


def score_backlog(
    pairs: DataFrame,
    scorer: Scorer,
    out_dir: str,
    n_parts: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Score all pairs one partition at a time, resuming any earlier run. Returns the scores committed so far.

    The first run snapshots the input, hash-partitioned by `pair_no` into `n_parts` partitions, by default sized for
    at most `PAIRS_PER_PARTITION` pairs each. Later partitions therefore never rescan the input, and a restart ignores
    pairs that arrived since. `stop_after` caps the partitions processed in this run, for jobs with a time limit.
    """
    spark = pairs.sparkSession
    inputs = pairs.select("pair_no", "split", *TEXT_COLUMNS)
    snapshot_log = CommitLog(spark, f"{out_dir}/backlog")
    if not snapshot_log.finished():
        n_parts = (
            max(MIN_PARTITIONS, math.ceil(inputs.count() / PAIRS_PER_PARTITION))
            if n_parts is None
            else n_parts
        )
        require_positive(n_parts=n_parts)
        partitioned = inputs.withColumn(
            "part", F.pmod(F.xxhash64("pair_no"), F.lit(n_parts))
        )
        with snapshot_log.attempt(0) as folder:
            partitioned.hint("rebalance", "part").write.partitionBy("part").parquet(
                folder
            )
    folder = snapshot_log.finished()[0]

    scores = TableCommitLog(
        spark,
        f"{out_dir}/scores",
        "pair_no BIGINT, split STRING, prediction DOUBLE, target DOUBLE",
    )
    partition_ids = {
        int(name.removeprefix("part="))
        for name in files.children(spark, folder)
        if name.startswith("part=")
    }
    for partition_id in sorted(partition_ids - scores.finished().keys())[:stop_after]:
        pending = spark.read.schema(inputs.schema).parquet(
            f"{folder}/part={partition_id}"
        )
        scores.write(
            partition_id, round_scores(score_pairs(pending, scorer)).drop(*TEXT_COLUMNS)
        )
    return scores.read()


def score_by_pooled_states(
    pairs: DataFrame, states: DataFrame, out_dir: str
) -> DataFrame:
    """Score pairs by the cosine similarity of their pooled vectors, where both sentences have an encoder state.

    Writes `vectors` (for reuse), `scores`, and `coverage`, which counts the pairs with a missing state per split.
    """
    vectors = write_table(get_sentence_vectors(states), f"{out_dir}/vectors")
    scored = with_pooled_cosines(pairs, vectors).select(
        "pair_no", "split", "cosine", "prediction", "encoded"
    )
    stored = write_table(scored, f"{out_dir}/scores", partition_by=["encoded"])
    coverage = stored.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if(~F.col("encoded")).alias("no_state")
    )
    write_table(coverage, f"{out_dir}/coverage")
    return stored.filter("encoded").drop("encoded")
