from pathlib import Path

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from pairsim.functions.features import overlap_score
from pairsim.jobs import publishing
from pairsim.jobs.inference import run_inference, score_backlog, score_by_pooled_states
from pairsim.operators.comparison import model_agreement
from pairsim.operators.ensemble import ensemble
from pairsim.operators.scoring import score_pairs
from pairsim.operators.submission import (
    RowCountMismatchError,
    fill_by_id,
    fill_submission,
    find_template_mismatches,
    write_submission,
)
from pairsim.sources.tables import read_table
from tests.support import (
    NAN,
    at,
    make_input_df,
    pair,
    read_csv_folder,
    collect_sorted_rows,
)

TEMPLATE = [(30, "002", None), (10, "001", 9.0)]
PAIRS = [
    pair(7, "predict", "a", "a", id="002"),
    pair(8, "predict", None, "b", id="001"),
    pair(1, "dev", "a", "b"),
]
PREDICTION_LOG = [
    (1, "a", 7, 1.0, at(0)),
    (2, "b", 7, 4.0, at(0)),
    (3, "a", 8, 3.0, at(0)),
    (4, "a", 8, NAN, at(1)),
]
HEADER = {("id", "target")}


@pytest.fixture
def delivery(tmp_path) -> tuple[str, str]:
    # Synthetic test data; the second record is deliberately truncated.
    (tmp_path / "predict.csv").write_text(
        "id,sentence_1,sentence_2\n1,a b c,a\n2,a\n3,a,a\n"
    )
    (tmp_path / "template.csv").write_text(
        "id,target,note.x\n003,9,x\n002,9,\n001,9,z\n"
    )
    return str(tmp_path / "predict.csv"), str(tmp_path / "template.csv")


def test_inference_fills_by_position_and_quarantines_invalid_records(
    spark, delivery, out_dir
):
    run_inference(spark, overlap_score(), *delivery, out_dir)
    assert read_csv_folder(f"{out_dir}/submission") == (
        HEADER,
        [["003", "1.7"], ["002", ""], ["001", "5.0"]],
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "record_no", "fault"
    ) == [(1, "bad_fields")]


def test_row_count_mismatch_raises_before_writing_output(spark, delivery, out_dir):
    Path(delivery[1]).write_text("id,target\n1,0\n2,0\n")
    with pytest.raises(RowCountMismatchError, match="3 predictions .* 2 rows"):
        run_inference(spark, overlap_score(), *delivery, out_dir)
    tables = make_input_df(spark, "sentence_pairs", PAIRS), make_input_df(
        spark, "submission_template", TEMPLATE[:1]
    )
    with pytest.raises(RowCountMismatchError):
        publishing.submit_ensemble(
            make_input_df(spark, "model_predictions", PREDICTION_LOG),
            {"a": 1.0},
            *tables,
            out_dir,
        )
    assert not Path(out_dir).exists()


def test_part_files_sorted_by_name_preserve_template_order(spark, out_dir, setting):
    setting("spark.sql.adaptive.enabled", False)
    template = spark.range(3000).selectExpr(
        "id AS row_idx", "string(-id) AS id", "0 AS target"
    )
    write_submission(
        fill_submission(
            template, spark.range(3000).selectExpr("id AS row_idx", "id AS target")
        ),
        out_dir,
    )
    assert len(list(Path(out_dir).glob("*.csv"))) > 1
    assert read_csv_folder(out_dir) == (
        HEADER,
        [[str(-i), str(i)] for i in range(3000)],
    )


def test_fill_by_id_differs_from_fill_by_position_and_requires_unique_ids(spark):
    template = spark.createDataFrame(
        [(0, "b", 0.0), (1, "a", 0.0)], ["row_idx", "id", "target"]
    )
    scores = spark.createDataFrame(
        [(0, "a", 1.0), (1, "b", 2.0)], ["row_idx", "id", "target"]
    )
    assert collect_sorted_rows(fill_submission(template, scores.drop("id"))) == [
        (0, "b", 1.0),
        (1, "a", 2.0),
    ]
    assert collect_sorted_rows(fill_submission(template, scores, on="id")) == [
        (0, "b", 2.0),
        (1, "a", 1.0),
    ]
    with pytest.raises(ValueError, match="unique"):
        fill_submission(template, scores.union(scores), on="id")


def test_template_mismatches_report_missing_template_rows_and_pairs(spark):
    pairs = make_input_df(spark, "sentence_pairs", PAIRS)
    template = make_input_df(spark, "submission_template", TEMPLATE)
    assert collect_sorted_rows(
        find_template_mismatches(template.filter("slot_no = 30"), pairs)
    ) == [(1, None, "001", "no_template_row")]
    assert collect_sorted_rows(
        find_template_mismatches(template, pairs.filter("pair_no = 8"))
    ) == [(1, "002", None, "no_pair")]


def test_prediction_log_supports_many_models(spark):
    log = make_input_df(
        spark,
        "model_predictions",
        [(i, f"m{i:03d}", 7, float(i), at(0)) for i in range(501)],
    )
    filled = fill_by_id(
        make_input_df(spark, "submission_template", TEMPLATE),
        make_input_df(spark, "sentence_pairs", PAIRS),
        log,
    )
    assert collect_sorted_rows(filled, "slot_no", "model", "status", "target") == [
        *[(10, f"m{i:03d}", "no_prediction", None) for i in range(501)],
        *[(30, f"m{i:03d}", "ok", float(i)) for i in range(501)],
    ]
    agreement = model_agreement(log).filter(
        "n = 1 AND max_gap = int(substr(model_b, 2)) - int(substr(model_a, 2))"
    )
    assert agreement.count() == 501 * 500 // 2


def test_score_pairs_accepts_mllib_transformer(spark):
    scorer = SQLTransformer(
        statement="SELECT *, 1 AS helper, double(length(sentence_2)) AS prediction FROM __THIS__"
    )
    pairs = make_input_df(spark, "sentence_pairs", PAIRS)
    assert score_pairs(pairs, scorer).columns == [*pairs.columns, "prediction"]


@pytest.mark.parametrize("factor", [1.0, 1e-300, 8e307])
def test_ensemble_is_invariant_to_weight_scale(spark, factor):
    result = ensemble(
        make_input_df(spark, "model_predictions", PREDICTION_LOG),
        {"a": 2 * factor, "b": factor},
    )
    assert collect_sorted_rows(
        result, "pair_no", "plain_mean", "weighted_mean", "missing"
    ) == [
        (7, 2.5, pytest.approx(2.0), []),
        (8, None, None, ["a", "b"]),
    ]


def test_ensemble_jobs_report_missing_members(spark, out_dir):
    log = make_input_df(spark, "model_predictions", PREDICTION_LOG[:2])
    weights = {"a": 2.0, "b": 1.0, "c": 1.0}
    tables = make_input_df(spark, "sentence_pairs", PAIRS), make_input_df(
        spark, "submission_template", TEMPLATE
    )
    publishing.submit_ensemble(log, weights, *tables, out_dir)
    assert read_csv_folder(f"{out_dir}/submission") == (
        HEADER,
        [["001", "2.0"], ["002", ""]],
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/gaps")) == [
        (7, "c"),
        (8, "a"),
        (8, "b"),
        (8, "c"),
    ]

    assert collect_sorted_rows(publishing.publish_ensemble(log, weights, out_dir)) == []
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/ensemble/complete=false"), "pair_no", "missing"
    ) == [(7, ["c"])]


def test_incomplete_run_is_reported_and_its_previous_submission_is_removed(
    spark, out_dir
):
    template = make_input_df(spark, "submission_template", TEMPLATE)
    steps = [(1, 1, "predict", 0, [0.25, 2.45], None, at(0))] * 2
    steps += [(step_no, 2, "predict", 0, [1.0], None, at(0)) for step_no in (2, 3)]
    publishing.submit_runs(
        make_input_df(spark, "step_outputs", steps), template, out_dir
    )
    assert read_csv_folder(f"{out_dir}/submissions/run_id=2") == (
        HEADER,
        [["001", "1.0"], ["002", "1.0"]],
    )

    publishing.submit_runs(
        make_input_df(spark, "step_outputs", steps[:-1]), template, out_dir
    )
    assert read_csv_folder(f"{out_dir}/submissions/run_id=1") == (
        HEADER,
        [["001", "0.2"], ["002", "2.5"]],
    )
    assert not Path(f"{out_dir}/submissions/run_id=2").exists()
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/refused_runs")) == [
        (2, 1, 2)
    ]

    publishing.submit_run_average(
        make_input_df(spark, "step_outputs", steps[-1:]), template, out_dir
    )
    assert read_csv_folder(f"{out_dir}/submission") == (
        HEADER,
        [["001", ""], ["002", ""]],
    )


def test_backlog_scoring_resumes_after_crash_and_skips_completed_partitions(
    spark, tiny_dir, out_dir
):
    pairs = read_table(spark, tiny_dir, "sentence_pairs").coalesce(1)
    first_run_rows = collect_sorted_rows(
        score_backlog(pairs, F.lit(1.0), out_dir, n_parts=4, stop_after=2)
    )
    assert 0.4 < len(first_run_rows) / pairs.count() < 0.6

    with pytest.raises(Exception, match="power cut"):
        score_backlog(
            pairs,
            F.when(F.col("pair_no") % 7 == 0, F.raise_error("power cut")).otherwise(
                9.0
            ),
            out_dir,
        )
    assert (
        collect_sorted_rows(score_backlog(pairs, F.lit(9.0), out_dir, stop_after=0))
        == first_run_rows
    )

    final_scores = score_backlog(pairs, F.lit(2.0), out_dir)
    assert collect_sorted_rows(final_scores, "pair_no") == collect_sorted_rows(
        pairs, "pair_no"
    )
    assert collect_sorted_rows(final_scores.filter("prediction != 2")) == first_run_rows
    assert collect_sorted_rows(
        score_backlog(pairs, F.lit(9.0), out_dir)
    ) == collect_sorted_rows(final_scores)


def test_pooled_scoring_writes_vectors_and_reports_coverage(spark, out_dir):
    states = [
        (1, "a", [1], [[1.0, 0.0]]),
        (2, "b", [1], [[1.0, 0.0]]),
        (3, "b", [0], [[1.0, 0.0]]),
    ]
    tables = make_input_df(spark, "sentence_pairs", PAIRS), make_input_df(
        spark, "sentence_states", states
    )
    scores = score_by_pooled_states(*tables, out_dir)
    assert collect_sorted_rows(scores) == [
        (1, "dev", None, None),
        (7, "predict", 1.0, 5.0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/vectors")) == [
        ("a", 1, [1.0, 0.0]),
        ("b", 3, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/coverage")) == [
        ("dev", 1, 0),
        ("predict", 2, 1),
    ]
