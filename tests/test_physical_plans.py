"""Check the physical plan properties that queries rely on to scale."""

import re

import pytest

from pairsim.operators import steps
from pairsim.operators.side_table import MAX_BROADCAST_BYTES_KEY
from pairsim.plans.catalog import get_all_queries
from pairsim.sources import tables


@pytest.fixture
def plan_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that captures a query's physical plan with input repartitioning disabled."""
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)

    def explain(name: str) -> str:
        get_all_queries()[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _plan_node_names(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "pair_features",
        "tokenize_pairs",
        "tokenize_whole_words",
        "mean_pool",
        "score_with_token_model",
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in _plan_node_names(plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "evaluation_job",
        "tokenize_whole_words",
        "train_loss_curve",
        "model_agreement",
        "scale_up_gains",
        "prediction_coverage",
        "fill_submission_by_id",
        "compare_pooling",
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_forced_broadcasts(
    plan_of, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(MAX_BROADCAST_BYTES_KEY, -1)
    assert not [
        node
        for node in _plan_node_names(plan_of(name))
        if re.search("Python|Pandas|Arrow|Cartesian|Broadcast", node)
    ]


@pytest.mark.parametrize("name", ["ordered_batches", "evaluation_job"])
def test_row_numbering_scans_input_once_for_rows_and_once_for_counts(plan_of, name):
    assert _plan_node_names(plan_of(name)).count("Scan") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("shuffle_epochs")
    assert "EqualTo(split,train)" in plan and "sentence_1" not in plan
    assert "sentence_1" not in plan_of("compare_models")


@pytest.mark.parametrize("name", ["worst_errors", "suggest_questions"])
def test_top_k_is_limited_before_the_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["batch_metrics", "train_loss_curve", "unbatch_predictions"]
)
def test_step_log_is_read_and_deduplicated_once(plan_of, monkeypatch, name):
    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df, purpose: df.explain("formatted")
        or original_materialize(df, purpose),
    )
    plans = plan_of(name)
    assert (
        plans.count("step_outputs.parquet")
        == plans.count("hashpartitioning(step_no")
        == 1
    )


@pytest.mark.parametrize("name", ["truncation_report", "token_length_quantiles"])
def test_both_sentences_are_tokenized_by_one_python_worker(plan_of, name):
    assert _plan_node_names(plan_of(name)).count("ArrowEvalPython") == 1
