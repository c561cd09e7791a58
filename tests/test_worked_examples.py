"""Test queries on small synthetic inputs against hand-calculated results."""

import hashlib
from math import sqrt

import pytest

from pairsim.plans.catalog import get_all_queries
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    pair,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        get_all_queries()[query_name](spark, write_tables(tmp_path, **tables))
    )


def make_prediction_log(**predictions: dict[int, float]) -> list[tuple]:
    records = [
        (model, pair_no, score)
        for model, model_scores in predictions.items()
        for pair_no, score in model_scores.items()
    ]
    return [(i, *record, at(1)) for i, record in enumerate(records)]


def sort_by_seeded_hash(pair_nos) -> list[int]:
    return sorted(
        pair_nos, key=lambda pair_no: hashlib.md5(f"42:{pair_no}".encode()).hexdigest()
    )


VECTORS = {
    "[CLS]": [],
    "[PAD]": [],
    "[SEP]": [],
    "[UNK]": [],
    "cat": [1.0],
    "dog": [0.0, 1.0],
    "##s": [-1.0],
}
WORDPIECES = [
    (token_id, token, (vector + [0.0] * 16)[:16])
    for token_id, (token, vector) in enumerate(VECTORS.items())
]

EVALUATION_PAIRS = [
    *[pair(pair_no, "dev", "a", None, float(pair_no)) for pair_no in (1, 2, 3)],
    pair(4, "dev", "a", "b", NAN),
    pair(5, "test", "a", "b", 6.0),
    pair(6, "predict", "a", "b"),
    pair(7, "train", "a", "b", 1.0),
]
PREDICTION_LOG = [
    *make_prediction_log(
        exact={1: 1.0, 2: 2.0, 3: 3.0, 5: 4.0, 7: 0.0, 99: 0.0},
        twin={1: 1.0, 2: 2.0, 3: 3.0},
        wide={1: 2.0, 2: 4.0, 3: 6.0},
        mixed={1: 1.0, 2: 3.0, 3: 2.0, 4: 9.0},
        spoilt={1: 1.0, 2: 4.0, 3: 4.0},
    ),
    # A duplicated, late-arriving stale score, and a NaN that supersedes a valid score with the same timestamp.
    *[(100, "exact", 1, 9.0, at(0))] * 2,
    (101, "spoilt", 1, NAN, at(1)),
]
MODEL_CARDS = [
    ("mixed", 10, 1.0),
    ("wide", 10, 0.0),
    ("exact", 30, 3.0),
    ("spoilt", 40, None),
    ("idle", 50, -1.0),
]
MODEL_TABLES = {
    "sentence_pairs": EVALUATION_PAIRS,
    "model_predictions": PREDICTION_LOG,
    "model_cards": MODEL_CARDS,
}

TRANSLATION_TABLES = {
    "sentence_pairs": [
        pair(1, "train", "a b", "d", 1.0),
        pair(2, "train", "d", None, NAN),
        pair(3, "train", "e", "f", 2.0),
        pair(4, "train", "g", " ", 3.0),
        pair(5, "train", "A b", "f", 0.0),
        pair(6, "dev", "h", "d", 1.0),
    ],
    "translations": [
        (1, "ko", "en", "a b", "old"),
        (2, "ko", "en", "a b", "A B"),
        (3, "ko", "en", "a b", " "),
        *[(4, "en", "ko", "A B", "a c")] * 2,
        (5, "ko", "en", "d", "D"),
        *[(6, "en", "ko", "D", None)] * 2,
        (7, "en", "ko", "D", ""),
        (8, "ko", "en", "e", "E"),
        (9, "en", "ko", "E", "e "),
        (10, "ko", "en", "f", None),
        (11, "ko", "en", "g", "G"),
        (12, "en", "ko", "G", "z"),
        (13, "ko", "ja", "d", "D"),
        (14, "ja", "ko", "D", "d"),
    ],
}


def test_validate_pair_files_counts_only_first_error_per_record(run):
    header = "id,sentence_1,sentence_2,label"
    files = {
        ("a.csv", "train"): [
            header,
            "1,a,b,1.5",
            "",
            '2,"x',
            'y", ,',
            "3,,b",
            "4,,b,NaN",
            "5,NA,b,1e3",
            "1,a,b,1.5",
        ],
        ("b.csv", "dev"): ["id,sentence_1,Label", "1"],
        ("c.csv", "predict"): [header, "1,a,b,NaN"],
        ("d.csv", "test"): [header],
        ("e.csv", "template"): ["id,target", "1,0"],
    }
    lines = [
        (*file_key, line)
        for file_key, file_lines in files.items()
        for line in file_lines
    ]
    assert run(
        "validate_pair_files",
        csv_lines=[(line_no, *line) for line_no, line in enumerate(lines)],
    ) == [
        ("a.csv", "train", True, 6, 0, 1, 1, 1, 3),
        ("b.csv", "dev", False, 1, 1, 0, 0, 0, 0),
        ("c.csv", "predict", True, 1, 0, 0, 0, 0, 1),
        ("d.csv", "test", True, 0, 0, 0, 0, 0, 0),
    ]


def test_split_counts(run):
    rows = [pair(i, "train", "a", "", 1.0) for i in range(16)]
    rows += [
        pair(20, "train", "a", "b", NAN),
        pair(21, "train", None, "b", 1.0),
        pair(22, "dev", "a", None, 1.0),
    ]
    rows += [pair(i, "predict", "a", "b", 1.0) for i in range(30, 46)]
    assert run("split_counts", sentence_pairs=rows) == [
        ("dev", 1, 0, 0, 0, 0),
        ("predict", 16, 16, 0, 1, 16),
        ("train", 18, 17, 16, 2, 1),
    ]


def test_label_distribution(run):
    labels = [-0.5, 0.0, 0.5, 4.999, 5.0, 5.5, INF, None]
    rows = [pair(i, "train", None, "b", label) for i, label in enumerate(labels)]
    rows += [pair(9, "predict", "a", "b", 1.0)]
    assert run("label_distribution", sentence_pairs=rows) == [
        ("train", "0", 2, 0.25, 0.25),
        ("train", "4", 1, 0.125, 4.999),
        ("train", "5", 1, 0.125, 5.0),
        ("train", "above", 1, 0.125, 5.5),
        ("train", "below", 1, 0.125, -0.5),
        ("train", "missing", 2, 0.25, None),
    ]


def test_truncation_at_second_sentence_boundary(run):
    word_counts = [(60, 1), (60, 2), (61, 1), (70, 0)]
    rows = [
        pair(i, "dev", "cat " * first_len, "dog " * second_len)
        for i, (first_len, second_len) in enumerate(word_counts)
    ]
    assert run("truncation_report", sentence_pairs=rows, wordpieces=WORDPIECES) == [
        ("dev", 64, 4, 3, 1, 11, 0),
        ("dev", 160, 4, 0, 0, 0, 373),
        ("dev", 512, 4, 0, 0, 0, 1781),
    ]


def test_unknown_words(run):
    max_length_word = "cat" + "s" * 97
    too_long_word = "cat" + "s" * 98
    rows = [
        pair(1, "train", "Cat cats Cat!", "Cat [UNK]"),
        pair(2, "test", None, f"catx Cat {max_length_word} {too_long_word}"),
    ]
    assert run("unknown_words", sentence_pairs=rows, wordpieces=WORDPIECES) == [
        ("!", 1, 1, False),
        ("Cat", 4, 2, False),
        (too_long_word, 1, 1, True),
        ("catx", 1, 1, False),
    ]


def test_ordered_batches_assign_contiguous_indices_per_split(run):
    rows = [pair(5000 * i, "train", None, None) for i in range(17)][::-1] + [
        pair(7, "dev", "a", "b")
    ]
    batches = run("ordered_batches", sentence_pairs=rows)
    assert batches[:3] == [
        (0, "train", 0, 0, 0, 16),
        (7, "dev", 0, 0, 0, 1),
        (5000, "train", 1, 0, 1, 16),
    ]
    assert batches[16:] == [
        (75_000, "train", 15, 0, 15, 16),
        (80_000, "train", 16, 1, 0, 1),
    ]


def test_collated_batches(run):
    rows = [
        pair(9, "dev", "cat", "dogs", NAN),
        pair(2, "dev", "dog", "", 1.5),
        pair(5, "dev", None, "cat", 1.0),
    ]
    rows += [pair(1, "train", "cat", "dog", 1.0)]
    rows += [pair(i, "predict", "cat " * 200, "dog", 3.0) for i in range(20, 37)]
    truncated_ids = [0, *[4] * 158, 2]
    assert run("collate_batches", sentence_pairs=rows, wordpieces=WORDPIECES) == [
        (
            "dev",
            0,
            [2, 9],
            [[0, 5, 2, 2, *[1] * 156], [0, 4, 2, 5, 6, 2, *[1] * 154]],
            [1.5, None],
        ),
        ("predict", 0, list(range(20, 36)), [truncated_ids] * 16, None),
        ("predict", 1, [36], [truncated_ids], None),
    ]


def test_unbatched_row_indices_are_contiguous_across_partial_batches(run):
    steps = [
        (9, 1, "dev", 0, [3.0, 4.0], [INF, 1.0], at(0)),
        *[(2, 1, "dev", 0, [NAN], [2.0], at(5))] * 2,
    ]
    steps += [
        (5, 1, "dev", 1, [5.0], [0.0], at(0)),
        (6, 1, "predict", 0, [6.0], None, at(0)),
    ]
    assert run("unbatch_predictions", step_outputs=steps) == [
        (1, "dev", 0, 0, 2, None, 2.0),
        (1, "dev", 0, 1, 9, 3.0, None),
        (1, "dev", 0, 2, 9, 4.0, 1.0),
        (1, "dev", 1, 0, 5, 5.0, 0.0),
        (1, "predict", 0, 0, 6, 6.0, None),
    ]


def test_train_loss_uses_50_step_moving_average_across_epochs(run):
    steps = [
        (100, 1, "train", 0, [9.0, 9.0, NAN], [0.0] * 3, at(0)),
        (101, 1, "train", 0, [NAN], [0.0], at(0)),
    ] * 2
    steps += [
        (i, 1, "train", int(i < 100), [1.0], [0.0], at(0))
        for i in [*range(102, 130), *range(21)]
    ]
    curve = run(
        "train_loss_curve",
        step_outputs=[*steps, (200, 1, "dev", 0, [7.0], [0.0], at(0))],
    )
    assert_rows(
        [*curve[:2], curve[30], *curve[49:]],
        [
            (1, 0, 0, 9.0, 9.0, 3),
            (1, 1, 0, None, 9.0, 4),
            (1, 30, 1, 1.0, 47 / 31, 33),
            (1, 49, 1, 1.0, 66 / 50, 52),
            (1, 50, 1, 1.0, 1.0, 53),
        ],
    )


def test_runs_are_ranked_by_earliest_best_dev_epoch(run):
    steps = [
        (1, "dev", 0, [1.0, 3.0, 2.0], [1.0, 2.0, 3.0]),
        (1, "dev", 1, [1.0, 2.0], [1.0, 2.0]),
        (1, "dev", 1, [3.0, NAN], [3.0, 0.0]),
        (1, "dev", 2, [2.0, 4.0, 6.0], [1.0, 2.0, 3.0]),
        (1, "test", 0, [3.0], [1.0]),
        (1, "test", 1, [1.0], [3.0]),
        (2, "dev", 0, [2.0, 3.0, 4.0], [1.0, 2.0, 3.0]),
        (2, "test", 0, [1.0, 2.0], [1.0, 2.0]),
        (0, "dev", 0, [1.0, 1.0], [1.0, 2.0]),
        (9, "dev", 0, [1.0, 2.0], [1.0, 2.0]),
    ]
    runs = [(run_id, "m", 16, 3, True, 0.1) for run_id in range(4)]
    ranked_runs = run(
        "rank_runs",
        training_runs=runs,
        step_outputs=[(i, *step, at(0)) for i, step in enumerate(steps)],
    )
    assert_rows(
        ranked_runs,
        [
            (0, "m", 16, 0.1, None, None, None, None, 3),
            (1, "m", 16, 0.1, 1, 1.0, 0.0, -1.0, 1),
            (2, "m", 16, 0.1, 0, 1.0, 1.0, 1.0, 2),
            (3, "m", 16, 0.1, None, None, None, None, 4),
        ],
    )


def test_evaluation_weights_partial_last_batch_by_size(run):
    rows = [pair(i, "train", "a", "ab"[i % 2], 5.0 - 5 * (i % 2)) for i in range(16)]
    rows += [
        pair(-1, "train", None, "a", 1.0),
        pair(16, "train", "a", "a", 2.0),
        pair(17, "train", "a", "b", 3.0),
    ]
    rows += [pair(20, "dev", "", " ", 1.0), pair(21, "test", "a", "a", NAN)]
    assert_rows(
        run("evaluation_job", sentence_pairs=rows),
        [
            ("dev", 1, 1.0, None, None, 1),
            ("train", 18, 6 / 18, 97.5 / sqrt(112.5 * 100.5), (16 - 2) / 18, 0),
        ],
    )


def test_tied_models_share_rank_and_failed_rescoring_counts_as_missing(run):
    assert_rows(
        run("compare_models", **MODEL_TABLES),
        [
            ("exact", "dev", 3, 0, 0.0, 1.0, 1),
            ("exact", "test", 1, 0, 2.0, None, 1),
            ("mixed", "dev", 3, 0, 2 / 3, 0.5, 4),
            ("spoilt", "dev", 2, 1, 1.5, None, 5),
            ("twin", "dev", 3, 0, 0.0, 1.0, 1),
            ("wide", "dev", 3, 0, 2.0, 1.0, 3),
        ],
    )


def test_only_strictly_larger_models_are_compared_on_shared_pairs(run):
    assert_rows(
        run("scale_up_gains", **MODEL_TABLES),
        [
            ("exact", "spoilt", 10, 2, 0.0, 1.5, 1.0, None, 0, 2),
            ("mixed", "exact", 20, 3, 2 / 3, 0.0, 0.5, 1.0, 2, 0),
            ("mixed", "spoilt", 30, 2, 1.0, 1.5, -1.0, None, 0, 1),
            ("wide", "exact", 20, 3, 2.0, 0.0, 1.0, 1.0, 3, 0),
            ("wide", "spoilt", 30, 2, 2.5, 1.5, 1.0, None, 1, 0),
        ],
    )


def test_error_slices_distinguish_null_source_from_totals(run):
    rows = [
        pair(1, "dev", "", "", -1.0, source="a"),
        pair(2, "dev", "", "", 0.5, source="a"),
    ]
    rows += [pair(3, "dev", "", "", 5.0)]
    low_band_metrics = (2, 1.0, 0.75, -0.25, 1.0)
    high_band_metrics = (1, 1.0, 6.0, 5.0, None)
    assert_rows(
        run(
            "error_slices",
            sentence_pairs=rows,
            model_predictions=make_prediction_log(m={1: 0.0, 2: 1.5, 3: 6.0}),
        ),
        [
            ("m", "all", None, None, 3, 1.0, 2.5, 1.5, 1.0),
            ("m", "band", None, 0, *low_band_metrics),
            ("m", "band", None, 4, *high_band_metrics),
            ("m", "source", None, None, *high_band_metrics),
            ("m", "source", "a", None, *low_band_metrics),
            ("m", "source_band", None, 4, *high_band_metrics),
            ("m", "source_band", "a", 0, *low_band_metrics),
        ],
    )


def test_top_20_errors_break_ties_by_pair_no(run):
    rows = [pair(i, "dev", "a", None, 0.0) for i in range(22)]
    top_errors = run(
        "worst_errors",
        sentence_pairs=rows,
        model_predictions=make_prediction_log(m={i: -(i // 2) for i in range(22)}),
    )
    assert top_errors[0] == ("m", 1, 20, "a", None, 0.0, -10.0, 10.0)
    assert [row[2] for row in top_errors] == [
        20,
        21,
        18,
        19,
        16,
        17,
        14,
        15,
        12,
        13,
        10,
        11,
        8,
        9,
        6,
        7,
        4,
        5,
        2,
        3,
    ]


def test_mean_batch_pearson_depends_on_row_order_and_batch_size(run):
    rows = [
        pair(i, "dev", "a", "b", label)
        for i, label in enumerate([2.0, 1.0, *[0.0] * 16])
    ]
    prediction_log = make_prediction_log(m=dict(enumerate([1.0, 2.0, *[0.0] * 16])))
    assert_rows(
        run("batch_pearson_gap", sentence_pairs=rows, model_predictions=prediction_log),
        [
            ("m", "file", 16, 2, 1, 55 / 71, 7 / 9),
            ("m", "file", 64, 1, 0, 7 / 9, 7 / 9),
            ("m", "label", 16, 2, 1, -1.0, 7 / 9),
            ("m", "label", 64, 1, 0, 7 / 9, 7 / 9),
        ],
    )


def test_rank_correlation_uses_average_rank_for_ties(run):
    rows = [pair(i, "test", "a", "b", float(i)) for i in range(4)]
    prediction_log = make_prediction_log(
        flat={0: 1.0, 1: 1.0}, steep={0: 1.0, 1: 1.0, 2: 2.0, 3: 100.0}
    )
    assert_rows(
        run("rank_correlation", sentence_pairs=rows, model_predictions=prediction_log),
        [("flat", "test", 2, None), ("steep", "test", 4, sqrt(0.9))],
    )


def test_baseline_holdout_scores_with_odd_sized_test_set(run):
    examples = [
        ("a", "a", 4.0),
        ("a", "b", 1.0),
        ("a b", "a", 2.0),
        ("a", "a", NAN),
        (None, "a", 1.0),
    ]
    rows = [
        pair(pair_no, "test", *example)
        for pair_no, example in zip(sort_by_seeded_hash(range(5)), examples)
    ]
    assert_rows(
        run("holdout_scores", sentence_pairs=rows),
        [("private", 1, 0.5, None), ("public", 2, 1.0, 1.0)],
    )


def test_model_overfit_to_public_leaderboard_drops_in_private_rank(run):
    pair_nos = sort_by_seeded_hash(range(4))
    rows = [
        pair(pair_no, "test", "a", "b", label)
        for pair_no, label in zip(pair_nos, [1.0, 2.0, 1.0, 2.0])
    ]
    scores = {
        "tuned": [1.0, 2.0, 2.0, 1.0],
        "steady": [2.0, 3.0, 2.0, 3.0],
        "gone": [1.0, 1.03125],
    }
    prediction_log = make_prediction_log(
        **{
            model: dict(zip(pair_nos, model_scores))
            for model, model_scores in scores.items()
        }
    )
    assert_rows(
        run(
            "leaderboard_shakeup", sentence_pairs=rows, model_predictions=prediction_log
        ),
        [
            ("gone", 2, None, 3, 0, None, None, None, None),
            ("steady", 2, 1.0, 2, 2, 1.0, 1, 0.0, 1),
            ("tuned", 2, 1.0, 1, 2, -1.0, 2, -2.0, -1),
        ],
    )


def test_fill_submission_assigns_first_matching_status(run):
    ids = ["01", "02", "03", "03", "05", None, "07"]
    rows = [
        pair(i, "predict", "a", "b", id=pair_id) for i, pair_id in enumerate(ids)
    ] + [pair(8, "dev", "a", "b", id="08")]
    expected_rows = [
        ("01", "ok", 0.2),
        ("1", "no_pair", None),
        ("02", "no_prediction", None),
        ("03", "ambiguous", None),
        *[("05", "ambiguous", None)] * 2,
        (None, "no_pair", None),
        *[("08", "no_pair", None)] * 2,
        ("07", "ok", 7.8),
    ]
    prediction_log = [
        *make_prediction_log(m={0: 0.25, 1: 1.0, 2: 1.0, 5: 1.0, 6: 7.75, 8: 1.0}),
        (99, "m", 1, INF, at(2)),
    ]
    template = [(i, row[0], 9.0) for i, row in enumerate(expected_rows)]
    submission = run(
        "fill_submission_by_id",
        sentence_pairs=rows,
        submission_template=template,
        model_predictions=prediction_log,
    )
    assert submission == [("m", i, *row) for i, row in enumerate(expected_rows)]


def test_prediction_coverage(run):
    assert run("prediction_coverage", **MODEL_TABLES) == [
        ("exact", True, 4, 0, 2, 2, 1, 1),
        ("idle", True, 0, 0, 6, 0, 0, 0),
        ("mixed", True, 4, 0, 2, 0, 0, 0),
        ("spoilt", True, 2, 1, 3, 0, 1, 0),
        ("twin", False, 3, 0, 3, 0, 0, 0),
        ("wide", True, 3, 0, 3, 0, 0, 0),
    ]


def test_model_agreement(run):
    assert_rows(
        run(
            "model_agreement",
            model_predictions=[
                row for row in PREDICTION_LOG if row[1] in ("exact", "mixed", "spoilt")
            ],
        ),
        [
            ("exact", "mixed", 3, 0.5, 2 / 3, 1.0),
            ("exact", "spoilt", 2, None, 1.5, 2.0),
            ("mixed", "spoilt", 2, None, 1.5, 2.0),
        ],
    )


def test_leave_one_out_ensemble_ablation(run):
    ensemble_metrics = (3, 0.5 / 3, 1.75 / sqrt(1.625 * 2))
    assert_rows(
        run("ensemble_ablation", **MODEL_TABLES),
        [
            ("exact", *ensemble_metrics, 2 / 3, 0.5),
            ("mixed", *ensemble_metrics, 0.0, 1.0),
        ],
    )


def test_compare_pooling_uses_only_pairs_scored_by_all_strategies(run):
    states = [
        (1, "x", [1], [[5.0, 5.0]]),
        (2, "x", [0, 1], [[1.0, 0.0], [0.0, 1.0]]),
        (3, "y", [1], [[1.0, 0.0]]),
    ]
    states += [(4, "z", [1, 0], [[1.0, 0.0], [-1.0, 0.0]])]
    examples = [
        ("x", "x", 5.0),
        ("x", "y", 1.0),
        ("y", "z", 3.0),
        ("x", "y", NAN),
        ("x", "X", 2.0),
    ]
    rows = [pair(i, "dev", *example) for i, example in enumerate(examples)]
    assert_rows(
        run("compare_pooling", sentence_pairs=rows, sentence_states=states),
        [
            ("first", "dev", 2, 1.0, None),
            ("mean", "dev", 2, 0.5, 1.0),
            ("unmasked", "dev", 2, 0.5 + sqrt(0.125), 1.0),
        ],
    )


def test_token_model_counts_every_occurrence_after_truncation(run):
    texts = [
        ("cat cat dog", "cat"),
        ("dogss", "cat"),
        ("cat " * 158 + "dog", "dog"),
        ("cats", "dog"),
        (None, "dog"),
    ]
    rows = [pair(i, "predict", *sentences) for i, sentences in enumerate(texts)]
    expected_scores = [10 / sqrt(5), -10 / sqrt(5), 0.0, None, None]
    assert_rows(
        run("score_with_token_model", sentence_pairs=rows, wordpieces=WORDPIECES),
        [(i, "predict", score) for i, score in enumerate(expected_scores)],
    )


def test_suggest_questions_deduplicates_candidates_and_breaks_ties_by_pair_no(run):
    candidates = [None, "b", "a", "a", "a b", "b a", " ", "x", "y", "a b c"]
    rows = [
        pair(i, "train", "a b", candidate) for i, candidate in enumerate(candidates)
    ]
    assert_rows(
        run("suggest_questions", sentence_pairs=rows),
        [
            ("a b", 1, "b a", 5.0, 5),
            ("a b", 2, "a b c", 10 / 3, 9),
            ("a b", 3, "b", 2.5, 1),
            ("a b", 4, "a", 2.5, 2),
            ("a b", 5, "x", 0.0, 7),
        ],
    )
