import random
import time
from collections import defaultdict

import pytest
from pairsim.jobs.augmentation import augment_training_set
from tests.support import (
    make_input_df,
    load,
    pair,
    read_csv_folder,
    collect_sorted_rows,
    split_words,
)

NUM_COPIES = 6000


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _load_lexicon(data_dir: str) -> dict[str, set[str]]:
    lexicon = defaultdict(set)
    for row in load(data_dir, "synonyms"):
        if (
            split_words(row["synonym"] or "") == [row["synonym"]]
            and row["synonym"] != row["word"]
        ):
            lexicon[row["word"]].add(row["synonym"])
    return lexicon


def _iter_validated_edits(result_df, data_dir: str):
    """Assert invariants common to all edits and yield (original words, edit count, new words) per non-blank sentence."""
    texts = {
        (row["pair_no"], side): row[f"sentence_{side}"]
        for row in load(data_dir, "sentence_pairs")
        for side in (1, 2)
        if row["split"] == "train" and row[f"sentence_{side}"] is not None
    }
    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == sorted(texts)
    for pair_no, side, n_words, n_edits, augmented in rows:
        words = split_words(texts[pair_no, side])
        assert n_words == len(words)
        if words:
            yield words, n_edits, augmented.split(" ")
        else:
            assert (n_edits, augmented) == (0, texts[pair_no, side])


def _is_subsequence(candidate: list[str], sequence: list[str]) -> bool:
    remaining = iter(sequence)
    return all(word in remaining for word in candidate)


def _expected_edit_count(words: list[str], lexicon) -> int:
    return min(max(1, len(words) // 10), sum(bool(lexicon[word]) for word in words))


def test_kept_variants_are_written_with_unique_id_and_parent(spark, out_dir):
    pairs_df = make_input_df(
        spark,
        "sentence_pairs",
        [pair(4, "train", "a  b", " ", 2.0), pair(5, "dev", "a b", "c", 1.0)],
    )
    augment_training_set(pairs_df, None, None, out_dir, methods=["delete"])
    variants_df = augment_training_set(
        pairs_df, None, None, out_dir, methods=["swap"], copies=2
    )
    assert collect_sorted_rows(variants_df, "method", "copy", "kept") == [
        ("original", 0, True),
        ("swap", 0, True),
        ("swap", 1, False),
    ]
    assert read_csv_folder(f"{out_dir}/train") == (
        {("id", "sentence_1", "sentence_2", "label", "parent", "method")},
        [
            ["4-original-0", "a  b", " ", "2.0", "4", "original"],
            ["4-swap-0", "b a", " ", "2.0", "4", "swap"],
        ],
    )
