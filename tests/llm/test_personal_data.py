"""All names, numbers and addresses in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsim.arrays import create_local_dataframe
from pairsim.llm.crf import PackedSequences, Crf
from pairsim.llm.number_checks import is_card_number
from pairsim.llm.personal_data import (
    BASE_KINDS,
    find_pattern_spans,
    redact_personal_data,
    with_personal_data,
)
from pairsim.llm.queries import personal_data_report, read_corpus_table
from pairsim.llm.span_tagger import fit_span_tagger
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
PII_TEMPLATES = [
    ("phone", "", "(###) ###-####"),
    ("national_id", "", "###-##-####"),
    ("name", "Dr. ", "^ ^"),
]
PII_TEMPLATES += [(None, "", "####-##-##"), (None, "", "^. ^ ^"), (None, "", "#.#")]
CARD_NUMBER = "4000 0000 0000 0002"


def examples(seeds) -> list[tuple[str, list[tuple]]]:
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        kind, cue, template = rng.choice(PII_TEMPLATES)
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        value = re.sub(r"\^", lambda _: words(1, rng.random())[0].capitalize(), value)
        prefix = make_prose(rng.randrange(1, 14), seed).rstrip(".") + " " + cue
        suffix = (
            rng.choice(["", ".", ","]) + " " + " ".join(words(rng.randrange(6), -seed))
        )
        rows.append(
            (
                prefix + value + suffix,
                [(kind, len(prefix), len(prefix + value))] if kind else [],
            )
        )
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return create_local_dataframe(spark, examples(range(600)), LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_span_tagger(labelled)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.-+_ (é0", "a", "@b.c", "25", "1.2.", "256", "+49 30 ", CARD_NUMBER]
        )
    ).map("".join)
)
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.find_baseline_personal_data(text)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(9, size=(2, lengths.sum()))
    best_tags = []
    marginals = np.zeros((3, lengths.sum()))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        tokens = np.arange(start, stop)
        scores = crf.weights[features].sum(0)[tokens, paths].sum(1)
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        best_tags += paths[scores.argmax()].tolist()
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[path, tokens] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.decode(features, lengths).tolist() == best_tags
    for actual, expected in zip(
        crf.expectations(features, PackedSequences(lengths)),
        (marginals, transition_counts),
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("sharpness", [0.01, 2, 8, 10_000])
def test_splitting_at_unambiguous_tags_matches_full_viterbi(sharpness):
    rng = np.random.default_rng(2)
    lengths = np.array([1, 5000, *range(1, 60), 1])
    crf = Crf(sharpness * rng.normal(size=(50, 4)), rng.normal(size=(4, 4)))
    features = rng.integers(50, size=(2, lengths.sum()))
    assert (
        crf.decode(features, lengths).tolist()
        == crf._viterbi(crf.weights[features].sum(0), lengths).tolist()
    )


def test_tagger_finds_held_out_spans_without_false_positives_on_prose(tagger):
    texts, spans = zip(*examples(range(1000, 1400)))
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(tagger.find(pa.array(texts)), spans)
            ]
        )
        >= 0.98
    )
    assert not any(
        tagger.find(pa.array([make_prose(300, seed) for seed in range(100)]))
    )


def test_decode_breaks_ties_by_lowest_tag_from_last_token():
    for seed in range(300):
        random_scores = np.random.default_rng(seed).integers(0, 3, (7, 3)).astype(float)
        crf = Crf(random_scores[:4] * (1 + seed % 2), random_scores[4:] // 2)

        def sort_key(path: tuple) -> tuple:
            return (
                -crf.weights[range(4), path].sum()
                - crf.transitions[path[:-1], path[1:]].sum(),
                path[::-1],
            )

        assert tuple(crf.decode(np.arange(4)[None], np.array([4]))) == min(
            product(range(3), repeat=4), key=sort_key
        )


def test_card_tagging_requires_valid_check_digit_in_unseen_formats(spark):
    def make_card_examples(
        templates: list[str], seeds: range
    ) -> list[tuple[str, list[tuple]]]:
        rows = []
        for seed in seeds:
            rng, prefix, is_valid = (
                random.Random(seed),
                " ".join(words(3, seed)) + " ",
                seed % 2 == 0,
            )
            payload = re.sub(
                "#", lambda _: str(rng.randrange(10)), rng.choice(templates)
            )
            number = next(
                payload + check_digit
                for check_digit in "0123456789"
                if is_card_number(payload + check_digit) == is_valid
            )
            rows.append(
                (
                    f"{prefix}{number} mi.",
                    [("card", len(prefix), len(prefix + number))] * is_valid,
                )
            )
        return rows

    assert is_card_number(CARD_NUMBER) and not is_card_number(CARD_NUMBER[:-1] + "3")
    train_rows = make_card_examples(
        ["#### #### #### ###", "####-######-####", "#" * 15, "###### ############"],
        range(400),
    )
    texts, spans = zip(
        *make_card_examples(
            ["####-####-####-###", "#### ###### ###", "#" * 12, "#" * 15],
            range(400, 600),
        )
    )
    assert fit_span_tagger(
        create_local_dataframe(spark, train_rows, LABELLED_SCHEMA)
    ).find(pa.array(texts)) == list(spans)


def test_appends_learned_spans_to_pattern_matches(spark, tagger):
    docs = documents(
        spark, {1: f"😀 kalo 123-45-6789 mi a.b@c.example\nrentu {CARD_NUMBER}."}
    )
    assert [*map(tuple, with_personal_data(docs, tagger).first().spans)] == [
        ("email", 22, 35, False),
        ("card", 42, 61, False),
        ("national_id", 7, 18, True),
    ]
    assert (
        redact_personal_data(docs, tagger).first().text
        == "😀 kalo [REDACTED] mi [REDACTED]\nrentu [REDACTED]."
    )


def test_handles_edge_case_rows(spark, tagger):
    long_text = make_prose(100_000, 1) + " "
    email = "a@b.example"
    rows = [
        (None, email),
        (1, None),
        (2, ""),
        (3, email),
        (3, email),
        (4, long_text + email),
        (5, " \n "),
    ]
    rows += [(6, "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1")]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "kind")
    tagged_df = with_personal_data(docs, tagger)
    assert tagged_df.columns == docs.columns
    starts = [
        [span.start for span in row.spans if not span.learned]
        for row in tagged_df.select("spans").collect()
    ]
    assert starts == [[0], [], [], [0], [0], [len(long_text)], [], []]
    assert collect_sorted_rows(redact_personal_data(docs.limit(3), tagger), "text") == [
        (None,),
        ("",),
        ("[REDACTED]",),
    ]
    assert with_personal_data(documents(spark, {}), tagger).collect() == []


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("", []), ("a b", [None, (None, 0, 1), ("name", None, 1)])]],
)
def test_tagger_trained_without_valid_labels_finds_no_spans(spark, rows):
    tagger = fit_span_tagger(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, LABELLED_SCHEMA), "kind"
        )
    )
    assert tagger.find(pa.array(["Dr. Kalo Mi", ""])) == [[], []]


def test_report_includes_spans_counts_and_checksum(spark, small_dir, labelled):
    texts = load_document_texts(small_dir)
    rows = personal_data_report(
        read_corpus_table(spark, small_dir, "documents"), labelled
    ).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        baseline_spans = brute_force.find_baseline_personal_data(texts[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(
                brute_force.format_spans(baseline_spans).encode()
            ).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in baseline_spans)
            for kind in BASE_KINDS
        )
        assert {brute_force.format_spans([span]) for span in baseline_spans} <= set(
            row.spans.split(",")
        )
