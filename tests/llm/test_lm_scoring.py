import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pairsim.llm import context_mixing as mixing
from pairsim.llm.context_mixing import (
    fit_context_model,
    choose_table_bits,
    with_code_length,
)
from pairsim.llm.lm_scoring import fit_and_score, fit_word_model, score_documents
from pairsim.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    make_low_quality_text,
    make_prose,
    load_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows, with_task_failures

TABLE_BITS = 10
TRAINING = [
    *(make_prose(150, seed) for seed in range(12)),
    "É 😀\x00\ta",
    "a",
    "a",
    "",
    None,
]


def _nibble_contexts(text: str | None):
    """Yield each byte's position in its word, with the bit string and predictor buckets of both nibbles."""
    data = b"\xff" + (text or "").encode().lower() + b"\xff"
    layout = mixing.Layout(TABLE_BITS)
    for pos in range(1, len(data)):
        history = data[max(pos - 8, 0) : pos]
        word_pos = next(
            (
                offset
                for offset in range(1, 8)
                if history[-offset] <= 32 or history[-offset] == 255
            ),
            8,
        )
        contexts = [
            int.from_bytes(history.rjust(4, b"\0")[-order:], "little")
            for order in (1, 2, 3, 4)
        ]
        contexts.append(
            int.from_bytes(history[-word_pos:], "little") * mixing.GOLDEN_RATIO % 2**64
            >> 32
        )
        buckets = [
            start + (context * (mixing.GOLDEN_RATIO >> 32) % 2**32 >> 32 - bits)
            for context, start, bits in zip(
                contexts, layout.starts.tolist(), layout.bits.tolist()
            )
        ]
        high, low = divmod(data[pos], 16)
        yield word_pos, [
            (f"{high:04b}", buckets),
            (f"{low:04b}", [bucket + 1 + high for bucket in buckets]),
        ]


def _reference_bits(text: str | None, counts: Counter) -> float:
    """Compute the reference code length bit by bit, predicting each bit before reading it to prevent leakage."""
    weights = np.full((8, 5), 0.2)
    grad_sq_sum = np.full((8, 5), mixing.DAMPING)
    gradients = np.zeros((8, 5))
    bit_counts = Counter()
    block_counts = Counter()
    total_bits = 0.0

    def compute_log_odds(bucket: int, prefix: str) -> int:
        zeros, ones = (counts[bucket, prefix + bit] + mixing.SMOOTHING for bit in "01")
        return max(-127, min(127, round(12 * math.log(ones / zeros))))

    for pos, (word_pos, nibbles) in enumerate(_nibble_contexts(text), start=1):
        word_bucket = nibbles[0][1][-1]
        mixer_idx = 2 * (min(word_pos, 4) - 1) + (
            compute_log_odds(word_bucket, "") != 0
        )
        for nibble, buckets in nibbles:
            for depth in range(4):
                inputs = np.array(
                    [compute_log_odds(bucket, nibble[:depth]) for bucket in buckets]
                )
                logit_bin = max(
                    -72,
                    min(72, round(inputs @ np.rint(256 * weights[mixer_idx]) / 512)),
                )
                mixed_prob = 1 / (1 + math.exp(-logit_bin / 6))
                ones, zeros = (
                    bit_counts[logit_bin, 1] + bit_counts[-logit_bin, 0],
                    bit_counts[logit_bin, 0] + bit_counts[-logit_bin, 1],
                )
                calibrated_prob = (ones + mixing.MAP_PRIOR * mixed_prob) / (
                    ones + zeros + mixing.MAP_PRIOR
                )

                bit = int(nibble[depth])
                total_bits -= math.log2(calibrated_prob if bit else 1 - calibrated_prob)
                gradients[mixer_idx] += inputs * round(1024 * (bit - mixed_prob))
                block_counts[logit_bin, bit] += 1
        if pos % mixing.BLOCK_BYTES == 0:
            gradients /= 12 * 1024
            grad_sq_sum += gradients**2
            weights += mixing.LEARNING_RATE * gradients / np.sqrt(grad_sq_sum)
            gradients = np.zeros((8, 5))
            bit_counts = bit_counts + block_counts
            block_counts = Counter()
    return total_bits


def _reference_baseline_scores(train_texts, texts) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    token_probs = [
        [(counts[token] + 1) / (total + len(counts) + 1) for token in tokenize(text)]
        for text in texts
    ]
    in_vocab_counts = [
        sum(token in counts for token in tokenize(text)) for text in texts
    ]
    return [
        (len(probs), n_in_vocab, total, sum(map(math.log10, probs)))
        for probs, n_in_vocab in zip(token_probs, in_vocab_counts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        with_task_failures(documents(spark, list(enumerate(TRAINING))).repartition(3)),
        TABLE_BITS,
    )


def test_code_length_matches_bitwise_reference(model):
    counts = Counter(
        (bucket, nibble[:depth])
        for text in TRAINING
        for _, nibbles in _nibble_contexts(text)
        for nibble, buckets in nibbles
        for bucket in buckets
        for depth in range(1, 5)
    )
    texts = [
        "",
        "a",
        "",
        "Ab",
        make_prose(200, 50),
        make_low_quality_text(90, 1),
        "😀é\x00" * 100,
        "z" * 255,
        "z" * 256,
        TRAINING[0],
    ]
    assert model(pa.array(texts)).to_pylist() == pytest.approx(
        [_reference_bits(text, counts) for text in texts], rel=1e-9
    )


def test_code_length_is_independent_of_batching(model):
    rng = random.Random(1)
    texts = pa.array([make_prose(rng.randint(0, 300), seed) for seed in range(60)])
    assert model(texts).to_pylist() == [
        model(texts[i : i + 1])[0].as_py() for i in range(60)
    ]


def test_unseen_prose_compresses_better_than_low_quality_text_and_mixer_adapts(
    spark, model, monkeypatch
):
    texts = [
        make_prose(400, 70),
        make_low_quality_text(400, 70),
        make_low_quality_text(400, 71),
    ]
    scored_df = with_code_length(
        with_conflicting_columns(documents(spark, list(enumerate(texts))), "bits"),
        model,
    )
    prose_bpb, *low_quality_bpb = (
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "bits_per_byte")
    )
    assert 2 * prose_bpb < min(low_quality_bpb)

    adaptive_bits = model(pa.array(texts)).to_numpy()
    monkeypatch.setattr(mixing, "LEARNING_RATE", 0)
    calibration_only_bits = model(pa.array(texts)).to_numpy()
    monkeypatch.setattr(mixing, "MAP_PRIOR", 1e12)
    assert (
        adaptive_bits.sum()
        < calibration_only_bits.sum()
        < model(pa.array(texts)).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("either_join", "common_words"),
    [("broadcast", 20), ("shuffled", 0)],
    indirect=["either_join"],
)
def test_preserves_edge_case_rows_and_matches_unigram_reference(
    spark, model, either_join, common_words
):
    train_texts = [*TRAINING, "x" * 100, "nb sp \x1c"]
    rows = [(None, "A a"), (1, None), (2, ""), (3, " \v"), (4, "É é"), (4, "É é")]
    rows += [(5, "x" * 100), (6, make_prose(99_000, 3))]
    rows += [(doc_id, "flood nb sp") for doc_id in range(7, 1500)]
    word_model = fit_word_model(
        documents(spark, list(enumerate(train_texts))), common_words
    )
    assert len(word_model.common) <= common_words + 1

    scores = collect_sorted_rows(
        score_documents(
            with_conflicting_columns(documents(spark, rows), "kept", "reading", "word"),
            model,
            word_model,
        )
    )
    assert [row[0] for row in scores] == [doc_id for doc_id, _ in rows]
    assert_rows(
        [row[1:5] for row in scores],
        _reference_baseline_scores(train_texts, [text for _, text in rows]),
    )
    assert scores[1][1:] == scores[2][1:] and scores[4] == scores[5]
    assert scores[0][5:] == pytest.approx(
        model(pa.array(["a a"]))[0].as_py() * np.array([-math.log10(2), 1 / 4])
    )


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    empty_df = documents(spark, {})
    scores = collect_sorted_rows(
        fit_and_score(documents(spark, {1: "a b"}), empty_df, table_bits=TABLE_BITS)
    )
    assert_rows(scores, [(1, 3, 0, 0, 0.0, -32 * math.log10(2), 8.0)])
    assert fit_and_score(empty_df, empty_df, table_bits=TABLE_BITS).count() == 0


def test_hash_table_scales_with_corpus_and_reduces_held_out_code_length(
    spark, monkeypatch
):
    expected_table_bits = {
        0: 18,
        2**27: 18,
        2**27 + 1: 19,
        2**32: 19,
        2**37: 20,
        2**47: 22,
        2**60: 22,
    }
    assert {
        n_tokens: choose_table_bits(n_tokens) for n_tokens in expected_table_bits
    } == expected_table_bits

    monkeypatch.setattr(mixing, "TABLE_BITS", TABLE_BITS)
    monkeypatch.setattr(mixing, "TABLE_TOKENS", 32)
    train_df = documents(spark, list(enumerate(TRAINING)))
    held_out_texts = [make_prose(400, 70)]
    base_code_length, scaled_code_length = (
        fit_context_model(train_df, TABLE_BITS + extra_bits)(pa.array(held_out_texts))[
            0
        ].as_py()
        for extra_bits in (0, 2)
    )
    scored_df = fit_and_score(
        documents(spark, list(enumerate(held_out_texts))), train_df
    )
    assert_rows(
        collect_sorted_rows(scored_df, "score"),
        [(-math.log10(2) * scaled_code_length,)],
    )
    assert scaled_code_length < base_code_length


def test_report_excludes_held_out_documents_from_training(spark, small_dir):
    texts = dict(sorted(load_document_texts(small_dir).items()))
    report = collect_sorted_rows(language_model_scores(spark, small_dir))
    folds = defaultdict(dict)
    for doc_id, text in texts.items():
        folds[zlib.crc32(str(doc_id).encode()) % 7 == 2][doc_id] = text
    assert [row[:2] for row in report] == [
        (doc_id, doc_id in folds[True]) for doc_id in texts
    ]
    assert_rows(
        [row[2:6] for row in report],
        _reference_baseline_scores(folds[False].values(), texts.values()),
    )

    bits = fit_context_model(documents(spark, folds[False]))(
        pa.array(folds[True].values())
    ).to_numpy()
    assert [row[6] for row in report if row[1]] == pytest.approx(
        -math.log10(2) * bits, rel=1e-12
    )
    assert np.median([row[7] for row in report if row[1]]) < 2.5
