from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pairsim.models.adamw import AdamW
from pairsim.models.epochs import read_step_losses
from pairsim.models.external import BatchScorer, make_onnx_loader
from pairsim.models.parallel_training import NetworkTrainer
from pairsim.models.token_vectors import TokenVectorModel, forward
from pairsim.operators.scoring import score_pairs
from pairsim.operators.tokenizers import WholeWords
from pairsim.plans import training as plans
from pairsim.plans.common_sql import WORD_PIECES
from pairsim.sources.commits import CommitLog
from pairsim.sources.tables import read_table
from tests.odd_tables import WORDPIECES
from tests.support import (
    make_input_df,
    l1,
    load,
    pair,
    collect_sorted_rows,
    run_sql,
    stage_figures,
)

SEQUENCES = [[0, 4, 5, 2, 5, 2], [0, 2, 2], [0, 6, 2, 7, 7, 8, 9, 2], [0, 4, 2, 2]]


def _make_batch(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


@pytest.fixture
def network(spark):
    return TokenVectorModel.from_table(make_input_df(spark, "wordpieces", WORDPIECES))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    embedding = network.embedding.astype(float)
    predictions, backward = forward(embedding, *_make_batch(SEQUENCES))
    grad_output = rng.normal(size=len(predictions))
    perturbation = 1e-7 * rng.normal(size=embedding.shape)
    row_indices, gradient = backward(grad_output)
    predictions_plus, predictions_minus = (
        forward(embedding + sign * perturbation, *_make_batch(SEQUENCES))[0]
        for sign in (1, -1)
    )
    assert (predictions_plus - predictions_minus) @ grad_output / 2 == pytest.approx(
        (gradient * perturbation[row_indices]).sum(), rel=1e-4
    )


def test_predictions_are_independent_of_batching(network):
    full_batch_predictions = forward(network.embedding, *_make_batch(SEQUENCES))[0]
    half_batch_predictions = [
        forward(network.embedding, *_make_batch(half))[0]
        for half in (SEQUENCES[:2], SEQUENCES[2:])
    ]
    assert full_batch_predictions == pytest.approx(
        np.concatenate(half_batch_predictions), abs=1e-5
    )


def test_sharded_training_matches_manual_parameter_averaging(spark, network, out_dir):
    rows = [
        pair(3 * i, "train", "the cat", "dog " * i + "ran", i % 5) for i in range(1, 17)
    ]
    trainer = NetworkTrainer(
        network,
        batch_size=2,
        learning_rate=0.05,
        shuffle=False,
        shards=2,
        sync_steps=2,
        path=out_dir,
    )
    epoch_result = trainer.fit(make_input_df(spark, "sentence_pairs", rows[::-1]))[0]

    token_to_index = {token: i for i, token in enumerate(network.vocabulary)}
    global_optimizer, losses = AdamW.starting_at(
        network.embedding, trainer.learning_rate, trainer.weight_decay
    ), np.zeros(4)
    for sync_round in range(2):
        replicas = [
            replace(global_optimizer, state=global_optimizer.state.copy())
            for _ in range(2)
        ]
        for batch_idx in range(4 * sync_round, 4 * sync_round + 4):
            batch, replica = (
                rows[2 * batch_idx : 2 * batch_idx + 2],
                replicas[batch_idx % 2],
            )
            sequences = [
                [token_to_index[t] for t in f"[CLS] {text} [SEP]".split()]
                for row in batch
                for text in row[4:6]
            ]
            predictions, backward = forward(replica.embedding, *_make_batch(sequences))
            errors = predictions - [row[6] for row in batch]
            replica.step(backward(np.sign(errors) / 2))
            losses[batch_idx // 2] += np.abs(errors).sum() / 4
        global_optimizer = replace(
            replicas[0], state=np.mean([replica.state for replica in replicas], axis=0)
        )

    assert epoch_result.scorer.embedding == pytest.approx(
        global_optimizer.embedding, abs=1e-5
    )
    logged_losses = collect_sorted_rows(read_step_losses(CommitLog(spark, out_dir)))
    assert np.allclose(
        logged_losses, [(0, step, 4, loss) for step, loss in enumerate(losses)]
    )
    assert epoch_result.train_loss == pytest.approx(losses.mean())


def test_each_extra_sync_adds_fewer_than_four_stages_and_every_step_is_logged(
    spark, network, tmp_path
):
    pairs_df = make_input_df(
        spark,
        "sentence_pairs",
        [
            pair(pair_no, "train", "the cat", "dog ran", pair_no % 5)
            for pair_no in range(24)
        ],
    )
    trainer = NetworkTrainer(network, batch_size=2, shards=2)
    stages_by_sync_count = {}
    for sync_steps in (3, 1):
        path = str(tmp_path / str(sync_steps))
        with stage_figures(spark) as stage_metrics:
            replace(trainer, sync_steps=sync_steps, path=path).fit(pairs_df)
        stages_by_sync_count[6 // sync_steps] = stage_metrics["stages"]
        assert collect_sorted_rows(
            read_step_losses(CommitLog(spark, path)), "step", "n"
        ) == [(step, 4) for step in range(6)]
    assert 0 < stages_by_sync_count[6] - stages_by_sync_count[2] < 4 * (6 - 2)


def test_trained_embeddings_are_independent_of_cluster_size(
    spark, network, monkeypatch, setting
):
    rows = [
        pair(pair_no, "train", "the cat", "dog " * (pair_no % 7) + "ran", pair_no % 5)
        for pair_no in range(600)
    ]

    def train(cores: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        setting("spark.sql.shuffle.partitions", cores)
        pairs_df = make_input_df(spark, "sentence_pairs", rows).repartition(cores)
        return NetworkTrainer(network, batch_size=2).fit(pairs_df)[0].scorer.embedding

    assert train(1) == pytest.approx(train(4), abs=1e-7)


def test_fine_tuning_reduces_loss_and_leaves_unused_embeddings_unchanged(
    spark, small_dir
):
    initial_embeddings = {
        row["token_id"]: row["embedding"] for row in load(small_dir, "wordpieces")
    }
    tuned_embeddings = dict(
        collect_sorted_rows(
            plans.train_token_model(spark, small_dir), "token_id", "embedding"
        )
    )
    sql = f"""
        WITH RECURSIVE {WORD_PIECES}
        SELECT split, label, [[cls_id] || ids[:158] || [sep_id] FOR ids IN [ids_1, ids_2]] AS sides
        FROM tokenized WHERE isfinite(label)"""
    pairs = run_sql(sql, small_dir).to_pylist()

    def compute_loss(embeddings, split):
        rows = [row for row in pairs if row["split"] == split]
        mean_pooled = np.array(
            [
                [
                    np.mean([embeddings[t] for t in sequence], axis=0)
                    for sequence in row["sides"]
                ]
                for row in rows
            ]
        )
        unit_vectors = mean_pooled / np.linalg.norm(mean_pooled, axis=2, keepdims=True)
        return l1(
            5 * unit_vectors.prod(axis=1).sum(axis=1), [row["label"] for row in rows]
        )

    assert compute_loss(tuned_embeddings, "train") < 0.9 * compute_loss(
        initial_embeddings, "train"
    ) and compute_loss(tuned_embeddings, "dev") < compute_loss(
        initial_embeddings, "dev"
    )
    train_tokens = {
        token
        for row in pairs
        if row["split"] == "train"
        for sequence in row["sides"]
        for token in sequence
    }
    assert tuned_embeddings.keys() == initial_embeddings.keys() > train_tokens
    assert all(
        tuned_embeddings[token] == initial_embeddings[token]
        for token in initial_embeddings.keys() - train_tokens
    )


def _encode_protobuf(**fields) -> bytes:
    """Encode fields named `<label>_<field number>` as protobuf. Values must be small integers, strings or bytes."""
    encoded = b""
    for name, value in fields.items():
        field_number = int(name.rpartition("_")[2])
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                bytes(
                    [field_number << 3 | 2, len(payload) & 127 | 128, len(payload) >> 7]
                )
                + payload
            )
    return encoded


def _make_token_sum_model() -> bytes:
    """Build a stub ONNX model that outputs the sum of the unmasked token IDs."""

    def encode_int64_tensor_info(name: str) -> bytes:
        return _encode_protobuf(
            name_1=name, type_2=_encode_protobuf(tensor_1=_encode_protobuf(element_1=7))
        )

    equation = _encode_protobuf(name_1="equation", text_4="bl,bl->b") + b"\xa0\x01\x03"
    node = _encode_protobuf(
        ids_1="input_ids",
        mask_1="attention_mask",
        output_2="logits",
        op_4="Einsum",
        attribute_5=equation,
    )
    ids, mask, logits = map(
        encode_int64_tensor_info, ("input_ids", "attention_mask", "logits")
    )
    graph = _encode_protobuf(
        node_1=node, name_2="sum", ids_11=ids, mask_11=mask, output_12=logits
    )
    return _encode_protobuf(
        format_1=8, graph_7=graph, operators_8=_encode_protobuf(version_2=13)
    )


def test_onnx_model_receives_padded_batches_and_attention_masks(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(_make_token_sum_model())
    scorer = BatchScorer(
        make_onnx_loader(str(tmp_path / "model.onnx")),
        WholeWords(["a", "b"]),
        max_length=20,
    )
    rows = [pair(pair_no, "predict", "a " * pair_no, "b") for pair_no in range(16)] + [
        pair(16, "predict", None, "b")
    ]
    scored_df = score_pairs(
        make_input_df(spark, "sentence_pairs", rows).coalesce(1), scorer
    )
    assert collect_sorted_rows(scored_df, "pair_no", "prediction") == [
        (pair_no, 4 * pair_no + 2 + 5 + 2) for pair_no in range(16)
    ] + [(16, None)]
