import hashlib
import math
from dataclasses import replace

import numpy as np
import pytest
from pairsim.models.epochs import read_step_losses
from pairsim.models.parallel_training import NetworkTrainer
from pairsim.models.store import load_scorer
from pairsim.models.synchronous_training import SynchronousTrainer
from pairsim.models.token_vectors import TokenVectorModel, unpack_sequences
from pairsim.plans.common_sql import WORD_PIECES
from pairsim.plans.training import train_with_one_optimizer
from pairsim.sources.commits import CommitLog
from pairsim.sources.inputs import InputChangedError
from tests.odd_tables import WORDPIECES
from tests.support import make_input_df, load, pair, collect_sorted_rows, run_sql


@pytest.fixture
def network(spark):
    return TokenVectorModel.from_table(make_input_df(spark, "wordpieces", WORDPIECES))


@pytest.fixture
def pairs(spark):
    rows = [
        pair(3 * i, "train", "the cat", "dog " * (i % 7) + "ran" * (i % 2), i % 5)
        for i in range(23)
    ]
    return make_input_df(spark, "sentence_pairs", rows)


def _train_local_reference(data_dir: str) -> tuple[np.ndarray, list[float]]:
    """Train locally for three epochs of eight AdamW steps, accumulating gradients one pair at a time.

    Return the embeddings ordered by token ID and the per-step losses.
    """
    tokens = sorted(load(data_dir, "wordpieces"), key=lambda row: row["token_id"])
    token_to_index = {row["token_id"]: i for i, row in enumerate(tokens)}
    sql = f"""
        WITH RECURSIVE {WORD_PIECES}
        SELECT pair_no, label, [[cls_id] || ids[:158] || [sep_id] FOR ids IN [ids_1, ids_2]] AS sides
        FROM tokenized WHERE isfinite(label) AND split = 'train'"""
    rows, weights = run_sql(sql, data_dir).to_pylist(), np.array(
        [row["embedding"] for row in tokens]
    )
    batch_size = math.ceil(len(rows) / 8)
    first_moment = 0
    second_moment = 0
    losses = []
    for epoch in range(3):
        rows.sort(
            key=lambda row: hashlib.md5(
                f"{epoch}:{row['pair_no']}".encode()
            ).hexdigest()
        )
        for batch in (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ):
            gradient, errors = np.zeros_like(weights), []
            for row in batch:
                sequences = [
                    [token_to_index[token] for token in sequence]
                    for sequence in row["sides"]
                ]
                a, b = (weights[sequence].mean(axis=0) for sequence in sequences)
                scale = 5 / math.sqrt((a @ a) * (b @ b))
                errors.append(scale * (a @ b) - row["label"])
                for sequence, pooled, other_pooled in zip(sequences, (a, b), (b, a)):
                    grad_pooled = (
                        np.sign(errors[-1])
                        * scale
                        * (other_pooled - pooled * (a @ b) / (pooled @ pooled))
                    )
                    np.add.at(
                        gradient, sequence, grad_pooled / len(sequence) / len(batch)
                    )
            losses.append(np.abs(errors).mean())
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            grad_rms = np.sqrt(second_moment / (1 - 0.999 ** len(losses)))
            weights = 0.9999 * weights - 0.01 * first_moment / (
                1 - 0.9 ** len(losses)
            ) / (grad_rms + 1e-8)
    return weights, losses


def test_distributed_training_matches_local_reference(spark, small_dir, out_dir):
    result, (expected_weights, expected_losses) = train_with_one_optimizer(
        spark, small_dir, out_dir
    ), _train_local_reference(small_dir)
    assert result.dtypes == [
        ("token_id", "bigint"),
        ("n_steps", "int"),
        ("embedding", "array<double>"),
    ]
    _, n_steps, embeddings = zip(*collect_sorted_rows(result))
    assert (
        set(n_steps) == {24}
        and np.abs(np.array(embeddings) - expected_weights).max() < 1e-8
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            read_step_losses(CommitLog(spark, f"{out_dir}/scorer"))
        )
    ] == pytest.approx(expected_losses)
    assert np.isfinite(
        collect_sorted_rows(spark.read.parquet(f"{out_dir}/curve"))
    ).all()
    saved_df = load_scorer(spark, f"{out_dir}/scorer").token_vectors()
    assert collect_sorted_rows(
        saved_df, "token_id", "embedding"
    ) == collect_sorted_rows(result, "token_id", "embedding")


def test_synchronous_training_is_unaffected_by_repartitioning_or_resuming(
    spark, network, pairs, out_dir, setting
):
    trainer = SynchronousTrainer(network, epochs=2, batch_size=12, learning_rate=0.05)
    baseline_embedding = trainer.fit(pairs)[-1].scorer.embedding
    setting("spark.sql.adaptive.enabled", False)
    replace(trainer, epochs=1, path=out_dir).fit(pairs.repartition(3))
    with pytest.raises(InputChangedError, match="23 rows .* is now 22 rows"):
        replace(trainer, path=out_dir).fit(pairs.filter("pair_no > 0"))
    assert replace(trainer, path=out_dir).fit(pairs)[
        -1
    ].scorer.embedding == pytest.approx(baseline_embedding, abs=1e-12)


@pytest.mark.parametrize("shuffle", [True, False])
def test_single_shard_training_is_unaffected_by_sync_interval_or_resuming(
    network, pairs, out_dir, shuffle
):
    trainer = NetworkTrainer(
        network, epochs=2, batch_size=2, learning_rate=0.05, shuffle=shuffle, shards=1
    )
    frequent_sync_trainer = replace(trainer, sync_steps=7, path=out_dir)
    replace(frequent_sync_trainer, epochs=1).fit(pairs)
    baseline = trainer.fit(pairs)[-1]
    resumed = frequent_sync_trainer.fit(pairs)[-1]
    assert np.array_equal(resumed.scorer.embedding, baseline.scorer.embedding)
    assert not np.allclose(resumed.scorer.embedding, network.embedding)
    assert resumed.train_loss == pytest.approx(baseline.train_loss)


def test_each_sentence_is_truncated_and_wrapped_in_special_tokens_separately(spark):
    network = TokenVectorModel.from_table(
        make_input_df(spark, "wordpieces", WORDPIECES), max_length=4
    )
    pairs_df = make_input_df(
        spark,
        "sentence_pairs",
        [pair(0, "train", "", "the cat sat"), pair(1, "train", "dog", None)],
    )
    tokens, lengths = unpack_sequences(
        pairs_df.coalesce(1).select(network.sequences()).toArrow()[0]
    )
    decoded = " ".join(list(network.vocabulary)[token] for token in tokens)
    assert (
        decoded == "[CLS] [SEP] [CLS] the cat [SEP] [CLS] dog [SEP] [CLS] [SEP]"
        and list(lengths) == [2, 4, 3, 2]
    )
