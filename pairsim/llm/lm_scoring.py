"""Score documents with a context-mixing model and an add-one smoothed unigram baseline.

The unigram vocabulary grows with the corpus, so it is stored as a table. Only the most frequent words, capped in number
and length, are sent to the tasks. They cover most tokens locally, and the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.functions.columns import quote_column_names
from pairsim.llm.byte_words import split_words
from pairsim.llm.context_mixing import (
    ContextModel,
    fit_context_model,
    bits_per_byte,
    choose_table_bits,
)
from pairsim.llm.texts import (
    limit_arrow_batch_bytes,
    lengths_to_offsets,
    rebatch_by_text_size,
    text_udf,
    sanitize_text,
)
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.scratch import materialize

WHITESPACE_BYTES = b" \t\n\v\f\r"

# The end-of-text token is the empty string, which cannot collide with a real word.
END_TOKEN = ""

COMMON_WORDS, COMMON_WORD_BYTES = 2**18, 64
MAX_BUFFERED_WORDS = 2**20

TEXT_STATS_SCHEMA = (
    "bits DOUBLE, n_bytes BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, "
    "rare ARRAY<STRUCT<word: STRING, times: BIGINT>>"
)


@dataclass(frozen=True)
class WordModel:
    """Unigram counts (`word`, `count`), with `common` words in memory and `rare` words in a materialized table."""

    common: pa.Table
    rare: MaterializedTable
    n_tokens: int
    n_distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], WHITESPACE_BYTES)
        buffer.append(
            pa.table(
                {
                    "word": words.distinct.cast(pa.string()),
                    "count": np.bincount(words.places),
                }
            )
        )
        buffer.append(pa.table({"word": [END_TOKEN], "count": [len(batch)]}))
        if sum(map(len, buffer)) >= MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def fit_word_model(docs: DataFrame, common_words: int = COMMON_WORDS) -> WordModel:
    """Count the words and end token of every `text`. `common_words` affects where counts are stored, not the scores."""
    limit_arrow_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word STRING, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )

    # At most 256 frequency buckets. The top buckets that together fit in `common_words` are sent to the tasks.
    bucket = F.when(
        F.octet_length("word") <= COMMON_WORD_BYTES, F.floor(4 * F.log2("count"))
    ).otherwise(-1)
    histogram = counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    buckets, n_words, n_tokens = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    is_common = bucket > int(buckets[n_words.cumsum() > common_words].max(initial=-1))
    is_common |= F.col("word") == END_TOKEN
    rare = MaterializedTable(counts.filter(~is_common), "rare-words")
    return WordModel(
        counts.filter(is_common).toArrow().combine_chunks(),
        rare,
        int(n_tokens.sum()),
        int(n_words.sum()),
    )


@dataclass(frozen=True)
class _BatchScorer:
    """Computes per-text statistics for both models in one pass over a batch."""

    contexts: ContextModel
    common: pa.Table

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        words = split_words(texts, WHITESPACE_BYTES)
        vocab = pa.concat_arrays(
            [words.distinct.cast(pa.string()), pa.array([END_TOKEN])]
        )
        token_ids = np.insert(
            words.places, words.per_text.cumsum(), len(words.distinct)
        )
        text_ids = np.repeat(np.arange(len(texts)), words.per_text + 1)
        vocab_indices = pc.index_in(self.common["word"], vocab)
        counts = np.zeros(len(vocab), np.int64)
        counts[vocab_indices.drop_null().to_numpy()] = (
            self.common["count"].filter(vocab_indices.is_valid()).to_numpy()
        )

        is_rare = (counts == 0)[token_ids]
        pair_keys, term_freqs = np.unique(
            text_ids[is_rare] * len(vocab) + token_ids[is_rare], return_counts=True
        )
        rare_entries = pa.StructArray.from_arrays(
            [vocab.take(pair_keys % len(vocab)), term_freqs], ["word", "times"]
        )
        offsets = lengths_to_offsets(
            np.bincount(pair_keys // len(vocab), minlength=len(texts))
        ).astype(np.int32)
        stats = {
            "bits": self.contexts(texts),
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": words.per_text + 1,
            "n_known": np.bincount(text_ids[~is_rare], minlength=len(texts)),
            "log_counts": np.bincount(text_ids, np.log10(counts + 1)[token_ids]),
            "rare": pa.ListArray.from_arrays(offsets, rare_entries),
        }
        return pa.StructArray.from_arrays(list(stats.values()), list(stats))


def score_documents(
    docs: DataFrame,
    context_model: ContextModel,
    word_model: WordModel,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the likelihood of `text` for each row of `docs`. Texts are not shuffled.

    `score` is the context model's log10 probability, also reported as `bits_per_byte`. `base_score` is the unigram
    model's: the sum of log10((count + 1) / (train_tokens + distinct tokens + 1)) over the `n_tokens` tokens, of which
    `n_known` were seen in training. Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token.

    A null or empty text has only the end token. Duplicate rows and null ids are preserved, identical texts get
    identical scores, and other columns are ignored. A task needs about 20 bytes of memory per byte of its longest text.
    """
    stats_col = text_udf(
        _BatchScorer(context_model, word_model.common), TEXT_STATS_SCHEMA
    )("text").alias("reading")
    stats = docs.select(F.struct(*quote_column_names(keep)).alias("kept"), stats_col)
    stats = materialize(
        stats.select("kept", "reading.*", F.monotonically_increasing_id().alias("row")),
        "readings",
    )

    rare_counts = word_model.rare.join_to(
        stats.select("row", F.inline("rare")), ["word"], spread_by=["row"]
    )
    # Sum as decimals so the result does not depend on aggregation order.
    log_counts = F.sum(
        (F.col("times") * F.log10(F.col("count") + 1)).cast("decimal(24, 12)")
    ).cast("double")
    rare_stats = rare_counts.groupBy("row").agg(
        F.sum("times").alias("rare_known"), log_counts.alias("rare_logs")
    )
    oov_log_prob = -math.log10(word_model.n_tokens + word_model.n_distinct + 1)
    return stats.join(rare_stats, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(word_model.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.zeroifnull("rare_logs")
            + F.col("n_tokens") * oov_log_prob
        ).alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        bits_per_byte(F.col("bits"), F.col("n_bytes")).alias("bits_per_byte"),
    )


def fit_and_score(
    docs: DataFrame,
    train_docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    table_bits: int | None = None,
) -> DataFrame:
    """Fit both models on all texts in `train_docs`, then score `docs` with `score_documents`.

    Unless `table_bits` is given, the context table grows with the number of training tokens; see `choose_table_bits`.
    """
    word_model = fit_word_model(train_docs)
    table_bits = (
        choose_table_bits(word_model.n_tokens) if table_bits is None else table_bits
    )
    return score_documents(
        docs, fit_context_model(train_docs, table_bits), word_model, keep
    )
