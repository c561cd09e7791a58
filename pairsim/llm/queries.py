"""Ready-made corpus reports over `<data_dir>/documents.parquet` and the tables beside it."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.byte_pairs import BytePairEncoder, with_token_count
from pairsim.llm.collocations import mine_collocations
from pairsim.llm.decontamination import find_contamination
from pairsim.llm.jaccard_join import JaccardJoin
from pairsim.llm.lm_scoring import fit_and_score
from pairsim.llm.packing import Layout, pack_documents, write_packed
from pairsim.llm.personal_data import BASE_KINDS, with_personal_data
from pairsim.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from pairsim.llm.quality_rules import evaluate_quality_rules
from pairsim.llm.secret_scan import BASE_RULES, RULES, SecretLedger
from pairsim.llm.sentence_pieces import load_piece_model, with_piece_ids
from pairsim.llm.span_tagger import fit_span_tagger
from pairsim.llm.url_filter import apply_url_rules
from pairsim.llm.whitening import fit_whitening, identity_error, with_whitened
from pairsim.llm.words import resolve_tokenizer_path
from pairsim.sources.scratch import materialize, resolve_output_folder
from pairsim.sources.tables import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.7
TOKEN_LIMIT = 512

# Embeddings are quantized to an integer grid, so duplicates match exactly and sums have no rounding error.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
MAX_GRID_ENTRY = 2.0**56


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. `documents` is repartitioned across all cores if it has too few files."""
    return read_table(spark, data_dir, name, spread=name == "documents", as_stored=True)


def is_held_out(folds: int = 4) -> Column:
    """Return whether a document is in the holdout set, which reserves one in `folds` documents for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def _format_spans(
    spans: Column, sort_key: Callable[[Column], Sequence[Column]]
) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by `sort_key`."""

    def to_sortable(span: Column) -> Column:
        return F.struct(
            *sort_key(span),
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry"),
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sortable))["entry"], ",")


def _place(kinds: Sequence[str], span: Column) -> Column:
    """Return the 1-based position of the span's kind in `kinds`. Unlisted kinds sort last."""
    return F.array_position(
        F.array_append(F.lit(list(kinds)), span["kind"]), span["kind"]
    )


def _count_spans_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [count_kind(kind) for kind in kinds]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model trained without the `held_out` labels."""
    scored = with_quality_score(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def url_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `captures` against the `url_rules` in effect at each fetch time. See `apply_url_rules`."""
    return apply_url_rules(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("captures", "url_rules")
        )
    )


def secret_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Reruns with the same `out_dir` scan only new texts and changed rules."""
    ledger = SecretLedger(spark, f"{resolve_output_folder(spark, out_dir)}/ledger")
    kinds = [rule.kind for rule in RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("findings", lambda span: span["kind"].isin(base_kinds))

    def sort_key(span: Column) -> list[Column]:
        return [span["start"], _place(kinds, span)]

    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_count_spans_by_kind(base_spans, base_kinds),
        F.sha2(_format_spans(base_spans, sort_key), 256).alias("base_sha256"),
        _format_spans(F.col("findings"), sort_key).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def packed_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them under `out_dir`, and return them."""
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))
    packed = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), encoder, Layout.of(encoder)
    )
    return write_packed(packed, f"{resolve_output_folder(spark, out_dir)}/sequences")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and rule results, with cutoffs calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality_rules(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and BPE tokens in each document, and flag documents over 512 tokens."""
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))
    counts = with_token_count(read_corpus_table(spark, data_dir, "documents"), encoder)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    model = load_piece_model(resolve_tokenizer_path(SENTENCE_PIECE_FILE))
    encoded = with_piece_ids(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def personal_data_report(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Report the PII in each document, using the base patterns and a tagger trained on `labelled_docs`."""
    base_spans = F.filter("spans", lambda span: ~span["learned"])

    def sort_key(span: Column) -> list[Column]:
        return [_place(BASE_KINDS, span), span["kind"], span["start"]]

    return with_personal_data(docs, fit_span_tagger(labelled_docs)).select(
        "doc_id",
        *_count_spans_by_kind(base_spans, BASE_KINDS),
        F.sha2(_format_spans(base_spans, sort_key), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), sort_key).alias("spans"),
    )


def _quantize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and the quantized vector `x`, padded to the maximum length, for finite, in-range embeddings."""
    valid_df = embeddings.filter(
        F.forall("embedding", lambda entry: F.abs(entry) < MAX_GRID_ENTRY)
    )
    max_dim = valid_df.agg(F.max(F.array_size("embedding"))).first()[0] or 0
    quantized = F.transform(
        "embedding",
        lambda entry: F.floor(entry.cast("double") * GRID_STEPS) + GRID_ORIGIN,
    )
    padding = F.array_repeat(
        F.lit(GRID_ORIGIN).cast("long"), max_dim - F.array_size("embedding")
    )
    return valid_df.select("vec_id", F.concat(quantized, padding).alias("x"))


def _sum_squared_deviations(train_df: DataFrame, n: int) -> Column:
    """Return the exact sum of (n * x - S)^2, where S is the vector sum of `train_df`, or null on 64-bit overflow.

    With S = n * q + r, each term is computed as n * (x - q) - r, which stays small even when n * x would overflow.
    """
    sums = (
        train_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28, 0)")))
        .collect()
    )
    quot_rems = [divmod(int(total), n) for _, total in sorted(sums)]

    def square_deviation(x: Column, quot_rem: Column) -> Column:
        term = F.try_subtract(
            F.try_multiply(F.lit(n), F.try_subtract(x, quot_rem[0])), quot_rem[1]
        )
        return F.try_multiply(term, term)

    squares = F.zip_with(
        "x",
        F.from_json(F.lit(json.dumps(quot_rems)), "array<array<bigint>>"),
        square_deviation,
    )
    return F.aggregate(squares, F.lit(0).cast("long"), F.try_add)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on the distinct vectors after quantizing to 1/64.

    Drops rows whose vector is null or has an entry that cannot be quantized (null, non-finite or magnitude >= 2^56).
    `deviation` is n^2 times the squared distance from the mean of the `n` distinct vectors, `explained` is the
    explained variance ratio, and `identity_error` is the distance of their whitened covariance from the identity.
    """
    vectors = _quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    train_df = materialize(vectors.select("x").distinct(), "distinct-vectors")
    whitening = fit_whitening(train_df, "x")
    whitened = with_whitened(vectors, whitening, "x").withColumn(
        "deviation", _sum_squared_deviations(train_df, whitening.n)
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(train_df, whitening, "x")).alias("identity_error"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words with 100+ occurrences."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, with one seventh `held_out` from training. Null IDs are never held out."""
    held_out = F.coalesce(is_held_out(folds=7), F.lit(False))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    return fit_and_score(
        docs, docs.filter(~F.col("held_out")), keep=["doc_id", "held_out"]
    )
