"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, remove secrets and encode.

Each stage reads the full output of the previous stage. `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage treats null text as empty, processes text without truncation, and returns
an empty result for empty input. Nulls in other columns pass through, and columns outside the `documents` schema
are dropped.

No stage removes PII such as email addresses. Use `pairsim.llm.personal_data.redact_personal_data` for that.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions.text import has_words
from pairsim.llm.decontamination import drop_contaminated
from pairsim.llm.jaccard_join import drop_near_duplicates
from pairsim.llm.quality_classifier import with_quality_score
from pairsim.llm.queries import (
    MIN_QUALITY_SCORE,
    SENTENCE_PIECE_FILE,
    train_quality_model,
    read_corpus_table,
)
from pairsim.llm.secret_scan import SecretLedger
from pairsim.llm.sentence_pieces import load_piece_model, with_piece_ids
from pairsim.llm.words import resolve_tokenizer_path
from pairsim.session import build_session
from pairsim.sources.commits import CommitLog, record_or_validate_settings
from pairsim.sources.inputs import record_input_manifest
from pairsim.sources.scratch import (
    resolve_output_folder,
    create_scratch_folder,
    temporary_scratch,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those scored below 0.7 by a quality classifier trained on the labelled corpus.

    The score depends only on the text, so duplicate rows are all kept or all dropped. If there are no negative
    labels, every non-blank document is kept.
    """
    scored = with_quality_score(
        docs.select(COLUMNS).filter(has_words("text")),
        train_quality_model(spark, sf_dir),
    )
    return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster and one copy of each repeated row.

    Documents with blank text or a null id are excluded from clustering and kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, along with all rows that have the same id."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` where the text changed. No rows are dropped."""
    hashed = docs.select(*COLUMNS, F.xxhash64("text").alias("original"))
    redacted = SecretLedger(spark, create_scratch_folder(spark, "ledger")).redact(
        hashed
    )
    n_chars = F.when(
        F.xxhash64("text") == F.col("original"), F.col("n_chars")
    ).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids` and flag whether they decode back to the original text."""
    encoded = with_piece_ids(
        docs.select(COLUMNS),
        load_piece_model(resolve_tokenizer_path(SENTENCE_PIECE_FILE)),
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", "round_trip")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to Parquet, and return the final output.

    Pass the `out_dir` of an interrupted run to resume after its last committed stage. Resuming fails if that run used
    a different input directory, or if any file in the three input tables has since been added, removed or rewritten.
    """
    commit_log = CommitLog(spark, f"{resolve_output_folder(spark, out_dir)}/stages")
    record_or_validate_settings(commit_log, {"data_dir": str(sf_dir).rstrip("/")})
    record_input_manifest(
        commit_log, {name: f"{sf_dir}/{name}.parquet" for name in TABLES}
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_idx, (_, stage) in enumerate(STAGES):
        if stage_idx not in commit_log.finished():
            with temporary_scratch(), commit_log.attempt(stage_idx) as stage_dir:
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(commit_log.finished()[stage_idx])
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline under spark-submit and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--out-dir", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data_dir, args.out_dir)
    for (name, _), stage_dir in zip(
        STAGES, CommitLog(spark, f"{args.out_dir}/stages").finished().values()
    ):
        print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
