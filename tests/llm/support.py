"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsim.arrays import create_local_dataframe
from tests.support import load

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "pri", "zu", "ny", "wol"]


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(n_words: int, seed: int) -> str:
    """Generate text with eight words per sentence and four sentences per line."""
    random_words = words(n_words, seed)
    sentences = [
        " ".join(random_words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_low_quality_text(n_words: int, seed: int) -> str:
    """Generate low-quality text: symbol-heavy for odd seeds, uppercase with exclamation marks for even seeds."""
    random_words = words(n_words, seed)
    return (
        " ".join(word + "###" for word in random_words)
        if seed % 2
        else " ".join(word.upper() + "!!" for word in random_words)
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from an id-to-text dict or (id, text) rows."""
    return create_local_dataframe(
        spark,
        texts.items() if isinstance(texts, dict) else texts,
        "doc_id BIGINT, text STRING",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr(
        "*", *[f"'clutter' AS `{name}`" for name in (*names, "a.b", "row", "salt")]
    )


def load_document_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).arrow().read_all()
