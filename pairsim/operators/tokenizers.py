"""Tokenizers that convert text to token ids."""

import json
import re
import string
import sys
import unicodedata
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.defaults import CLS, PAD, SEP, TEXT_COLUMNS, UNK
from pairsim.functions.columns import ColumnOrName
from pairsim.functions.text import words
from pairsim.guards import TableTooLargeError, collect_bounded

# The vocabulary is broadcast to every worker. The largest multilingual vocabularies have about a million tokens.
MAX_VOCABULARY = 2_000_000

SPECIAL_TOKENS = (CLS, PAD, SEP, UNK)
MAX_UNIT_LENGTH = 100
CONTINUATION = "##"
CACHED_WORDS = 2**18

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@dataclass(frozen=True)
class SpecialIds:
    cls: int
    pad: int
    sep: int
    unk: int | None

    @staticmethod
    def find(ids: Mapping[str, int]) -> "SpecialIds":
        missing = [token for token in SPECIAL_TOKENS if token not in ids]
        if missing:
            raise ValueError(f"the vocabulary lacks the special tokens {missing}")
        return SpecialIds(*(ids[token] for token in SPECIAL_TOKENS))


class Tokenizer(Protocol):
    special: SpecialIds

    def with_tokens(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Add a column of token ids for each `name: text` entry.

        The ids are not truncated, and no start, end or padding tokens are added. Null text yields null.
        """


class SubwordTokenizer(Tokenizer, Protocol):
    def with_unknown_units(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Add a column of out-of-vocabulary units for each `name: text` entry. A literal [UNK] is not included."""


class ColumnTokenizer(ABC):
    """Base class for tokenizers implemented as a column expression, which requires no shuffle."""

    @abstractmethod
    def encode(self, text: ColumnOrName) -> Column:
        """Return the token ids of `text` as an array column."""

    def with_tokens(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        return df.withColumns({name: self.encode(text) for name, text in texts.items()})


def tokenize(
    df: DataFrame, tokenizer: Tokenizer, text: ColumnOrName = "text"
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column."""
    return tokenizer.with_tokens(df, {"token_ids": text})


def count_token(token_ids: ColumnOrName, token_id: int) -> Column:
    return F.array_size(token_ids) - F.array_size(F.array_remove(token_ids, token_id))


def _build_punctuation_ranges() -> str:
    """Build regex character class ranges covering Unicode category P and the ASCII symbols."""
    code_points = [
        code
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code))[0] == "P"
        or (code < 128 and chr(code) in string.punctuation)
    ]
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(
        f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs
    )


@cache
def unit_pattern() -> str:
    """Return the regex for one pre-tokenization unit: a special token, a word, or a punctuation character.

    Character ranges are listed explicitly, so the pattern behaves the same in Python and in a JVM with older
    Unicode tables.
    """
    punctuation = _build_punctuation_ranges()
    return "|".join(
        [
            *map(re.escape, SPECIAL_TOKENS),
            f"[^{WHITE_SPACE}{punctuation}]+",
            f"[{punctuation}]",
        ]
    )


def _cut(unit: str, ids: Mapping[str, int]) -> list[int]:
    """Split a unit into subword ids by greedy longest match, from left to right.

    Return an empty list if the unit is too long or cannot be fully matched.
    """
    piece_ids, remaining = [], unit if len(unit) <= MAX_UNIT_LENGTH else ""
    while remaining:
        prefix = CONTINUATION if piece_ids else ""
        end = next(
            (
                end
                for end in range(len(remaining), 0, -1)
                if prefix + remaining[:end] in ids
            ),
            0,
        )
        if not end:
            return []
        piece_ids.append(ids[prefix + remaining[:end]])
        remaining = remaining[end:]
    return piece_ids


def _map_words(
    texts: pa.Array, map_word: Callable[[str], list], item_type: pa.DataType
) -> pa.Array:
    """Flat-map `map_word` over the space-separated words of each text, calling it once per distinct word."""
    word_lists = pc.split_pattern(
        pc.replace_substring(texts.fill_null(""), SEP, f" {SEP} "), " "
    )
    encoded = word_lists.flatten().dictionary_encode()
    per_word = pa.array(
        map(map_word, encoded.dictionary.to_pylist()), pa.list_(item_type)
    ).take(encoded.indices)
    offsets = np.asarray(per_word.offsets)[np.asarray(word_lists.offsets)]
    return pa.ListArray.from_arrays(offsets, per_word.values, mask=texts.is_null())


class WordPieces(ColumnTokenizer):
    """Greedy longest-match subword tokenizer over a supplied vocabulary.

    Literal special tokens are never split. Other text is split into units on whitespace and around punctuation.
    A unit that is too long, or cannot be fully matched against the vocabulary, becomes a single unknown token.
    """

    def __init__(self, spark: SparkSession, ids: Mapping[str, int]):
        if len(ids) > MAX_VOCABULARY:
            raise TableTooLargeError(
                f"the vocabulary has more than {MAX_VOCABULARY:,} tokens"
            )
        self.special = SpecialIds.find(ids)
        # The empty dict becomes a per-worker cache of tokenized words, shared across columns and tasks.
        self._shared = spark.sparkContext.broadcast((dict(ids), {}))

    @classmethod
    def from_table(cls, wordpieces: DataFrame) -> "WordPieces":
        rows = collect_bounded(
            wordpieces.select("token", "token_id"), MAX_VOCABULARY, "the vocabulary"
        )
        return cls(wordpieces.sparkSession, dict(zip(*rows.to_pydict().values())))

    def encode(self, text: ColumnOrName) -> Column:
        # Avoid an iterator UDF here: Spark would start a separate Python worker for each column.
        return F.arrow_udf(self.batch_encoder(), "array<bigint>")(text)

    def batch_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes a batch of texts within a task, so later steps can share its Python worker."""
        unknown_ids = [self.special.unk]
        return self._unit_mapper(
            lambda unit, ids: _cut(unit, ids) or unknown_ids, pa.int64()
        )

    def with_unknown_units(
        self, df: DataFrame, texts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        return df.withColumns(
            {name: self._unknown_units(text) for name, text in texts.items()}
        )

    def _unknown_units(self, text: ColumnOrName) -> Column:
        find_unknown_units = self._unit_mapper(
            lambda unit, ids: [] if _cut(unit, ids) else [unit], pa.utf8()
        )
        return F.arrow_udf(find_unknown_units, "array<string>")(text)

    def _unit_mapper(
        self, map_unit: Callable, item_type: pa.DataType
    ) -> Callable[[pa.Array], pa.Array]:
        broadcast_state = self._shared
        pattern = re.compile(unit_pattern())

        def word_pieces(texts: pa.Array) -> pa.Array:
            ids, caches = broadcast_state.value

            def map_word(word: str) -> list:
                return [
                    item
                    for unit in pattern.findall(word)
                    for item in map_unit(unit, ids)
                ]

            cached = caches.setdefault(item_type, lru_cache(CACHED_WORDS)(map_word))
            return _map_words(
                texts,
                lambda word: (map_word if len(word) > MAX_UNIT_LENGTH else cached)(
                    word
                ),
                item_type,
            )

        return word_pieces


class WholeWords(ColumnTokenizer):
    """A small vocabulary of whole words, with ids after the four special tokens. It runs in the JVM."""

    MAX_WORDS = 100_000
    special = SpecialIds(cls=0, pad=1, sep=2, unk=3)

    def __init__(self, vocabulary: Sequence[str]):
        self._check_size(len(vocabulary))
        self.ids = {
            **{word: index for index, word in enumerate(vocabulary, start=4)},
            SEP: self.special.sep,
        }

    @classmethod
    def fit(cls, pairs: DataFrame, size: int = 500) -> "WholeWords":
        """Build a vocabulary of the `size` most frequent words across both text columns, breaking ties by word."""
        cls._check_size(size)
        word_counts = (
            pairs.select(
                F.explode(cls._units(F.concat_ws(" ", *TEXT_COLUMNS))).alias("word")
            )
            .filter(F.col("word") != SEP)
            .groupBy("word")
            .count()
        )
        return cls(
            [
                row.word
                for row in word_counts.orderBy(F.desc("count"), "word")
                .limit(size)
                .collect()
            ]
        )

    def encode(self, text: ColumnOrName) -> Column:
        # Spark map lookups are linear scans, so hash the vocabulary into buckets of small maps.
        buckets = [{} for _ in self.ids]
        for word, token_id in self.ids.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = token_id
        hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")

        def lookup_word_id(word: Column) -> Column:
            bucket = F.get(
                hash_table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
            )
            return F.coalesce(F.try_element_at(bucket, word), F.lit(self.special.unk))

        return F.transform(self._units(text), lookup_word_id)

    @staticmethod
    def _units(text: ColumnOrName) -> Column:
        return words(F.replace(text, F.lit(SEP), F.lit(f" {SEP} ")))

    @classmethod
    def _check_size(cls, size: int) -> None:
        if size > cls.MAX_WORDS:
            raise TableTooLargeError(
                f"use WordPieces for more than {cls.MAX_WORDS:,} words"
            )


class PretrainedTokenizer(ColumnTokenizer):
    """A model's own `tokenizer.json`, run by the optional `tokenizers` package."""

    def __init__(
        self,
        spark: SparkSession,
        definition: str,
        special: Sequence[str] = SPECIAL_TOKENS,
    ):
        tokenizer = _load_pretrained(definition)
        if tokenizer.get_vocab_size() > MAX_VOCABULARY:
            raise TableTooLargeError(
                f"the vocabulary has more than {MAX_VOCABULARY:,} tokens"
            )
        self.special = SpecialIds(*map(tokenizer.token_to_id, special))
        if None in (self.special.cls, self.special.pad, self.special.sep):
            raise ValueError(
                f"the tokenizer lacks one of the special tokens {list(special[:3])}"
            )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: ColumnOrName) -> Column:
        definition = self._definition

        @F.arrow_udf("array<bigint>")
        def pretrained_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_pretrained(definition.value)
            for texts in batches:
                encodings = tokenizer.encode_batch(
                    texts.fill_null("").to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [encoding.ids for encoding in encodings],
                    pa.list_(pa.int64()),
                    mask=texts.is_null(),
                )

        return pretrained_tokens(text)


def _load_pretrained(definition: str):
    try:
        import tokenizers
    except ImportError as error:
        raise ImportError(
            "a tokenizer.json needs the 'tokenizers' package on every machine"
        ) from error
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
