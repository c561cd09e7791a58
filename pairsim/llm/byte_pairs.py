"""Byte-level BPE encoding and token counting, with a fast path for whole tokens.

Most pre-tokens (words, numbers, runs of punctuation) are in the vocabulary. That does not guarantee they encode to
one token, as the merge rules may segment them differently. Every vocabulary string is therefore encoded once at load
time. Pre-tokens matching a string that encodes to itself are looked up directly; only the rest go through BPE merges.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pairsim.llm.merges import MergeTable
from pairsim.llm.texts import (
    CharacterClassifier,
    to_code_points,
    lengths_to_offsets,
    text_udf,
    sanitize_text,
)
from pairsim.llm.words import split_into_words, encode_deduplicated

LETTER, NUMBER, OTHER, BLANK = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _character_class(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        BLANK,
    )


CHARACTER_CLASSIFIER = CharacterClassifier(_character_class)


def pre_tokenize(texts: pa.StringArray) -> pa.LargeListArray:
    """Split texts as byte-level BPE does: into contractions, and runs of one character class with any leading space."""
    code_points, offsets = to_code_points(texts)
    classes = CHARACTER_CLASSIFIER(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    split_mask = is_text_boundary.copy()
    split_mask[1:-1] |= classes[1:] != classes[:-1]

    last_whitespace = np.flatnonzero(
        (classes == BLANK) & split_mask[1:] & ~is_text_boundary[1:]
    )
    split_mask[last_whitespace] = True
    split_mask[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        split_mask[matches + 1] = False
        split_mask[matches + len(contraction)] = True
    return split_into_words(code_points, offsets, split_mask)


class BytePairEncoder:
    """A byte-level BPE vocabulary from a `tokenizer.json`. It gives the same tokens as the tokenizers library."""

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        _require_plain_byte_level(config)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"]
        self.n_ids = max([*vocabulary.values(), *self.special_ids.values()]) + 1
        self.whole_tokens, self.whole_ids = _find_whole_tokens(self._merges)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._tokenizer)

    def _encode_pre_tokens(self, pre_tokens: pa.LargeStringArray) -> pa.ListArray:
        """Return the ids of each pre-token, looking up known whole tokens and applying BPE merges to the rest."""
        indices = pc.index_in(pre_tokens, self.whole_tokens)
        is_miss = indices.is_null()
        merged = self._merges.encode(pre_tokens.filter(is_miss))
        merged_indices = pa.array(
            len(self.whole_ids) + np.arange(len(merged)), indices.type
        )
        return pa.concat_arrays([self.whole_ids, merged]).take(
            pc.replace_with_mask(indices, is_miss, merged_indices)
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's token ids. Special tokens are encoded as plain text, so a document cannot inject one."""
        return encode_deduplicated(pre_tokenize(texts), self._encode_pre_tokens)

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        """Count the tokens in each text. A special token such as `<|endoftext|>` counts as one."""
        special_patterns = [
            rf"\Q{token}\E" for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        if not special_patterns:
            return pc.list_value_length(self.encode(texts)).cast(pa.int64())
        segments = pc.split_pattern_regex(texts, "|".join(special_patterns))
        counts_with_separator = (
            pc.list_value_length(self.encode(segments.values)).to_numpy() + 1
        )
        return pa.array(
            np.diff(lengths_to_offsets(counts_with_separator)[segments.offsets]) - 1
        )

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or any(
            [
                config["normalizer"],
                model.get("dropout"),
                pre_tokenizer["add_prefix_space"],
            ]
        )
        or any(
            [model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")]
        )
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no normalizer or dropout is supported"
        )


def _find_whole_tokens(merges: MergeTable) -> tuple[pa.LargeStringArray, pa.ListArray]:
    """Return the vocabulary strings that are valid UTF-8 and encode to exactly their own token, with their ids."""
    valid_utf8 = [
        raw for raw in merges.tokens if raw.decode(errors="ignore").encode() == raw
    ]
    strings = pa.array(valid_utf8, pa.large_string())
    ids = merges.merge_each(strings)
    is_whole = [
        merged == [merges.tokens[raw]]
        for raw, merged in zip(valid_utf8, ids.to_pylist())
    ]
    return strings.filter(is_whole), ids.filter(is_whole)


def with_token_count(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full text, without BOS or EOS tokens. Does not shuffle.

    Null and empty texts count as 0. All rows and other columns are preserved; existing columns with these two names
    are overwritten. A worker needs about 21 bytes of memory per character of its longest text.
    """
    n_tokens = text_udf(encoder.count, "BIGINT")("text")
    return docs.withColumns(
        {"n_bytes": F.octet_length(sanitize_text()).cast("long"), "n_tokens": n_tokens}
    )
