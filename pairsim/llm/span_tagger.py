"""A CRF tagger that detects text spans, such as phone numbers, from word shape and context features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.guards import TableTooLargeError
from pairsim.llm.crf import Crf, fit_crf
from pairsim.llm.number_checks import (
    CANDIDATE_NUMBER_PATTERN,
    FAILED,
    UNCHECKED,
    classify_numbers,
)
from pairsim.llm.texts import (
    DIGIT,
    LOWER,
    MARK,
    SPACE,
    UPPER,
    CharacterClassifier,
    to_code_points,
    letter_class,
    sanitize_text,
)
from pairsim.sources.scratch import materialize

FEATURE_BITS = 17
MAX_TRAINING_CHARACTERS = 5_000_000

# Each feature template combines the shapes, words or number validation results at these offsets from a token.
SHAPE_TEMPLATES = (
    (0,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (0, 1, 2),
    (0, 1, 2, 3, 4),
    (-4, -3, -2, -1, 0),
)
WORD_TEMPLATES = ((0,), (-1,), (-2,))
VERDICT_TEMPLATES = ((0,), (-1, 0))

CHARACTER_CLASSIFIER = CharacterClassifier(letter_class)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _classify_batch_numbers(
    texts: pa.StringArray, offsets: np.ndarray
) -> list[tuple[int, int, int]]:
    """Apply `classify_numbers` to a batch, returning positions relative to the start of the batch."""
    return [
        (offsets[row] + start, offsets[row] + end, status)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, CANDIDATE_NUMBER_PATTERN)
        )
        for start, end, status in classify_numbers(texts[row].as_py())
    ]


class Tokens:
    """A batch of texts tokenized into letter runs, digit runs and single symbols. Each line is one sequence.

    A number that passes card or address validation is a single token, regardless of how its digits are grouped.
    `starts` and `ends` are character offsets within the batch, and `offsets` marks the start of each text.
    """

    def __init__(self, texts: pa.StringArray):
        code_points, self.offsets = to_code_points(texts)
        classes = CHARACTER_CLASSIFIER(code_points)
        uncased_classes = np.where(classes == UPPER, LOWER, classes)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (uncased_classes[1:] != uncased_classes[:-1]) | (
            uncased_classes[1:] == MARK
        )
        is_boundary[self.offsets] = True
        numbers = _classify_batch_numbers(texts, self.offsets)
        for start, end, status in numbers:
            is_boundary[start + 1 : end] &= status == FAILED
        boundaries = np.flatnonzero(is_boundary)
        is_token = classes[boundaries[:-1]] != SPACE
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.verdicts = np.full(len(self.starts), UNCHECKED, np.uint8)
        for *span, status in numbers:
            self.verdicts[slice(*np.searchsorted(self.starts, span))] = status

        line_breaks = np.union1d(self.offsets, np.flatnonzero(code_points == ord("\n")))
        self.lengths = np.diff(np.unique(np.searchsorted(self.starts, line_breaks)))

        # A shape encodes the case of a word's first and last letters, a number's length, or the symbol itself. It also
        # encodes whether the token directly follows the previous one, and the validation result of its enclosing number.
        first_class = classes[self.starts].astype(np.uint32)
        last_class = classes[self.ends - 1]
        n_digits = np.minimum(self.ends - self.starts, 20).astype(np.uint32) * (
            self.verdicts <= FAILED
        )
        detail = np.select(
            [first_class == MARK, first_class == DIGIT],
            [code_points[self.starts], n_digits],
            last_class,
        )
        is_adjacent = self.starts == np.roll(self.ends, 1)
        is_adjacent[np.cumsum(self.lengths) - self.lengths] = False
        self.shapes = ((detail * 8 + first_class) * 2 + is_adjacent) * 4 + self.verdicts
        char_hashes = (code_points | 32) * HASH_MULTIPLIER
        self.words = np.add.reduceat(
            char_hashes * (char_hashes >> 15), boundaries[:-1], dtype=np.uint32
        )[is_token]
        self.words[first_class == DIGIT] = 1

    def features(self) -> np.ndarray:
        """Return one row of hashed feature indices per template. Context windows never cross line boundaries."""
        padding = max(
            abs(offset)
            for template in SHAPE_TEMPLATES + WORD_TEMPLATES
            for offset in template
        )
        positions = np.arange(len(self.starts)) + padding * np.repeat(
            np.arange(len(self.lengths)), self.lengths
        )
        n_positions = len(positions) + padding * len(self.lengths)
        rows = []
        sources = (
            (self.shapes, SHAPE_TEMPLATES),
            (self.words, WORD_TEMPLATES),
            (self.verdicts, VERDICT_TEMPLATES),
        )
        for values, templates in sources:
            padded = np.zeros(n_positions + 2 * padding, np.uint32)
            padded[positions + padding] = values
            for template in templates:
                hashed = np.full(n_positions, len(rows) + 1 << 26, np.uint32)
                for offset in template:
                    hashed = (
                        hashed
                        ^ (hashed >> 15)
                        ^ padded[padding + offset :][:n_positions]
                    ) * HASH_MULTIPLIER
                rows.append(hashed[positions] >> (32 - FEATURE_BITS))
        return np.array(rows)


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: tag 0 is outside any span, `2k + 1` begins a span of `kinds[k]`, and `2k + 2` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def find(self, texts: pa.StringArray) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text, with offsets in code points."""
        tokens = Tokens(texts)
        spans = [[] for _ in range(len(texts))]
        tags = self.crf.decode(tokens.features(), tokens.lengths)
        kind_indices = (tags - 1) // 2
        continues = (tags % 2 == 0) & (kind_indices == np.roll(kind_indices, 1))
        continues[np.cumsum(tokens.lengths) - tokens.lengths] = False
        first_tokens = np.flatnonzero((tags > 0) & ~continues)
        last_tokens = np.flatnonzero((tags > 0) & ~np.roll(continues, -1))
        rows = (
            np.searchsorted(tokens.offsets, tokens.starts[first_tokens], side="right")
            - 1
        )
        starts = tokens.starts[first_tokens] - tokens.offsets[rows]
        ends = tokens.ends[last_tokens] - tokens.offsets[rows]
        for row, kind_idx, start, end in zip(
            rows, kind_indices[first_tokens], starts.tolist(), ends.tolist()
        ):
            spans[row].append((self.kinds[kind_idx], start, end))
        return spans


def fit_span_tagger(labelled: DataFrame, max_examples: int = 20_000) -> SpanTagger:
    """Train a tagger on short texts, each fully annotated with `spans` of `kind`, `start` and exclusive `end`.

    Up to `max_examples` distinct rows are sampled by hash and collected to the driver. Raises `TableTooLargeError` if
    they exceed `MAX_TRAINING_CHARACTERS`. Null `spans` are treated as empty, and spans with null fields are ignored.
    Each token is assigned to the last span containing its start. Without labelled spans, the tagger predicts none.
    """
    examples = labelled.select(sanitize_text().alias("text"), "spans").distinct()
    sample = materialize(
        examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples), "examples"
    )
    if (sample.agg(F.sum(F.length("text"))).first()[0] or 0) > MAX_TRAINING_CHARACTERS:
        raise TableTooLargeError(
            f"the examples have over {MAX_TRAINING_CHARACTERS:,} characters; lower max_examples"
        )
    texts, spans = (column.combine_chunks() for column in sample.toArrow().columns)

    tokens = Tokens(texts)
    text_lengths = pc.utf8_length(texts).to_pylist()
    annotations = [
        (span["kind"], offset + np.clip([span["start"], span["end"]], 0, length))
        for offset, length, text_spans in zip(
            tokens.offsets, text_lengths, spans.to_pylist()
        )
        for span in text_spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = tuple(sorted({kind for kind, _ in annotations}))
    tags = np.zeros(len(tokens.starts), np.int64)
    for kind, bounds in annotations:
        first, stop = np.searchsorted(tokens.starts, bounds)
        tags[first:stop] = 2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
    return SpanTagger(
        kinds,
        fit_crf(
            tokens.features(), tokens.lengths, tags, 2**FEATURE_BITS, 2 * len(kinds) + 1
        ),
    )
