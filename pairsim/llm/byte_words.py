"""Vectorized, byte-level splitting of a batch of texts into words on ASCII delimiters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairsim.llm.texts import concat_utf8_bytes, lengths_to_offsets


class DictionaryEncodedWords(NamedTuple):
    """All words of a batch in order, as indices into the `distinct` dictionary."""

    distinct: pa.LargeStringArray
    places: np.ndarray
    # Word count of each text.
    per_text: np.ndarray
    # Ascending segment id of each word, shared by words in the same segment of the same text.
    pieces: np.ndarray


def to_lowercase_bytes(
    texts: pa.StringArray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with A-Z lower-cased and `terminator` after each text, and text offsets."""
    lengths = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(concat_utf8_bytes(pc.ascii_lower(texts)), np.uint8)
    return np.insert(
        data, lengths.cumsum(dtype=np.int64), terminator
    ), lengths_to_offsets(lengths + 1)


def split_words(
    texts: pa.StringArray, word_seps: bytes, segment_seps: bytes = b""
) -> DictionaryEncodedWords:
    """Lower-case A-Z, split the texts into segments on the bytes in `segment_seps`, then into words on `word_seps`."""
    data, offsets = to_lowercase_bytes(texts, word_seps[0])
    word_byte, word_sep, segment_sep = range(3)
    class_table = bytes(
        segment_sep if b in segment_seps else word_sep if b in word_seps else word_byte
        for b in range(256)
    )
    classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_word_byte = classes == word_byte
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    buffers = map(
        pa.py_buffer,
        (
            lengths_to_offsets(ends - starts),
            data.tobytes().translate(None, word_seps + segment_seps),
        ),
    )
    encoded = pc.dictionary_encode(
        pa.LargeStringArray.from_buffers(len(starts), *buffers)
    )

    first_words = np.searchsorted(starts, offsets)
    starts_segment = np.zeros(len(starts) + 1, bool)
    starts_segment[first_words] = starts_segment[
        np.searchsorted(starts, np.flatnonzero(classes == segment_sep))
    ] = True
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(first_words),
        starts_segment[:-1].cumsum(),
    )
