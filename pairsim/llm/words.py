"""Shared tokenizer helpers for splitting a batch of texts into words and encoding each distinct word once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return Path(folder, name)


def split_into_words(
    code_points: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.LargeListArray:
    """Split each text from `to_code_points` into words. `is_boundary` marks each word's start and each text's end."""
    boundaries = np.flatnonzero(is_boundary)
    data = code_points.tobytes().decode("utf-32-le").encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def encode_deduplicated(
    words: pa.LargeListArray, encode: Callable[[pa.LargeStringArray], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each text. `encode` maps the distinct words to their token ids."""
    distinct = pc.dictionary_encode(words.values)
    ids_per_word = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
