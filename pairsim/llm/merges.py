"""Apply byte-level BPE merges to vectorized batches of words."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pairsim.llm.texts import concat_utf8_bytes, lengths_to_offsets, slice_by_weight

# The vocabulary maps each printable Latin-1 byte to itself, and the other bytes, in order, to U+0100 onwards.
UNPRINTABLE = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte
    for byte in range(256)
]
UNICODE_TO_BYTE = {code_point: byte for byte, code_point in enumerate(BYTE_TO_UNICODE)}

# One merge per word per pass is quadratic in word length, so longer words are merged individually using a heap.
MAX_WORD_BYTES = 32

# Small enough for a batch's arrays to stay in the CPU cache between passes.
BYTES_PER_BATCH = 2**16

NOT_FOUND = -1


class MergeTable:
    """The ranked merges of a tokenizer. `tokens` maps the bytes of each vocabulary entry to its id."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        model_config = json.loads(tokenizer.to_str())["model"]
        vocab = model_config["vocab"]
        merges = model_config["merges"]
        self.tokens = {
            token.translate(UNICODE_TO_BYTE).encode("latin-1", "ignore"): vocab[token]
            for token in vocab
        }
        self.byte_ids = np.array(
            [vocab.get(chr(code_point), NOT_FOUND) for code_point in BYTE_TO_UNICODE]
        )
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        # Keep the last rank of a duplicate merge, as the tokenizers library does.
        mask = ~pairs.duplicated(keep="last")
        self.pairs = pairs[mask]
        self.results = np.array([vocab["".join(pair)] for pair in merges], np.int64)[
            mask
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs with no merge rule rank last."""
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _merge_together(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode a batch of words. Each pass applies every word's lowest-rank merge, taking the leftmost on ties."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        no_merge = len(self.pairs)
        ids = self.byte_ids[np.frombuffer(concat_utf8_bytes(words), np.uint8)]
        if NOT_FOUND in ids:
            return self.merge_each(words)
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = no_merge
        while True:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge
            if not has_merge.any():
                return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            pos = best[has_merge] % 2**32
            ids[pos], ranks[pos] = self.results[ranks[pos]], no_merge
            pos_with_prev = pos[pos > offsets[:-1][has_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][has_merge]]
            ranks[pos_with_prev - 1] = self._ranks(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            ranks[pos_with_next] = self._ranks(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            ids[pos + 1] = NOT_FOUND
            remaining = np.flatnonzero(ids != NOT_FOUND)
            ids = ids[remaining]
            ranks = ranks[remaining]
            offsets = offsets - lengths_to_offsets(has_merge)

    def merge_each(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode words one at a time with the tokenizer's own model, which also handles out-of-vocabulary bytes."""
        mapped_words = (
            word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
            for word in words.to_pylist()
        )
        ids = (
            [token.id for token in self.model.tokenize(mapped_word)]
            for mapped_word in mapped_words
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Return each word's token ids. Words are batched by length, since similar lengths need similar pass counts."""
        sizes = pc.binary_length(words).to_numpy()
        is_short = (sizes > 0) & (sizes <= MAX_WORD_BYTES)
        short, long = np.flatnonzero(is_short), np.flatnonzero(~is_short)
        short = short[np.argsort(sizes[short].astype(np.uint8), kind="stable")]
        batched_ids = [
            self._merge_together(words.take(short[chunk]))
            for chunk in slice_by_weight(sizes[short], BYTES_PER_BATCH)
        ]
        fallback_ids = self.merge_each(words.take(long))
        return pa.concat_arrays([*batched_ids, fallback_ids]).take(
            np.argsort(np.concatenate([short, long]))
        )
