"""Compute exact counts of all frequent phrases (word n-grams), with one pass over the texts per phrase length.

Each task dictionary-encodes its words and counts phrases in a HAT-trie. A subtree holds the phrases that share all but
their last word, and is hash-partitioned by that prefix. When the trie is full it spills one run per partition, made of
whole subtrees that are each sorted by last word. Runs are shuffled to their partition and merged there. To limit skew,
hot prefixes are sharded by last word.

An n-gram can be frequent only if both of its (n-1)-grams are. A size-capped Bloom filter of frequent (n-1)-grams keeps
most other phrases out of the trie. False positives are counted as usual and then dropped by the minimum count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.guards import require_positive
from pairsim.llm.byte_words import split_words
from pairsim.llm.hat_trie import HASH_MULTIPLIER, HatTrie
from pairsim.llm.texts import (
    concat_utf8_bytes,
    limit_arrow_batch_bytes,
    lengths_to_offsets,
    slice_by_weight,
    rebatch_by_text_size,
    sanitize_text,
)
from pairsim.operators.lookup import SALTS_PER_TASK
from pairsim.operators.selection import union_all
from pairsim.session import get_shuffle_partitions
from pairsim.sources.scratch import materialize

SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
UNKNOWN_LANG = "und"

# A task spills when it holds this many phrases. Each dictionary word uses the memory of several phrases.
SPILL_KEYS = 2**21
KEYS_PER_WORD = 3
MERGE_ENTRIES = 2**18

# The Bloom filter has one 64-bit word per two phrases, capped at 64 MB.
MAX_FILTER_WORDS = 2**23
FILTER_SHIFTS = (40, 46, 52, 58)

# Prefix partitions are merged in memory, so use enough of them to keep each within this many occurrences.
MIN_PARTITIONS = 512
PARTITION_OCCURRENCES = 2**22

PREFIX_KEY = ["partition", "prefix", "lang", "shard"]
SUBTREE_SCHEMA = "STRUCT<prefix: STRING, lang: STRING, shard: INT, words: STRING, counts: ARRAY<BIGINT>>"
RUN_SCHEMA = f"partition BIGINT, subtrees ARRAY<{SUBTREE_SCHEMA}>"
COUNT_SCHEMA = "lang STRING, phrase STRING, count BIGINT, fingerprint BIGINT"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = hashes * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs. Collisions never affect the counts."""
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(1, offsets[-1] + 1) - np.repeat(offsets[:-1], lengths)
    byte_hashes = _mix_hashes(
        (256 * positions + np.frombuffer(concat_utf8_bytes(words), np.uint8)).view(
            np.uint64
        )
    )
    return np.diff(np.insert(byte_hashes.cumsum(), 0, 0)[offsets])


def _fingerprint_phrases(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine language and word hashes into one fingerprint per phrase, deterministic across tasks."""
    return reduce(lambda acc, x: _mix_hashes(acc + x), hashes, 0)


@dataclass(frozen=True)
class _Prefixes:
    """Summary of the previous pass's frequent phrases: a Bloom filter and shard counts for hot prefixes."""

    filter_words: np.ndarray
    hot: np.ndarray
    hot_shards: np.ndarray
    n_partitions: int
    other_shards: int = 1

    @classmethod
    def of_single_words(cls, n_shards: int) -> "_Prefixes":
        """Build the summary for the unigram pass, where the prefix is just the language: always frequent and hot."""
        empty = np.zeros(0, np.uint64)
        return cls(
            ~np.zeros(1, np.uint64),
            empty,
            empty,
            max(MIN_PARTITIONS, n_shards),
            n_shards,
        )

    @classmethod
    def of(cls, frequent: DataFrame, n_shards: int) -> "_Prefixes | None":
        """Summarize `frequent`, or return None if it is empty. At most `n_shards` phrases exceed a shard's quota."""
        n_phrases, total = frequent.agg(F.count("*"), F.sum("count")).first()
        if not n_phrases:
            return None
        filter_words = np.zeros(
            min(2 ** (n_phrases // 2).bit_length(), MAX_FILTER_WORDS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        slots = frequent.groupBy(F.col("fingerprint").bitwiseAND(len(filter_words) - 1))
        slot_masks = slots.agg(F.bit_or(F.expr(mask_sql))).toArrow()
        filter_words[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()

        quota = math.ceil(total / n_shards)
        hot = (
            frequent.filter(F.col("count") > quota)
            .select("fingerprint", F.ceil(F.col("count") / quota))
            .toArrow()
        )
        fingerprints, shard_counts = (
            column.to_numpy().astype(np.uint64) for column in hot.columns
        )
        order = np.argsort(fingerprints)
        n_partitions = max(
            MIN_PARTITIONS, n_shards, math.ceil(total / PARTITION_OCCURRENCES)
        )
        return cls(
            filter_words.view(np.uint64),
            fingerprints[order],
            shard_counts[order],
            n_partitions,
        )

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        slot_masks = self.filter_words[
            fingerprints.view(np.int64) & (len(self.filter_words) - 1)
        ]
        all_bits_set = 1
        for shift in FILTER_SHIFTS:
            all_bits_set = all_bits_set & (slot_masks >> ((fingerprints >> shift) & 63))
        return all_bits_set.astype(bool)

    def shards(self, fingerprints: np.ndarray) -> np.ndarray:
        shard_counts = np.full(len(fingerprints), self.other_shards, np.uint64)
        is_hot = np.isin(fingerprints, self.hot)
        shard_counts[is_hot] = self.hot_shards[
            np.searchsorted(self.hot, fingerprints[is_hot])
        ]
        return shard_counts


class _PhraseCounter:
    """A task's counts of `length`-word phrases since its last spill. The first id in each key is the language."""

    def __init__(self, length: int, prefixes: _Prefixes):
        self.length, self.prefixes = length, prefixes
        self.trie = HatTrie(length + 1)
        self.words = pa.array([], pa.string())
        self.hashes = np.zeros(0, np.uint64)

    @property
    def size(self) -> int:
        return self.trie.size + KEYS_PER_WORD * len(self.words)

    def _number(self, batch_vocab: pa.Array) -> np.ndarray:
        """Return each word's index in the `words` dictionary, appending any new words."""
        batch_vocab, ids = batch_vocab.cast(pa.string()), np.full(
            len(batch_vocab), -1, np.int32
        )
        vocab_indices = pc.index_in(self.words, batch_vocab)
        ids[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        new_words = batch_vocab.filter(ids < 0)
        ids[ids < 0] = len(self.words) + np.arange(len(new_words))
        self.words, self.hashes = pa.concat_arrays([self.words, new_words]), np.append(
            self.hashes, _hash_words(new_words)
        )
        return ids

    def add(self, batch: pa.RecordBatch) -> None:
        words = split_words(batch["text"], SPACES, BREAKS)
        langs = pc.dictionary_encode(batch["lang"])
        n_starts = len(words.places) - self.length + 1
        if n_starts < 1:
            return
        ids = self._number(words.distinct)[words.places]
        lang_ids = np.repeat(
            self._number(langs.dictionary)[langs.indices.to_numpy()], words.per_text
        )
        is_candidate = words.pieces[:n_starts] == words.pieces[-n_starts:]
        if self.length > 1:
            hashes = self.hashes[ids]
            prefix_hashes = [
                self.hashes[lang_ids],
                *(hashes[offset:] for offset in range(self.length - 1)),
            ]
            maybe_frequent = self.prefixes.may_hold(
                _fingerprint_phrases(col[: n_starts + 1] for col in prefix_hashes)
            )
            is_candidate &= maybe_frequent[:-1] & maybe_frequent[1:]
        starts = np.flatnonzero(is_candidate)
        keys = np.stack(
            [lang_ids[starts], *(ids[starts + offset] for offset in range(self.length))]
        )
        self.trie.add(keys, np.ones(len(starts), np.int64))

    def _subtrees(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per prefix and shard: space-joined last words in byte order, and their counts."""
        vocab = self.words
        ranks = pc.rank(self.words).to_numpy()
        for keys, counts in self.trie.subtrees():
            fingerprints = _fingerprint_phrases(self.hashes[keys[:-1]])
            shards = self.hashes[keys[-1]] % self.prefixes.shards(fingerprints)
            groups = np.vstack([keys[:-1], shards.astype(np.int32)])
            order = np.lexsort([ranks[keys[-1]], *groups[::-1]])
            starts = np.flatnonzero(
                np.diff(groups.take(order, axis=1), prepend=-1).any(axis=0)
            )
            group_keys = groups.take(order[starts], axis=1)
            offsets = np.append(starts, len(order))
            partitions = (
                _mix_hashes((fingerprints + shards)[order[starts]])
                % self.prefixes.n_partitions
            )
            prefixes = _join_words(
                np.arange(len(starts) + 1) * (self.length - 1),
                vocab.take(group_keys[1:-1].T.ravel()),
            )
            key_columns = [
                partitions.astype(np.int64),
                prefixes,
                vocab.take(group_keys[0]),
                group_keys[-1],
            ]
            value_columns = [
                _join_words(offsets, vocab.take(keys[-1][order])),
                _to_list_array(offsets, counts[order]),
            ]
            yield pa.record_batch(
                [*key_columns, *value_columns], [*PREFIX_KEY, "words", "counts"]
            )

    def spill(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered counts as one run of `subtrees` per `partition`."""
        if not self.trie.size:
            return
        subtrees = pa.concat_batches(list(self._subtrees())).sort_by("partition")
        partitions, starts = np.unique(
            subtrees["partition"].to_numpy(), return_index=True
        )
        grouped = _to_list_array(
            np.append(starts, len(subtrees)),
            subtrees.drop_columns("partition").to_struct_array(),
        )
        runs = pa.record_batch({"partition": partitions, "subtrees": grouped})
        sizes = np.add.reduceat(
            pc.list_value_length(subtrees["counts"]).to_numpy(), starts
        )
        yield from (runs[chunk] for chunk in slice_by_weight(sizes, MERGE_ENTRIES))


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _join_words(offsets: np.ndarray, words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join(_to_list_array(offsets, words), " ")


def _spill_runs(
    length: int, prefixes: Broadcast, spill_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _PhraseCounter(length, prefixes.value)
    for batch in rebatch_by_text_size(batches):
        counter.add(batch)
        if counter.size >= spill_keys:
            yield from counter.spill()
            counter = _PhraseCounter(length, prefixes.value)
    yield from counter.spill()


def _merge_subtrees(trees: pa.RecordBatch) -> pa.RecordBatch:
    """Merge subtrees with the same prefix key, summing their counts. The stable sort exploits their presorted runs."""
    trees = trees.sort_by([(name, "ascending") for name in PREFIX_KEY])
    changed = [
        pc.not_equal(trees[name][1:], trees[name][:-1]).to_numpy(zero_copy_only=False)
        for name in PREFIX_KEY
    ]
    is_group_start = np.append(True, np.any(changed, axis=0))
    words = pc.dictionary_encode(pc.split_pattern(trees["words"], " ").flatten())
    vocab_order = pc.sort_indices(words.dictionary).to_numpy()
    group_ids = np.repeat(
        is_group_start.cumsum() - 1, pc.list_value_length(trees["counts"]).to_numpy()
    )
    keys = (
        group_ids * len(vocab_order) + np.argsort(vocab_order)[words.indices.to_numpy()]
    )
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    counts = np.add.reduceat(trees["counts"].flatten().to_numpy()[order], starts)
    offsets = lengths_to_offsets(np.bincount(group_ids[order[starts]]))
    merged = _join_words(offsets, words.take(order[starts]).dictionary_decode())
    group_keys = trees.select(PREFIX_KEY).filter(is_group_start)
    return pa.RecordBatch.from_arrays(
        [*group_keys.columns, merged, _to_list_array(offsets, counts)],
        schema=trees.schema,
    )


def _extract_frequent_phrases(
    trees: pa.RecordBatch, length: int, min_count: int
) -> pa.RecordBatch:
    """Return the phrases in fully merged subtrees that occur at least `min_count` times."""
    counts = trees["counts"].flatten()
    frequent_indices = np.flatnonzero(counts.to_numpy() >= min_count)
    group_keys = trees.select(PREFIX_KEY).take(
        pc.list_parent_indices(trees["counts"]).take(frequent_indices)
    )
    last_words = pc.split_pattern(trees["words"], " ").flatten().take(frequent_indices)
    phrases = (
        pc.binary_join_element_wise(group_keys["prefix"], last_words, " ")
        if length > 1
        else last_words
    )
    hashes = _hash_words(pc.split_pattern(phrases, " ").flatten()).reshape(-1, length)
    fingerprints = _fingerprint_phrases(
        [_hash_words(group_keys["lang"]), *hashes.T]
    ).view(np.int64)
    columns = [group_keys["lang"], phrases, counts.take(frequent_indices), fingerprints]
    return pa.record_batch(columns, ["lang", "phrase", "count", "fingerprint"])


def _merge_runs(
    length: int, min_count: int, merge_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge runs that arrive sorted by partition. Only the last partition stays buffered between merges."""
    buffer, n_entries, limit = [], 0, merge_entries
    for runs in batches:
        partitions = runs["partition"].take(pc.list_parent_indices(runs["subtrees"]))
        buffer.append(
            pa.RecordBatch.from_struct_array(runs["subtrees"].flatten()).add_column(
                0, "partition", partitions
            )
        )
        n_entries += len(buffer[-1]["counts"].flatten())
        if n_entries >= limit:
            merged = _merge_subtrees(pa.concat_batches(buffer))
            n_complete = np.searchsorted(merged["partition"], partitions[-1].as_py())
            yield _extract_frequent_phrases(merged[:n_complete], length, min_count)
            buffer = [merged[n_complete:]]
            n_entries = len(merged["counts"][n_complete:].flatten())
            limit = max(merge_entries, 2 * n_entries)
    if buffer:
        yield _extract_frequent_phrases(
            _merge_subtrees(pa.concat_batches(buffer)), length, min_count
        )


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, spill_keys: int = SPILL_KEYS
) -> DataFrame:
    """Return `lang`, `phrase`, `length` and `count` for all words, and for longer phrases with count >= `min_count`.

    A-Z is lowercased and words are split on spaces and tabs. Phrases never cross `.,;:!?` or line breaks, and
    overlapping occurrences are all counted. A null `lang` becomes 'und', null and empty texts have no words,
    duplicate rows are counted each time, and other columns are ignored. A task buffers about `spill_keys` phrases and
    needs about 25 bytes of memory per byte of its longest text.
    """
    require_positive(min_count=min_count, max_words=max_words, spill_keys=spill_keys)
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANG)
    )
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    n_shards = SALTS_PER_TASK * get_shuffle_partitions(spark)
    levels = []
    for length in range(1, max_words + 1):
        if not levels:
            prefixes = _Prefixes.of_single_words(n_shards)
        elif not (
            prefixes := _Prefixes.of(
                levels[-1].filter(F.col("count") >= min_count), n_shards
            )
        ):
            break
        broadcast_prefixes = spark.sparkContext.broadcast(prefixes)
        runs = texts.mapInArrow(
            partial(_spill_runs, length, broadcast_prefixes, spill_keys), RUN_SCHEMA
        )
        merge = partial(
            _merge_runs,
            length,
            min_count if levels else 1,
            min(spill_keys, MERGE_ENTRIES),
        )
        counts = (
            runs.repartition("partition")
            .sortWithinPartitions("partition")
            .mapInArrow(merge, COUNT_SCHEMA)
        )
        levels.append(
            materialize(counts, "phrases").withColumn("length", F.lit(length))
        )
        broadcast_prefixes.destroy()
    return union_all(levels).select("lang", "phrase", "length", "count")
