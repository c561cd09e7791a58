"""A HAT-trie (Askitis and Sinha, 2007) that counts fixed-length sequences of word ids in batches.

A trie node range-partitions keys by their next word id, and each range has a hash container of key suffixes. A
container that exceeds its size limit is split into narrower ranges. If all its keys share the same next word, it
bursts into a new node instead. The trie is therefore deep only under common prefixes, and every container stays
small enough to fit in the CPU cache.

Keys are matrices with one row per word and one column per sequence.
"""

from collections.abc import Iterator

import numpy as np

MAX_CONTAINER_KEYS = 2**15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Entries = tuple[np.ndarray, np.ndarray]


class Container:
    """A hash table with linear probing and a maximum load factor of 0.5. A count of 0 marks an empty slot."""

    def __init__(self, width: int):
        self._allocate(width, 1)

    def _allocate(self, width: int, bits: int) -> None:
        self.keys, self.counts = np.zeros((width, 2**bits), np.int32), np.zeros(
            2**bits, np.int64
        )
        self.bits, self.size = bits, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if (min_capacity := 2 * (self.size + len(counts))) > len(self.counts):
            old_entries = self.entries()
            self._allocate(len(keys), min_capacity.bit_length())
            self._probe(*old_entries)
        self._probe(keys, counts)

    def _probe(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = np.zeros(len(counts), np.uint64)
        for ids in keys:
            hashes = (
                (hashes ^ (hashes >> 32)) + ids.astype(np.uint64)
            ) * HASH_MULTIPLIER
        slots = (hashes >> (64 - self.bits)).astype(np.intp)
        while len(slots):
            # Resolve collisions on an empty slot: each key writes its index, and the one read back is inserted.
            candidates = np.flatnonzero(self.counts[slots] == 0)
            self.counts[slots[candidates]] = candidates
            inserted = candidates[self.counts[slots[candidates]] == candidates]
            self.keys[:, slots[inserted]], self.counts[slots[inserted]] = (
                keys.take(inserted, axis=1),
                0,
            )
            self.size += len(inserted)
            found = (self.keys.take(slots, axis=1) == keys).all(axis=0)
            np.add.at(self.counts, slots, counts * found)
            pending = np.flatnonzero(~found)
            keys = keys.take(pending, axis=1)
            counts = counts[pending]
            slots = (slots[pending] + 1) & (2**self.bits - 1)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self.counts)
        return self.keys.take(occupied, axis=1), self.counts[occupied]


class HatTrie:
    """A trie node and its subtree. `children[i]` holds the keys whose first id is in `[starts[i], starts[i + 1])`."""

    def __init__(self, width: int, container_keys: int = MAX_CONTAINER_KEYS):
        self.width = width
        self.container_keys = container_keys
        self.starts: list[int] = [0]
        self.children: list[Container | HatTrie] = [Container(width)]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key by its count, which must be positive. Duplicate keys are allowed."""
        self._route(keys, counts)
        for index in reversed(range(len(self.children))):
            if (
                isinstance(self.children[index], Container)
                and self.children[index].size > self.container_keys
            ):
                self._burst(index)

    def _route(self, keys: np.ndarray, counts: np.ndarray) -> None:
        child_idx = (np.searchsorted(self.starts, keys[0], side="right") - 1).astype(
            np.min_scalar_type(len(self.starts))
        )
        order = np.argsort(child_idx, kind="stable")
        sizes = np.bincount(child_idx)
        for child, key_idx in zip(self.children, np.split(order, sizes.cumsum()[:-1])):
            if len(key_idx):
                child.add(
                    (keys[1:] if isinstance(child, HatTrie) else keys).take(
                        key_idx, axis=1
                    ),
                    counts[key_idx],
                )

    def _burst(self, index: int) -> None:
        """Split a container into ranges of about half its limit. An id with more keys than that gets its own node."""
        keys, counts = self.children[index].entries()
        ids, sizes = np.unique(keys[0], return_counts=True)
        target_size = max(self.container_keys // 2, 1)
        hot_ids = set(ids[sizes > target_size].tolist())
        splits = ids[1:][np.diff((sizes.cumsum() - sizes) // target_size) > 0].tolist()
        next_start = self.starts[index + 1 : index + 2]
        starts = sorted(
            {
                self.starts[index],
                *splits,
                *hot_ids,
                *(word_id + 1 for word_id in hot_ids),
            }.difference(next_start)
        )
        self.starts[index : index + 1] = starts
        self.children[index : index + 1] = [
            (
                HatTrie(self.width - 1, self.container_keys)
                if start in hot_ids
                else Container(self.width)
            )
            for start in starts
        ]
        self._route(keys, counts)

    def subtrees(self) -> Iterator[Entries]:
        """Yield keys and counts per container, merging batches so keys differing only in the last id stay together."""
        if self.width == 1:
            keys, counts = zip(*(child.entries() for child in self.children))
            yield np.concatenate(keys, axis=1), np.concatenate(counts)
            return
        for start, child in zip(self.starts, self.children):
            if isinstance(child, HatTrie):
                yield from (
                    (np.insert(keys, 0, start, axis=0), counts)
                    for keys, counts in child.subtrees()
                )
            elif child.size:
                yield child.entries()
