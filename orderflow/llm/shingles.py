"""Word shingling and MinHash keys for locality-sensitive hashing (LSH)."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderflow.llm.arrays import (
    lengths_to_offsets,
    changes,
    splitmix64_mix,
    multipliers,
    decode_strings,
)
from orderflow.llm.words import compute_masked_hashes, non_spaces, split_words

SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding (Andoni and Indyk, 2006; Christiani, 2019).

    A left and a right collection each hold `halves` half keys of `rows` minhashes. Every (left, right)
    pair forms the key of one hash table, so the defaults give 576 tables with keys of six minhashes
    from only 144 minhashes, where independent bands would need 3,456.
    """

    halves: int = 24
    rows: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key (4e-6 at 0.75 by default)."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a row of 64-bit half keys per set: even keys for the left collection, odd keys for the right."""
        offsets = lengths_to_offsets(list(map(len, sets)))
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        shingles = (splitmix64_mix(np.concatenate(sets)) >> 32).astype(np.uint32)
        permutations = (
            multipliers(2 * self.halves * self.rows, seed=2)
            .astype(np.uint32)
            .reshape(-1, self.rows)
        )
        keys = np.zeros((len(sets), 2 * self.halves), np.uint64)
        for half_idx, factors in enumerate(permutations):
            key = np.full(len(non_empty_idx), half_idx << 32, np.uint64)
            for factor in factors:
                key = splitmix64_mix(
                    key + np.minimum.reduceat(shingles * factor, offsets[non_empty_idx])
                )
            keys[non_empty_idx, half_idx] = (key << 1) | (half_idx % 2)
        return keys.view(np.int64)


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_size`
    produces a single shingle, and a text with no words produces none.
    """
    words = split_words(decode_strings(texts), non_spaces())
    shingles = compute_masked_hashes(words.hashes, "1" * shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            yield compute_masked_hashes(
                words.hashes[start:end], "1" * max(end - start, 1)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            yield sorted_shingles[changes(sorted_shingles)]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()
