"""Traverse the prefix trie of a shard of conversations using vertical bitmaps (Ayres et al., "SPAM", 2002).

Bit i represents the shard's i-th conversation. An inverted index maps each (position, turn) to the bitset of
conversations with that turn at that position. A node's children are the intersections of its bitset with the
postings of the next position, so the trie is traversed depth-first without being materialized.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

KEY_BYTES = 16
ROOT_KEY = bytes(KEY_BYTES)


class TurnSegment(NamedTuple):
    """Digests and word counts of a conversation's turns after a `depth`-turn prefix that ends at the node `top`."""

    conv_id: int
    depth: int
    top: bytes
    words_before: int
    turns: list[bytes]
    words: list[int]
    is_last: bool


class TrieNode(NamedTuple):
    """One shard's partial aggregate for a node. words_before is the word count from the root through its parent."""

    node: bytes
    parent: bytes | None
    depth: int
    words_before: int
    words: int
    n_convs: int
    members: list[int]
    ends: list[int]


def walk_shard(segments: Sequence[TurnSegment]) -> Iterator[TrieNode]:
    """Yield the trie nodes on the segments' paths. `members` and `ends` preserve the order of the segments."""
    postings = defaultdict(int)
    bits_by_root = defaultdict(int)
    bits_by_length = defaultdict(int)
    last_segment_bits = 0
    for index, segment in enumerate(segments):
        bit = 1 << index
        bits_by_root[segment.top] |= bit
        bits_by_length[len(segment.turns)] |= bit
        last_segment_bits |= bit * segment.is_last
        for posting in enumerate(segment.turns):
            postings[posting] |= bit

    def get_conv_ids(bits: int) -> list[int]:
        return [segments[index].conv_id for index in _iter_set_bits(bits)]

    for subtree_root, subtree_bits in bits_by_root.items():
        first = segments[_lowest_bit(subtree_bits)]
        stack = [(subtree_bits, 0, sha256(), subtree_root, None, first.words_before, 0)]
        while stack:
            bits, position, path_hash, node, parent, words_before, words = stack.pop()
            ending_bits = bits & bits_by_length[position]
            # Any other subtree root is the last node of an earlier segment and is emitted with that segment.
            if position or subtree_root == ROOT_KEY:
                id_lists = get_conv_ids(bits), get_conv_ids(
                    ending_bits & last_segment_bits
                )
                yield TrieNode(
                    node,
                    parent,
                    first.depth + position,
                    words_before,
                    words,
                    bits.bit_count(),
                    *id_lists
                )
            remaining = bits ^ ending_bits
            while remaining:
                child_segment = segments[_lowest_bit(remaining)]
                child = bits & postings[position, child_segment.turns[position]]
                remaining ^= child
                child_hash = path_hash.copy()
                child_hash.update(child_segment.turns[position])
                key = descendant_key(subtree_root, child_hash.digest())
                stack.append(
                    (
                        child,
                        position + 1,
                        child_hash,
                        key,
                        node,
                        words_before + words,
                        child_segment.words[position],
                    )
                )


def descendant_key(ancestor_key: bytes, path_digest: bytes) -> bytes:
    """Return a node's shard-independent key from its ancestor's key and the hash of the turn digests between them."""
    return sha256(ancestor_key + path_digest).digest()[:KEY_BYTES]


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_bit(bits)
        bits &= bits - 1
