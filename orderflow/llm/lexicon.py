"""Fuzzy lexicon lookup by intersecting Levenshtein automata with a trie.

Each word has its own automaton, in the bit-parallel form of Wu and Manber (1992): bit i of state e is
set if the word's first i characters are within e edits of the current trie path. A single traversal
advances the automata of all words together, and a word is pruned once it has no active state bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from orderflow.llm.words import Words, code_points

STEM_WILDCARD = "*"
# A state has one bit per character of the word, plus one for the empty prefix. Most fit in a machine word.
STATE_BITS = 32
# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTHS = (5, 8)
MASK_CELLS = 2**23


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    word: int | None = None
    stem: int | None = None
    most_edits: int = 0


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance allowed for a term. Stems allow no edits."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= length for length in EDIT_LENGTHS)
    )


class Lexicon:
    """A trie of terms. Each term is a single word over `alphabet`, or a stem like `idiot*` that matches by prefix."""

    def __init__(self, terms: Sequence[str], alphabet: np.ndarray):
        encoded_terms = [
            alphabet[code_points(term.removesuffix(STEM_WILDCARD))].tolist()
            for term in terms
        ]
        for term, codes in zip(terms, encoded_terms):
            if not (codes and all(codes)):
                raise ValueError(f"A term is one word, unlike {term!r}")
        # Enough state bits to cover the longest word prefix that any term can match.
        self.widest_state = (
            max(map(len, encoded_terms), default=0) + len(EDIT_LENGTHS) + 1
        )
        self.alphabet = alphabet
        self.characters = np.array(
            sorted({0, *(code for codes in encoded_terms for code in codes)})
        )
        self.edits = list(map(allowed_edits, terms))
        self.root = _Node()
        for term_id, (term, codes) in enumerate(zip(terms, encoded_terms)):
            node = self.root
            for symbol in np.searchsorted(self.characters, codes).tolist():
                node = node.children.setdefault(symbol, _Node())
                node.most_edits = max(node.most_edits, self.edits[term_id])
            if term.endswith(STEM_WILDCARD):
                node.stem = term_id
            else:
                node.word = term_id

    def search(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Return all matches of the selected words as rows of (position in `word_indices`, term id, edit distance)."""
        codes = self.alphabet[code_points(words.joined)]
        starts = words.starts[word_indices]
        lengths = words.ends[word_indices] - words.starts[word_indices]
        matches = [np.empty((0, 3), np.int64)]
        batch_size = MASK_CELLS // len(self.characters)
        is_wide = np.minimum(lengths + 1, self.widest_state) > STATE_BITS
        for group, bits in (
            (np.flatnonzero(~is_wide), STATE_BITS),
            (np.flatnonzero(is_wide), self.widest_state),
        ):
            for batch in (
                group[offset : offset + batch_size]
                for offset in range(0, len(group), batch_size)
            ):
                masks = self._character_masks(
                    codes, starts[batch], lengths[batch], bits
                )
                # Each word's accepting bit, or 0 if the word is too long to match a term in full.
                accept_masks = np.array(
                    [*(1 << bit for bit in range(bits)), 0], masks.dtype
                )[lengths[batch].clip(max=bits)]
                states = [
                    np.full_like(accept_masks, 2 ** (edits + 1) - 1)
                    for edits in range(len(EDIT_LENGTHS) + 1)
                ]
                for matched, term_id, edits in self._walk(
                    self.root, np.arange(len(batch)), states, masks, accept_masks
                ):
                    matches.append(
                        np.column_stack(
                            np.broadcast_arrays(batch[matched], term_id, edits)
                        )
                    )
        return np.vstack(matches)

    def _character_masks(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bits: int
    ) -> np.ndarray:
        """Build the state transition bitmasks, indexed by lexicon character and word."""
        masks = np.zeros(
            (len(self.characters), len(starts)),
            np.uint32 if bits == STATE_BITS else object,
        )
        word_indices = np.arange(len(starts))
        for position in range(bits - 1):
            word_indices = word_indices[lengths[word_indices] > position]
            characters = codes[starts[word_indices] + position]
            symbols = np.searchsorted(self.characters, characters, side="right") - 1
            masks[symbols * (self.characters[symbols] == characters), word_indices] |= (
                2 << position
            )
        return masks

    def _walk(
        self,
        node: _Node,
        word_indices: np.ndarray,
        states: list[np.ndarray],
        masks: np.ndarray,
        accept_masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Traverse the subtree at `node`, yielding (matching word indices, term id, edit distance) for each term."""
        if node.stem is not None:
            yield word_indices[
                (states[0] & ~accept_masks[word_indices]) != 0
            ], node.stem, 0
        if node.word is not None:
            already_matched = np.zeros(len(word_indices), bool)
            for edits in range(self.edits[node.word] + 1):
                is_match = (states[edits] & accept_masks[word_indices]) != 0
                yield word_indices[is_match & ~already_matched], node.word, edits
                already_matched |= is_match

        for symbol, child in node.children.items():
            mask = masks[symbol][word_indices]
            next_states = [(states[0] << 1) & mask]
            for edits in range(1, child.most_edits + 1):
                matched = (states[edits] << 1) & mask
                deleted = states[edits - 1]
                substituted_or_inserted = (deleted | next_states[-1]) << 1
                next_states.append(matched | deleted | substituted_or_inserted)
            active = np.flatnonzero(next_states[-1])
            if len(active):
                yield from self._walk(
                    child,
                    word_indices[active],
                    [state[active] for state in next_states],
                    masks,
                    accept_masks,
                )
