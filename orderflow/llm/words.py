"""Vectorized tokenization of text batches into hashed words.

An *alphabet* is a lookup table indexed by code point. Word separators map to 0 and all other characters
to a positive code, with equivalent characters sharing the same code.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    hash_column,
    multipliers,
)

ASCII_WHITE_SPACE = " \t\n\v\f\r"
# Unicode blocks for kana and Han characters.
UNSPACED_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text i start at bounds[i]; starts and ends are offsets into `joined`."""

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def spelling(self, word_index: int) -> str:
        return self.joined[self.starts[word_index] : self.ends[word_index]]


def split_words(
    texts: list[str], alphabet: np.ndarray, split_unspaced: bool = False
) -> Words:
    """Split texts into runs of alphabet characters, each with a 64-bit hash that depends only on its content.

    With `split_unspaced`, each Chinese or Japanese character is its own word, as these are written without spaces.
    """
    joined = "\n".join(texts)
    points = code_points(joined)
    codes = alphabet[points]
    in_word = codes != 0
    joinable = in_word & ~_build_unspaced_mask()[points] if split_unspaced else in_word
    continues_word = np.concatenate([[False], joinable[:-1] & joinable[1:], [False]])
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded_words = to_binary_column(
        codes[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    hashes = hash_column(encoded_words.dictionary)[encoded_words.indices.to_numpy()]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Words(
        joined, starts, ends, hashes, np.searchsorted(starts, text_starts), text_starts
    )


def compute_masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of len(mask) words, using only the positions where the binary `mask` is "1"."""
    combined = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for offset, factor in enumerate(multipliers(len(mask))):
        if mask[offset] == "1":
            combined += hashes[offset : offset + len(combined)] * factor
    return combined


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def non_spaces() -> np.ndarray:
    """Return the alphabet of all characters except ASCII whitespace, case-folding only A to Z."""
    alphabet = _all_code_points() + 1
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[code_points(ASCII_WHITE_SPACE)] = 0
    return alphabet


@cache
def letters() -> np.ndarray:
    """Return the alphabet that maps all Unicode letters to their lowercase code points."""
    return _build_lowercase_table(np.strings.isalpha(_all_code_points().view("U1")))


@cache
def letters_and_digits() -> np.ndarray:
    """Return the alphabet that maps all Unicode letters and digits to their lowercase code points."""
    return _build_lowercase_table(np.strings.isalnum(_all_code_points().view("U1")))


def _all_code_points() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32)


def _build_lowercase_table(include_mask: np.ndarray) -> np.ndarray:
    alphabet = _all_code_points()
    uppercase_points = np.flatnonzero(np.strings.istitle(alphabet.view("U1")))
    alphabet[uppercase_points] = [
        ord(chr(point).lower()[0]) for point in uppercase_points
    ]
    return alphabet * include_mask


@cache
def _build_unspaced_mask() -> np.ndarray:
    points = _all_code_points()
    return np.any(
        [(first <= points) & (points <= last) for first, last in UNSPACED_RANGES],
        axis=0,
    )
