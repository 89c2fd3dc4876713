"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

The library takes about a microsecond per byte, but most words in a corpus are repeats. Texts are
therefore split at boundaries no token can span, and each worker caches the encoding of each word.
"""

import os
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_sequence_indices,
    concat_ranges,
    iter_batch_slices,
    decode_strings,
)

if TYPE_CHECKING:
    from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks contain more repeated words, which reduces cache lookups.
TEXT_CHUNK_BYTES = 4 * 2**20
REMEMBERED_BYTES = 64 * 2**20
CHARACTERS_PER_CALL = 2_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)
PROBE_TEXT = "It's 12 o'clock, Zoë.  Isn't it?\n\n\tΟΔΟΣ ends... 東京, x.y   é ́a (1,000.5)!\nno. \n"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir` (default $TOKENIZER_DIR). Executors need the file at the same path."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def encode_documents(
    texts: pa.Array, tokenizer_file: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids, with `end_id` after each text, and per-text offsets. Nulls are treated as empty."""
    ids, offsets = _get_encoder(tokenizer_file).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class Encoder:
    """A caching tokenizer wrapper that produces the same ids as encoding whole texts without special tokens."""

    def __init__(self, tokenizer: "Tokenizer"):
        self.tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._forget()
        # Some vocabularies have tokens that span words. Detect them with a probe and fall back to whole-text encoding.
        probe = pa.array([PROBE_TEXT])
        self.by_word = tokenizer.pre_tokenizer is not None and np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole([PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids, lengths = self._encode_whole(decode_strings(texts))
        return ids, lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_points = _find_split_points(data, text_offsets)
        words = to_binary_column(data, split_points).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        # Copy the ids of the chunk's distinct words into a small lookup table first, so reads stay in the CPU cache.
        lengths = self.bounds[cache_indices + 1] - self.bounds[cache_indices]
        lookup_table = self.ids[concat_ranges(self.bounds[cache_indices], lengths)]
        word_indices = words.indices.to_numpy()
        ids = lookup_table[
            concat_ranges(
                lengths_to_offsets(lengths)[word_indices], lengths[word_indices]
            )
        ]
        return (
            ids,
            lengths_to_offsets(lengths[word_indices])[
                np.searchsorted(split_points, text_offsets)
            ],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any that are missing."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        new_words = np.array(decode_strings(words.take(cache_misses)), object)
        is_joinable = np.array(
            [word[0] in " \n" and not word[-1].isspace() for word in new_words], bool
        )
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_whole),
        ):
            ids, lengths = encode(new_words[mask].tolist())
            cache_indices[cache_misses[mask]] = len(self.words) + np.arange(
                len(lengths)
            )
            self.words = pa.concat_arrays([self.words, words.take(cache_misses[mask])])
            self.bounds = np.concatenate(
                [self.bounds[:-1], len(self.ids) + lengths_to_offsets(lengths)]
            )
            self.ids = np.concatenate([self.ids, ids])
        return cache_indices

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), list(
            map(len, encoded)
        )

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Encode words with leading whitespace as concatenated text, which is twice as fast as one call per word."""
        word_lengths = np.fromiter(map(len, words), np.int64)
        ids = []
        token_counts = []
        for word_slice in iter_batch_slices(word_lengths, CHARACTERS_PER_CALL):
            encoding = self.tokenizer.encode(
                "".join(words[word_slice]), add_special_tokens=False
            )
            token_ends = np.array([end for _, end in encoding.offsets], np.int64)
            word_indices = find_sequence_indices(
                lengths_to_offsets(word_lengths[word_slice]),
                np.maximum(token_ends - 1, 0),
            )
            ids += encoding.ids
            token_counts += np.bincount(
                word_indices, minlength=word_slice.stop - word_slice.start
            ).tolist()
        return np.array(ids, TOKEN_ID_DTYPE), token_counts

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = (
            pa.array([], pa.large_binary()),
            np.empty(0, TOKEN_ID_DTYPE),
            lengths_to_offsets([]),
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> Encoder:
    """Return the worker's encoder, cached across tasks. The lazy import keeps `tokenizers` optional for other operators."""
    from tokenizers import Tokenizer

    return Encoder(Tokenizer.from_file(tokenizer_file))


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, starts of whitespace, and periods or commas following an ASCII letter."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    second_prev_byte = data[spaces - 2]
    after_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, MULTIBYTE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    lower_case = data[punctuation - 1] | 0x20
    after_letter = (lower_case >= ord("a")) & (lower_case <= ord("z"))

    is_split_point = np.zeros(len(data) + 1, bool)
    for positions in (text_offsets, spaces[after_visible], punctuation[after_letter]):
        is_split_point[positions] = True
    return np.flatnonzero(is_split_point)
