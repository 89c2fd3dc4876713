"""Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002) and the text frames used to verify seed hits.

Texts of any length are split into fixed-size frames. Each frame has a core and a margin of words on
either side, wide enough that every window overlapping the core lies within the frame.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from orderflow.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    changes,
    find_sequence_indices,
    concat_ranges,
    iter_batch_slices,
)
from orderflow.llm.tasks import Columns
from orderflow.llm.words import Words, compute_masked_hashes

WINDOW, MIN_MATCHES, MATCHING_SHARE = 16, 8, 0.75
# Words at the 1 positions are hashed. Wherever an overlap has substitutions, at least one mask skips them all.
SEED_MASKS = ("111011", "11010011", "1100001011", "110100000011")
# Items with fewer words than this are treated as common phrases and only match an entire text.
MIN_QUOTED_WORDS = 4

CORE, MARGIN = 128, WINDOW - 1
FRAME_WORDS = CORE + 2 * MARGIN
# Padding for frame positions outside the text. The two values differ in every bit.
TEXT_PADDING = np.uint64(0)
ITEM_PADDING = ~np.uint64(0)
# Bits stored in a seed's sketch for each word that can share a window with the seed.
SKETCH_BITS = 8
SEEDS_PER_BATCH = 2**16
FRAME_SCHEMA = (
    "first_word bigint, n_words bigint, words binary, spans binary, "
    "seeds array<struct<seed: bigint, place: int, sketch: array<int>>>"
)


class SeedHits(NamedTuple):
    """Seed hashes, with the indices of the first and last word covered by each seed's mask."""

    seeds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


@dataclass(frozen=True)
class SeedFilter:
    """A blocked Bloom filter. Each seed sets six bits of one machine word, so a probe costs one memory access."""

    words: np.ndarray
    WORDS_PER_SEED = 4
    BIT_SHIFTS = range(0, 36, 6)

    @classmethod
    def of(cls, seeds: DataFrame, expected_count: int, max_bytes: int) -> "SeedFilter":
        """Build a filter in Spark for about `expected_count` values of `seed`, collecting only the filter's words."""
        index_bits = max(
            min(cls.WORDS_PER_SEED * expected_count, max_bytes // 8 - 1).bit_length(), 1
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in cls.BIT_SHIFTS
            )
        )
        nonzero_words = (
            seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits).cast("int"))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        words = np.zeros(2**index_bits, np.uint64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
        return cls(words)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        words = self.words[
            (seeds >> (65 - len(self.words).bit_length())).view(np.int64)
        ]
        candidates = np.flatnonzero(words)
        for shift in self.BIT_SHIFTS:
            candidates = candidates[
                (words[candidates] >> ((seeds[candidates] >> shift) & 63)) & 1 != 0
            ]
        return candidates


def item_seeds(words: Words) -> SeedHits:
    """Extract all seeds from benchmark items. An item too short to allow a mismatch gets one seed of all its words."""
    lengths = np.diff(words.bounds)
    eligible_by_mask = dict.fromkeys(SEED_MASKS, lengths >= MIN_MATCHES) | {
        "1" * n: lengths == n for n in range(1, MIN_MATCHES)
    }
    return _extract_seeds(words, eligible_by_mask, None)


def find_seed_hits(
    words: Words, short_item_lengths: Sequence[int], seed_filter: SeedFilter
) -> SeedHits:
    """Return the text seeds that pass a benchmark's filter, including contiguous seeds for its short items."""
    lengths = np.diff(words.bounds)
    contiguous_masks = {
        "1" * n: lengths >= n if n >= MIN_QUOTED_WORDS else lengths == n
        for n in short_item_lengths
    }
    return _extract_seeds(
        words,
        dict.fromkeys(SEED_MASKS, lengths >= MIN_MATCHES) | contiguous_masks,
        seed_filter,
    )


def build_frames(
    words: Words, hits: SeedHits, padding: np.uint64
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield batches of the frames that contain hits, as text indices and `FRAME_SCHEMA` columns.

    `first_word` is the core's word offset in the text, and `spans` holds the character range of each core word.
    """
    text_idx = find_sequence_indices(words.bounds, hits.firsts)
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]
    first_frame = (hits.lasts - MARGIN - text_start).clip(min=0) // CORE
    frame_counts = (
        (np.minimum(hits.firsts + MARGIN, text_end - 1) - text_start) // CORE
        - first_frame
        + 1
    )
    core_starts = np.repeat(text_start, frame_counts) + CORE * concat_ranges(
        first_frame, frame_counts
    )
    order = np.argsort(core_starts, kind="stable")
    hit_idx = np.repeat(np.arange(len(frame_counts)), frame_counts)[order]
    core_starts = core_starts[order]
    bounds = np.append(np.flatnonzero(changes(core_starts)), len(core_starts))

    for batch_slice in iter_batch_slices(np.diff(bounds), SEEDS_PER_BATCH):
        batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
        batch_core_starts = core_starts[batch_bounds[:-1]]
        batch_text_idx = text_idx[hit_idx[batch_bounds[:-1]]]
        hit_slice = slice(batch_bounds[0], batch_bounds[-1])
        word_idx = batch_core_starts[:, None] + np.arange(-MARGIN, CORE + MARGIN)
        clipped_idx = word_idx.clip(
            words.bounds[batch_text_idx, None],
            words.bounds[batch_text_idx + 1, None] - 1,
        )
        frames = np.where(clipped_idx == word_idx, words.hashes[clipped_idx], padding)
        spans = (
            np.stack([words.starts[clipped_idx], words.ends[clipped_idx]], axis=2)
            - words.text_starts[batch_text_idx, None, None]
        )

        offsets = hits.firsts[hit_idx[hit_slice]] - core_starts[hit_slice] + MARGIN
        row_idx = np.arange(len(batch_core_starts) + 1)
        sketches = _build_sketches(
            frames, np.repeat(row_idx[:-1], np.diff(batch_bounds)), offsets, padding
        )
        fields = {
            "seed": hits.seeds[hit_idx[hit_slice]].view(np.int64),
            "place": offsets.astype(np.int32),
            "sketch": sketches,
        }
        seeds = pa.ListArray.from_arrays(
            (batch_bounds - batch_bounds[0]).astype(np.int32),
            pa.record_batch(fields).to_struct_array(),
        )
        yield batch_text_idx, {
            "first_word": batch_core_starts - words.bounds[batch_text_idx],
            "n_words": np.diff(words.bounds)[batch_text_idx],
            "words": to_binary_column(frames.ravel(), row_idx * FRAME_WORDS),
            "spans": to_binary_column(
                spans[:, MARGIN:-MARGIN].astype(np.uint32).ravel(), row_idx * 2 * CORE
            ),
            "seeds": seeds,
        }


def match_frame_words(
    text_frames: np.ndarray,
    item_frames: np.ndarray,
    shifts: np.ndarray,
    min_matches: np.ndarray,
) -> np.ndarray:
    """For each aligned frame pair, return a mask of the text's core words that count towards an overlap.

    Item word i aligns with text word i + shift. A word counts if it matches its aligned word in the item's
    core and lies in a window with at least `min_matches` matching words.
    """
    aligned_idx = np.arange(FRAME_WORDS) - shifts[:, None]
    is_match = (
        (
            text_frames
            == np.take_along_axis(
                item_frames, aligned_idx.clip(0, FRAME_WORDS - 1), axis=1
            )
        )
        & (aligned_idx >= 0)
        & (aligned_idx < FRAME_WORDS)
    )
    meets_threshold = (
        sliding_window_view(is_match, WINDOW, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    is_core_match = (
        is_match & (aligned_idx >= MARGIN) & (aligned_idx < MARGIN + CORE)
    )[:, MARGIN:-MARGIN]
    return is_core_match & sliding_window_view(meets_threshold, WINDOW, axis=1).any(
        axis=2
    )


def binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a binary frame column into a `dtype` matrix with one row per value."""
    return get_bytes_and_offsets(column)[0].copy().view(dtype).reshape(len(column), -1)


def _extract_seeds(
    words: Words,
    eligible_by_mask: dict[str, np.ndarray],
    seed_filter: SeedFilter | None,
) -> SeedHits:
    """Extract each mask's seeds, keeping those that lie entirely within a text eligible for that mask."""
    hits = []
    for mask, is_eligible in eligible_by_mask.items():
        seeds = compute_masked_hashes(words.hashes, mask)
        starts = (
            np.arange(len(seeds)) if seed_filter is None else seed_filter.passing(seeds)
        )
        text_idx = find_sequence_indices(words.bounds, starts)
        starts = starts[
            is_eligible[text_idx] & (starts + len(mask) <= words.bounds[text_idx + 1])
        ]
        hits.append((seeds[starts], starts, starts + len(mask) - 1))
    return SeedHits(*map(np.concatenate, zip(*hits)))


def _build_sketches(
    frames: np.ndarray, frame_idx: np.ndarray, offsets: np.ndarray, padding: np.uint64
) -> pa.Array:
    """Build a bit-plane sketch of the 32 words around each seed. Two words can match only if they agree in every plane."""
    low_bytes = np.pad(
        frames, ((0, 0), (MARGIN, MARGIN + 1)), constant_values=padding
    ).astype(np.uint8)
    context_bytes = sliding_window_view(low_bytes, 2 * WINDOW, axis=1)[
        frame_idx, offsets
    ]
    bit_planes = np.packbits(np.unpackbits(context_bytes[:, None], axis=1), axis=2)
    bounds = np.arange(len(frame_idx) + 1, dtype=np.int32) * SKETCH_BITS
    return pa.ListArray.from_arrays(bounds, bit_planes.ravel().view(np.int32))
