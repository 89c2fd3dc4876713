"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a selector in its top 4 bits and 60 bits of equal-width slots. A slot holds id + 1, or 0 as
an escape marker: ids too large for a 15-bit slot are stored in a separate list so that they do not
widen adjacent slots. Words never cross block boundaries and each block's offsets are stored, so any
range of ids can be decoded independently.

Encoded segment layout, all little-endian:

    header    "S8B1", bytes per escaped id (4 bytes), number of ids (8 bytes)
    offsets   for each block and for the end: word offset, escape offset (4 bytes each)
    words     8 bytes each
    escapes   the escaped ids in order
"""

import struct

import numpy as np

from orderflow.llm.arrays import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD_BITS = 60
SELECTOR_WIDTHS = PAYLOAD_BITS // SELECTOR_COUNTS
IDS_PER_BLOCK = 480
FIRST_ESCAPED_ID = 2**15 - 1
MAGIC = b"S8B1"
HEADER = struct.Struct("<4sIQ")


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as one segment."""
    is_escaped = ids >= FIRST_ESCAPED_ID
    slots = np.where(is_escaped, 0, ids + 1).astype(np.uint16)
    starts, selectors = _plan_words(slots)

    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_idx, positions, shifts, _ in _group_by_selector(starts, selectors):
        words[word_idx] |= np.bitwise_or.reduce(slots[positions] << shifts, axis=0)

    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    offsets = np.column_stack(
        [
            np.searchsorted(positions, block_bounds)
            for positions in (starts, np.flatnonzero(is_escaped))
        ]
    )
    escapes = ids[is_escaped].astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    header = HEADER.pack(MAGIC, escapes.itemsize, len(ids))
    return b"".join(
        [
            header,
            offsets.astype("<u4").tobytes(),
            words.astype("<u8").tobytes(),
            escapes.tobytes(),
        ]
    )


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode a segment's ids in [`start`, `stop`), reading only the blocks that contain them."""
    magic, escape_bytes, num_ids = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("This is not a Simple-8b segment")
    stop = num_ids if stop is None else stop
    if not 0 <= start <= stop <= num_ids:
        raise IndexError(f"A segment of {num_ids} ids has no range {start}:{stop}")

    offsets = np.frombuffer(
        segment, "<u4", 2 * (_count_blocks(num_ids) + 1), HEADER.size
    ).reshape(-1, 2)
    all_words = np.frombuffer(
        segment, "<u8", offsets[-1, 0], HEADER.size + offsets.nbytes
    )
    escapes = np.frombuffer(
        segment,
        f"<u{escape_bytes}",
        offset=HEADER.size + offsets.nbytes + all_words.nbytes,
    )
    (first_word, first_escape), (end_word, end_escape) = offsets[
        [start // IDS_PER_BLOCK, _count_blocks(stop)]
    ]

    words = all_words[first_word:end_word]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    slot_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    slots = np.empty(slot_offsets[-1], "<u4")
    for word_idx, positions, shifts, mask in _group_by_selector(
        slot_offsets[:-1], selectors
    ):
        slots[positions] = (words[word_idx] >> shifts) & mask
    ids = slots - 1
    ids[slots == 0] = escapes[first_escape:end_escape]
    return ids[start % IDS_PER_BLOCK :][: stop - start]


def _plan_words(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first slot index and selector. Packing is greedy and vectorized across blocks."""
    best_selectors = _choose_selectors(slots)
    min_selector_by_remaining = np.searchsorted(
        -SELECTOR_COUNTS, -np.arange(IDS_PER_BLOCK + 1)
    )
    is_start = np.zeros(len(slots), bool)
    positions = np.arange(0, len(slots), IDS_PER_BLOCK)
    block_ends = np.minimum(positions + IDS_PER_BLOCK, len(slots))
    while len(positions):
        is_start[positions] = True
        best_selectors[positions] = selectors = np.maximum(
            best_selectors[positions], min_selector_by_remaining[block_ends - positions]
        )
        positions = positions + SELECTOR_COUNTS[selectors]
        has_remaining = positions < block_ends
        positions = positions[has_remaining]
        block_ends = block_ends[has_remaining]
    starts = np.flatnonzero(is_start)
    return starts, best_selectors[starts]


def _choose_selectors(slots: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that can hold the values starting there."""
    best_selectors = np.full(len(slots), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max = np.pad(slots, (0, SELECTOR_COUNTS[0]))
    window_size = 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_WIDTHS[-2::-1].tolist()
    ):
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = window_max[: len(slots)] < 2**width
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _group_by_selector(starts: np.ndarray, selectors: np.ndarray):
    """Yield the word indices, value positions (one row per slot), bit shifts and bitmask for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slot_idx = np.arange(SELECTOR_COUNTS[selector])[:, None]
        width = int(SELECTOR_WIDTHS[selector])
        yield word_idx, starts[word_idx] + slot_idx, (slot_idx * width).astype(
            np.uint64
        ), np.uint64(2**width - 1)


def _count_blocks(num_ids: int) -> int:
    return -(-num_ids // IDS_PER_BLOCK)
