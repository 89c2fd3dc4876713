"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sequence_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last element, is below `limit`."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return splitmix64_mix(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_column(column: pa.Array) -> np.ndarray:
    """Return the 64-bit SipHash of each value in a string or binary column, which must not contain nulls."""
    return pd.util.hash_array(
        column.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a string column, converting nulls to empty strings and replacing invalid UTF-8."""
    return [
        value.decode(errors="replace") if value else ""
        for value in column.cast(pa.large_binary()).to_pylist()
    ]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each sequence."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
