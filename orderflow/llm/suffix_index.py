"""An incremental suffix index, stored as suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

The arrays are sparse. Each window of `length` bytes selects its minimizer: the suffix whose first
`depth` bytes have the lowest hash. Selection depends only on the window's content, so identical windows
select suffixes with the same prefix and no long match is missed, while adjacent windows usually share
a minimizer. Entries store their prefix and are sorted by it, so arrays can be scanned and merged
without reading the text. Each level is hash-partitioned into shards, each a small sorted array.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, octet_length

from orderflow.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    changes,
    splitmix64_mix,
    multipliers,
    find_sequence_indices,
)
from orderflow.llm.tasks import (
    Batches,
    Columns,
    make_batch_builder,
    held_back,
    ensure_deterministic_order,
    repartition_small_input,
    map_partitions,
    materialize_large_rows,
)
from orderflow.operators.joins import union_all
from orderflow.sources.scratch import release

SUFFIXES_PER_SHARD = 200_000
RECORDS_PER_BLOCK = 2_048
ROUTING_BUFFER_BYTES = 8 * 2**20
# Sized so that the window hashes stay in the CPU cache between passes.
WINDOWS_PER_BATCH = 2**15
# Records are shuffled and stored in blocks: raw NumPy array bytes, tagged with a kind and numbered per shard.
BLOCK_SCHEMA = "shard int, kind int, block int, records binary"
# Block kinds. While a batch is being added, suffixes from level n are tagged with kind n.
SUFFIXES, MATCHES = -1, -2
# A suffix that shares its prefix with another suffix, keyed by the prefix hash.
MATCH_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("place", "<i8")])
# A suffix location packed into a bigint: `windows` consecutive windows selected it, starting `lead` bytes before it.
LOCATION_DTYPE = np.dtype([("windows", "<u2"), ("lead", "<u2"), ("position", "<u4")])
ALREADY_MATCHED = 0

# (records, block kind, target shard of each record)
RoutedRecords = tuple[np.ndarray, int, np.ndarray]


@dataclass(frozen=True)
class SuffixSampling:
    """Samples enough suffixes to find every match of `length` bytes, indexing each by its `depth`-byte prefix."""

    length: int
    depth: int

    def __post_init__(self):
        if not 0 < self.depth < self.length < 2**16:
            raise ValueError(f"Need 0 < depth < length < 65536, not {self}")

    @property
    def reach(self) -> int:
        """The maximum offset of a sampled suffix within its window."""
        return self.length - self.depth

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            [("prefix", f"S{self.depth}"), ("doc_id", "<i8"), ("place", "<i8")]
        )

    def suffixes(
        self, doc_ids: np.ndarray, data: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return index entries for the sampled suffixes. Each text must be at least `length` bytes long."""
        minimizers = self._picks(data)
        window_ends = bounds[1:] - self.length + 1
        is_boundary = np.append(changes(minimizers), True)
        is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
        run_offsets = np.flatnonzero(is_boundary)
        text_indices = find_sequence_indices(bounds, run_offsets[:-1])
        within_text = run_offsets[:-1] < window_ends[text_indices]
        first_windows = run_offsets[:-1][within_text]
        text_indices = text_indices[within_text]
        positions = minimizers[first_windows]

        entries = np.empty(len(text_indices), self.entry)
        entries["prefix"] = to_fixed_width_strings(
            sliding_window_view(data, self.depth)[positions]
        )
        entries["doc_id"] = doc_ids[text_indices]
        location_fields = [
            np.diff(run_offsets)[within_text],
            positions - first_windows,
            positions - bounds[text_indices],
        ]
        entries["place"] = np.rec.fromarrays(location_fields, LOCATION_DTYPE).view(
            "<i8"
        )
        return entries

    def _picks(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer position for each window of `data`, taking the leftmost on ties."""
        byte_hashes = multipliers(256).astype(np.uint32)
        factors = multipliers(16, seed=1).astype(np.uint32)
        minimizers = np.empty(len(data) - self.length + 1, np.uint32)
        for start in range(0, len(minimizers), WINDOWS_PER_BATCH):
            hashes = byte_hashes.take(
                data[start : start + WINDOWS_PER_BATCH + self.length - 1]
            )
            for step, factor in zip(_doubling_steps(self.depth), factors):
                hashes = hashes[:-step] * factor + hashes[step:]
            minima = (hashes.astype(np.uint64) << 32) | np.arange(
                start, start + len(hashes), dtype=np.uint64
            )
            for step in _doubling_steps(self.reach + 1):
                minima = np.minimum(minima[:-step], minima[step:])
            minimizers[start : start + WINDOWS_PER_BATCH] = minima
        return minimizers


@dataclass(frozen=True)
class IndexLevel:
    """A materialized suffix array covering 2**k batches, plus the matches found while adding them."""

    batches: int
    blocks: DataFrame


class SuffixIndex:
    """Incrementally finds suffixes that share a prefix. Sized for `capacity_bytes` of text."""

    def __init__(self, capacity_bytes: int, length: int, depth: int):
        self.sampling = SuffixSampling(length, depth)
        self.shards = (
            2 * capacity_bytes // (self.sampling.reach + 2) // SUFFIXES_PER_SHARD + 1
        )
        self.levels: list[IndexLevel] = []

    def add(self, batch_df: DataFrame) -> None:
        """Build a suffix array from the `text` column, match it against every level, and merge levels of equal size.

        Levels merge like carries in a binary counter: n batches produce at most log2(n) + 1 levels, which
        also bounds how often a suffix is rewritten. Null doc_ids and texts too short to match are skipped.
        """
        num_retained, num_batches = len(self.levels), 1
        while num_retained and self.levels[num_retained - 1].batches == num_batches:
            num_retained, num_batches = num_retained - 1, 2 * num_batches

        valid_df = batch_df.filter(
            isnotnull("doc_id") & (octet_length("text") >= self.sampling.length)
        )
        sample = partial(_sample_chunk_suffixes, self.sampling, self.shards)
        source_dfs = [
            deal_texts(
                repartition_small_input(valid_df.select("doc_id", "text")), sample
            )
        ]
        for level_index, level in enumerate(self.levels):
            blocks_df = (
                level.blocks.filter(col("kind") == SUFFIXES)
                if level_index < num_retained
                else level.blocks
            )
            source_dfs.append(blocks_df.replace(SUFFIXES, level_index, "kind"))
        scan = partial(
            _scan_and_merge, self.sampling.entry, len(self.levels), num_retained
        )
        merged_df = materialize_large_rows(
            map_shards(union_all(source_dfs), scan, BLOCK_SCHEMA), "suffix-level"
        )
        release(*(level.blocks for level in self.levels[num_retained:]))
        self.levels[num_retained:] = [IndexLevel(num_batches, merged_df)]

    def matches(self) -> DataFrame:
        """Return the key, doc_id and place of every suffix with a shared prefix. May contain a few duplicates."""

        def decode_matches(blocks: pa.RecordBatch) -> Columns:
            matches = decode_blocks(blocks, MATCHES, MATCH_DTYPE)
            return {
                name: np.ascontiguousarray(matches[name]) for name in MATCH_DTYPE.names
            }

        schema = "key bigint, doc_id bigint, place bigint"
        return map_partitions(
            self.match_blocks(), partial(map, decode_matches), schema, bulky=True
        )

    def match_blocks(self) -> DataFrame:
        """Return the `matches` in their storage format: blocks of `MATCH_DTYPE` records."""
        return union_all(level.blocks for level in self.levels).filter(
            col("kind") == MATCHES
        )


def deal_texts(
    texts: DataFrame, func: Callable[[Batches], Iterable[RoutedRecords]]
) -> DataFrame:
    """Apply `func` to each partition's chunks and route its records into blocks, deterministically across retries.

    A record's shard depends on the other texts in its chunk. After an executor failure, some shards
    have read a task's first attempt while others read the retry, whose shuffled input may arrive in a
    different order. Without a deterministic order, a record could be missing from both target shards.
    """
    return route_rows(ensure_deterministic_order(texts, "doc_id"), func)


def route_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[RoutedRecords]]
) -> DataFrame:
    """Like `deal_texts`, for input whose row order is already deterministic, such as materialized data."""
    return map_partitions(
        df,
        lambda chunks: partition_record_batches(func(chunks)),
        BLOCK_SCHEMA,
        bulky=True,
    )


def partition_record_batches(
    routed_batches: Iterable[RoutedRecords],
) -> Iterator[Columns]:
    """Buffer batches for `partition_records`. With thousands of shards, one chunk has few records per shard."""
    buffers = defaultdict(list)
    buffered_bytes = defaultdict(int)

    def flush(kind: int) -> Columns:
        records, shards = map(np.concatenate, zip(*buffers.pop(kind)))
        del buffered_bytes[kind]
        return partition_records(records, kind, shards)

    for records, kind, shards in routed_batches:
        buffers[kind].append((records, shards))
        buffered_bytes[kind] += records.nbytes
        if buffered_bytes[kind] >= ROUTING_BUFFER_BYTES:
            yield flush(kind)
    yield from map(flush, list(buffers))


def partition_records(records: np.ndarray, kind: int, shards: np.ndarray) -> Columns:
    """Partition records into blocks by shard, preserving their order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(
        changes(shards[order], np.arange(len(order)) // RECORDS_PER_BLOCK)
    )
    return {
        "shard": shards[order[starts]].astype(np.int32),
        "kind": np.full(len(starts), kind),
        "block": starts // RECORDS_PER_BLOCK,
        "records": to_binary_column(records.take(order), np.append(starts, len(order))),
    }


def decode_blocks(blocks: pa.RecordBatch, kind: int, dtype: np.dtype) -> np.ndarray:
    """Decode the records in all blocks of the given kind, ordered by block number."""
    selected_blocks = blocks.filter(pc.equal(blocks["kind"], kind))
    data, _ = get_bytes_and_offsets(
        selected_blocks["records"].take(pc.sort_indices(selected_blocks["block"]))
    )
    return data.copy().view(dtype)


def map_shards(
    blocks: DataFrame, func: Callable[[int, Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group blocks by shard and call `func` with each shard's id and blocks."""
    to_batch = make_batch_builder(blocks.sparkSession, schema)

    def split_by_shard(batches: Batches) -> Batches:
        for batch in batches:
            offsets = np.flatnonzero(
                np.append(changes(batch["shard"].to_numpy()), True)
            )
            yield from (batch[start:end] for start, end in pairwise(offsets.tolist()))

    def process_partition(batches: Batches) -> Batches:
        for shard, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from map(to_batch, func(shard, shard_batches))

    partitioned_df = blocks.repartition("shard").sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(
        lambda batches: held_back(process_partition(batches)), schema
    )


def to_fixed_width_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy can sort and compare."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def to_uint64_words(strings: np.ndarray) -> np.ndarray:
    """Convert fixed-width strings to zero-padded rows of 64-bit words."""
    num_words = -(-strings.itemsize // 8)
    return strings.astype(f"S{8 * num_words}").view(np.uint64).reshape(-1, num_words)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Argsort fixed-width strings. For speed, sort the first 8 bytes as integers and compare strings only on ties."""
    leading_words = strings.astype("S8").view(">u8").astype(np.uint64)
    order = np.argsort(leading_words)
    is_first = changes(leading_words[order])
    tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    order[tied] = order[tied][np.argsort(strings.take(order[tied]), kind="stable")]
    return order


def hash_strings(strings: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each fixed-width string."""
    words = to_uint64_words(strings)
    return splitmix64_mix(splitmix64_mix(words) @ multipliers(words.shape[1]))


def _sample_chunk_suffixes(
    sampling: SuffixSampling, shards: int, chunks: Batches
) -> Iterator[RoutedRecords]:
    """Sample and sort each chunk's suffixes. Matching before the shuffle prevents skew from frequent phrases."""
    for chunk in chunks:
        suffix_array, matches = _build_suffix_array(
            sampling.suffixes(
                chunk["doc_id"].to_numpy(), *get_bytes_and_offsets(chunk["text"])
            )
        )
        yield suffix_array, SUFFIXES, hash_strings(suffix_array["prefix"]) % shards
        # Matches can be stored in any shard.
        yield matches, MATCHES, splitmix64_mix(
            (matches["doc_id"] ^ matches["place"]).view(np.uint64)
        ) % shards


def _scan_and_merge(
    entry: np.dtype, levels: int, staying: int, shard: int, batches: Batches
) -> Iterator[Columns]:
    """Build one shard of the new level by merging the batch's suffix array with all but the first `staying` levels."""
    suffix_array = np.empty(0, entry)
    matches = []
    level_batches = []
    for blocks in batches:
        suffix_array, new_matches = _build_suffix_array(
            np.concatenate([suffix_array, decode_blocks(blocks, SUFFIXES, entry)])
        )
        matches += [new_matches, decode_blocks(blocks, MATCHES, MATCH_DTYPE)]
        level_batches.append(blocks.filter(pc.greater_equal(blocks["kind"], 0)))

    level_blocks = pa.concat_batches(level_batches)
    level_arrays = [
        decode_blocks(level_blocks, level_index, entry) for level_index in range(levels)
    ]
    for level in filter(len, level_arrays):
        # Both arrays are sorted, so each search resumes from the previous position.
        positions = np.searchsorted(level["prefix"], suffix_array["prefix"]).clip(
            max=len(level) - 1
        )
        is_match = level["prefix"][positions] == suffix_array["prefix"]
        matches += [
            _extract_matches(suffix_array, np.flatnonzero(is_match)),
            _extract_matches(level, positions[is_match]),
        ]
        suffix_array = suffix_array.compress(~is_match)
    for level in reversed(level_arrays[staying:]):
        suffix_array = np.insert(
            level,
            np.searchsorted(level["prefix"], suffix_array["prefix"]),
            suffix_array,
        )

    for kind, records in ((SUFFIXES, suffix_array), (MATCHES, np.concatenate(matches))):
        yield partition_records(records, kind, np.full(len(records), shard))


def _build_suffix_array(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array deduplicated by prefix, and the matches found among `entries`."""
    entries = entries.take(argsort_strings(entries["prefix"]))
    is_first = changes(entries["prefix"])
    matches = _extract_matches(
        entries, np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    )
    return entries.compress(is_first), matches


def _extract_matches(entries: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return match records for the entries at `indices`, marking them in place so they are not emitted again."""
    new_entries = entries.take(indices[entries["place"][indices] != ALREADY_MATCHED])
    entries["place"][indices] = ALREADY_MATCHED
    return np.rec.fromarrays(
        [
            hash_strings(new_entries["prefix"]).view(np.int64),
            new_entries["doc_id"],
            new_entries["place"],
        ],
        MATCH_DTYPE,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow each element's window to `width` by combining an array with its shifted copy."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
