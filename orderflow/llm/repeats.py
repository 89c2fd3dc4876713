"""Exact substring deduplication (Lee et al., "Deduplicating training data", 2022).

The suffix index finds the few candidate locations for a long match. The bytes around those locations,
their *contexts*, are then sorted forwards and backwards, and the longest common prefixes (LCP) of adjacent
rows identify exactly which windows are equal. Hashes only partition records; matches are verified on the bytes.

The contexts of a very frequent, or *hot*, prefix would skew its shard. They are split into *bands* of
adjacent windows, which are partitioned by the longer *core* of bytes shared by all windows of a band.
Only bands whose core is also hot are split further, down to single windows if necessary.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    percentile_approx,
    size,
    struct,
)

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
    changes,
    splitmix64_mix,
    multipliers,
    find_sequence_indices,
    concat_ranges,
    iter_batch_slices,
)
from orderflow.llm.suffix_index import (
    BLOCK_SCHEMA,
    MATCH_DTYPE,
    MATCHES,
    LOCATION_DTYPE,
    RoutedRecords,
    SuffixSampling,
    SuffixIndex,
    to_fixed_width_strings,
    to_uint64_words,
    route_rows,
    deal_texts,
    partition_records,
    map_shards,
    decode_blocks,
    hash_strings,
)
from orderflow.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    repartition_small_input,
    map_partitions,
    materialize_large_rows,
    unpack_row,
    pack_row,
)
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.joins import union_all
from orderflow.sources.scratch import run_with_cleanup

LENGTH, DEPTH, BATCHES = 100, 24, 4
CONTEXTS_PER_SHARD = 50_000
# A prefix or core shared by more than this many contexts is a hot key.
HOT_MATCHES = 100_000
# Windows per band in each successive pass over the hot contexts.
BAND_WIDTHS = (16, 4, 1)
# Block kinds.
CONTEXTS, SPANS, HOT_CONTEXTS = 0, 1, 2
# `version` distinguishes different texts with the same doc_id.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
SPAN_REMOVAL_SCHEMA = "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, kept_text string"


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, depth: int = DEPTH, batches: int = BATCHES
) -> DataFrame:
    """Remove from `text` every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller doc_id, or at a lower offset in the same one.
    The table is indexed in `batches` doc_id ranges, using `depth` bytes of each suffix; neither affects
    the result. Adds the columns described in `remove_spans`.

    Null text is treated as empty. Rows with a null doc_id are never compared and keep their full text.
    Duplicate rows count as one document and each receives its result; different texts with the same
    doc_id are ordered by hash. Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")

    def index_and_match() -> DataFrame:
        quantiles = [batch / batches for batch in range(batches)]
        total_bytes, batch_starts = texts.agg(
            F.sum(octet_length("text")), percentile_approx("doc_id", quantiles)
        ).first()
        index = SuffixIndex(total_bytes or 0, length, depth)
        for start, end in pairwise([None, *sorted(set(batch_starts or []))[1:], None]):
            index.add(texts.filter(_in_range(start, end)))
        return matched_places(index)

    def find_spans() -> DataFrame:
        return repeated_spans(
            texts,
            run_with_cleanup(docs.sparkSession, index_and_match),
            SuffixSampling(length, depth),
        )

    return remove_spans(docs, run_with_cleanup(docs.sparkSession, find_spans))


def matched_places(index: SuffixIndex) -> DataFrame:
    """Return the matched suffix locations (`places`) for each doc_id, negated where the prefix is hot."""
    collect_positions = partial(_collect_positions, _find_hot_keys(index.matches()))
    schema = "doc_id bigint, places array<bigint>"
    return materialize_large_rows(
        _map_shards_by_document(
            index.match_blocks(),
            MATCHES,
            MATCH_DTYPE,
            index.shards,
            collect_positions,
            schema,
        ),
        "matched-places",
    )


def repeated_spans(
    texts: DataFrame, places: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Return the `starts` and `ends` of duplicate byte ranges for each doc_id and version that has any."""
    shards = (
        places.agg(F.sum(size("places"))).first()[0] or 0
    ) // CONTEXTS_PER_SHARD + 1
    candidates = (
        repartition_small_input(texts)
        .join(places, "doc_id")
        .withColumn("version", _text_version_hash())
    )
    passes = [
        _resolve_contexts(
            deal_texts(candidates, partial(_partition_contexts, sampling, shards)),
            sampling,
        )
    ]
    for width in BAND_WIDTHS:
        hot_blocks = passes[-1].filter(col("kind") == HOT_CONTEXTS)
        if hot_blocks.isEmpty():
            break
        passes.append(
            _resolve_contexts(_partition_by_band(hot_blocks, sampling, width), sampling)
        )
    spans = union_all(passes).filter(col("kind") == SPANS)
    schema = "doc_id bigint, version int, starts array<int>, ends array<int>"
    return materialize_large_rows(
        _map_shards_by_document(
            spans, SPANS, SPAN_DTYPE, shards, _collect_spans, schema
        ),
        "repeated-spans",
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ranges found by `repeated_spans`, adding or overwriting these columns:

    `n_bytes` is the text size, `spans` the merged byte ranges that were removed, `kept` the remaining
    bytes, and `kept_text` those bytes decoded, with partial UTF-8 characters dropped.

    Most texts have no spans. A Bloom filter lets those, and all rows with a null doc_id, bypass the join.
    """
    keyed = docs.select(
        pack_row().alias("row"),
        col("doc_id").cast("bigint"),
        _text_version_hash().alias("version"),
    )
    bloom_filter = KeyBloomFilter(spans, "doc_id")
    joined = bloom_filter(keyed, "doc_id").join(spans, ["doc_id", "version"], "left")
    joined = joined.unionByName(
        bloom_filter.ruled_out(keyed, "doc_id"), allowMissingColumns=True
    )
    with_spans = joined.select(
        "row", struct("row.text", "starts", "ends").alias("marked")
    )
    cleaned = add_columns(
        with_spans, "marked", _remove_spans, SPAN_REMOVAL_SCHEMA, bulky=True
    )
    return unpack_row(cleaned, {name: col(name) for name in cleaned.columns[2:]})


def _context_dtype(sampling: SuffixSampling) -> np.dtype:
    """Return the context dtype: a suffix location and a byte frame centred on it, zeroed outside its windows."""
    frame_field = ("frame", np.uint8, sampling.reach + sampling.length)
    return np.dtype(
        [("doc_id", "<i8"), ("version", "<i4"), *LOCATION_DTYPE.descr, frame_field]
    )


def _find_hot_keys(keys: DataFrame) -> np.ndarray:
    """Collect the hot values of `key`. There is at most one per `HOT_MATCHES` input rows."""
    hot_keys = keys.groupBy("key").count().filter(col("count") > HOT_MATCHES)
    return np.array([row.key for row in hot_keys.collect()], np.int64)


def _map_shards_by_document(
    blocks: DataFrame,
    kind: int,
    dtype: np.dtype,
    shards: int,
    func: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Repartition the stored records by doc_id and apply `func` to each shard's records."""

    def route_by_doc_id(chunks: Batches) -> Iterator[RoutedRecords]:
        for chunk in chunks:
            records = decode_blocks(chunk, kind, dtype)
            yield records, kind, splitmix64_mix(
                records["doc_id"].astype(np.uint64)
            ) % shards

    def process_shard(_: int, batches: Batches) -> Iterator[Columns]:
        yield func(
            np.concatenate([decode_blocks(batch, kind, dtype) for batch in batches])
        )

    return map_shards(route_rows(blocks, route_by_doc_id), process_shard, schema)


def _collect_positions(hot: np.ndarray, matches: np.ndarray) -> Columns:
    matches = matches.take(np.argsort(matches["doc_id"]))
    locations = np.where(
        np.isin(matches["key"], hot), -matches["place"], matches["place"]
    )
    return _collect_lists_by_key({"doc_id": matches["doc_id"]}, {"places": locations})


def _collect_spans(spans: np.ndarray) -> Columns:
    spans = spans.take(np.lexsort([spans["version"], spans["doc_id"]]))
    keys = {name: spans[name] for name in ("doc_id", "version")}
    return _collect_lists_by_key(keys, {"starts": spans["start"], "ends": spans["end"]})


def _collect_lists_by_key(
    keys: dict[str, np.ndarray], values: dict[str, np.ndarray]
) -> Columns:
    """Group consecutive rows with equal `keys`, collecting their `values` into lists."""
    offsets = np.flatnonzero(np.append(changes(*keys.values()), True))
    lists = {
        name: pa.ListArray.from_arrays(offsets, np.ascontiguousarray(column))
        for name, column in values.items()
    }
    return {name: column[offsets[:-1]] for name, column in keys.items()} | lists


def _partition_contexts(
    sampling: SuffixSampling, shards: int, chunks: Batches
) -> Iterator[RoutedRecords]:
    """Extract the context of each location and partition by suffix prefix."""
    for chunk in chunks:
        data, bounds = get_bytes_and_offsets(chunk["text"])
        frames = sliding_window_view(
            np.pad(data, (sampling.reach, sampling.length)),
            sampling.reach + sampling.length,
        )
        text_idx, locations, is_hot = _unpack_positions(
            chunk["places"], np.diff(bounds), sampling.length
        )
        for batch_slice in iter_batch_slices(
            np.ones(len(text_idx), int), CONTEXTS_PER_SHARD
        ):
            contexts = np.empty(
                batch_slice.stop - batch_slice.start, _context_dtype(sampling)
            )
            contexts[list(LOCATION_DTYPE.names)] = locations[batch_slice]
            for name in ("doc_id", "version"):
                contexts[name] = chunk[name].to_numpy()[text_idx[batch_slice]]
            contexts["frame"] = frames[
                bounds[text_idx[batch_slice]] + contexts["position"]
            ] * _window_mask(contexts, sampling)
            keys = hash_strings(
                to_fixed_width_strings(
                    contexts["frame"][:, sampling.reach : sampling.length]
                )
            )
            yield from _route_contexts(
                contexts, keys, is_hot[batch_slice], sampling, shards
            )


def _unpack_positions(
    column: pa.Array, text_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the packed locations into arrays of text indices, locations and hot flags."""
    packed = column.flatten().to_numpy()
    text_idx = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    locations = np.abs(packed).view(LOCATION_DTYPE)
    # A location from another text with the same doc_id may be out of bounds for this one.
    in_bounds = (
        locations["position"] - locations["lead"] + locations["windows"] + length - 1
        <= text_sizes[text_idx]
    )
    return text_idx[in_bounds], locations[in_bounds], packed[in_bounds] < 0


def _window_mask(contexts: np.ndarray, sampling: SuffixSampling) -> np.ndarray:
    """Return a mask of the frame bytes covered by each context's windows."""
    width = sampling.reach + sampling.length
    lead = contexts["lead"].astype(int)
    # Row n is true in its first n columns.
    prefix_masks = sliding_window_view(np.arange(2 * width) < width, width)[::-1]
    return (
        prefix_masks[width - lead + contexts["windows"] - 1]
        ^ prefix_masks[sampling.reach - lead]
    )


def _route_contexts(
    contexts: np.ndarray,
    keys: np.ndarray,
    is_hot: np.ndarray,
    sampling: SuffixSampling,
    shards: int,
) -> Iterator[RoutedRecords]:
    """Deduplicate contexts map-side, then route them by key, or by full-frame hash if they are hot."""
    for kind, indices in (
        (CONTEXTS, np.flatnonzero(~is_hot)),
        (HOT_CONTEXTS, np.flatnonzero(is_hot)),
    ):
        first_idx, spans = _deduplicate_contexts(contexts.take(indices), sampling)
        distinct = contexts.take(indices[first_idx])
        partition_keys = (
            keys[indices[first_idx]]
            if kind == CONTEXTS
            else hash_strings(to_fixed_width_strings(distinct["frame"]))
        )
        yield distinct, kind, partition_keys % shards
        yield spans, SPANS, splitmix64_mix(
            (spans["doc_id"] + spans["start"]).view(np.uint64)
        ) % shards


def _partition_by_band(
    blocks: DataFrame, sampling: SuffixSampling, width: int
) -> DataFrame:
    """Split stored hot contexts into bands and return blocks routed by core hash."""

    def decode_bands(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _split_into_bands(
            decode_blocks(chunk, HOT_CONTEXTS, _context_dtype(sampling)),
            sampling,
            width,
        )

    def extract_core_keys(chunks: Batches) -> Iterator[Columns]:
        return ({"key": keys.view(np.int64)} for _, keys in map(decode_bands, chunks))

    core_keys = map_partitions(blocks, extract_core_keys, "key bigint", bulky=True)
    shards = core_keys.count() // CONTEXTS_PER_SHARD + 1
    # Single windows with the same core are exact duplicates, so each chunk emits only one of them.
    hot_keys = _find_hot_keys(core_keys) if width > 1 else np.empty(0, np.int64)

    def route_bands(chunks: Batches) -> Iterator[RoutedRecords]:
        for bands, keys in map(decode_bands, chunks):
            yield from _route_contexts(
                bands, keys, np.isin(keys.view(np.int64), hot_keys), sampling, shards
            )

    return route_rows(blocks, route_bands)


def _split_into_bands(
    contexts: np.ndarray, sampling: SuffixSampling, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split contexts where the window lead crosses a multiple of `width`; return the bands and their core hashes.

    Equal windows have equal leads, so their bands have the same index and the same core.
    """
    width = min(width, sampling.reach + 1)
    first_lead = contexts["lead"].astype(int)
    last_lead = first_lead - contexts["windows"] + 1
    band_counts = first_lead // width - last_lead // width + 1
    context_idx = np.repeat(np.arange(len(contexts)), band_counts)
    min_lead = concat_ranges(last_lead // width, band_counts) * width
    bands = contexts.take(context_idx)
    bands["lead"] = np.minimum(first_lead[context_idx], min_lead + width - 1)
    bands["windows"] = bands["lead"] - np.maximum(last_lead[context_idx], min_lead) + 1
    bands["frame"] *= _window_mask(bands, sampling)
    cores = sliding_window_view(contexts["frame"], sampling.length - width + 1, axis=1)[
        context_idx, sampling.reach - min_lead
    ]
    return bands, hash_strings(to_fixed_width_strings(cores))


def _resolve_contexts(blocks: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Resolve partitioned contexts into materialized blocks of duplicate spans and remaining distinct hot contexts."""
    return materialize_large_rows(
        map_shards(blocks, partial(_resolve_shard, sampling), BLOCK_SCHEMA),
        "resolved-contexts",
    )


def _resolve_shard(
    sampling: SuffixSampling, shard: int, batches: Batches
) -> Iterator[Columns]:
    def to_blocks(records: np.ndarray, kind: int) -> Columns:
        return partition_records(records, kind, np.full(len(records), shard))

    distinct = {
        kind: np.empty(0, _context_dtype(sampling)) for kind in (CONTEXTS, HOT_CONTEXTS)
    }
    for blocks in batches:
        yield to_blocks(decode_blocks(blocks, SPANS, SPAN_DTYPE), SPANS)
        for kind, seen in distinct.items():
            contexts = np.concatenate([seen, decode_blocks(blocks, kind, seen.dtype)])
            first_idx, spans = _deduplicate_contexts(contexts, sampling)
            distinct[kind] = contexts.take(first_idx)
            yield to_blocks(spans, SPANS)
    yield to_blocks(_find_duplicate_windows(distinct[CONTEXTS], sampling), SPANS)
    yield to_blocks(distinct[HOT_CONTEXTS], HOT_CONTEXTS)


def _deduplicate_contexts(
    contexts: np.ndarray, sampling: SuffixSampling
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct context's first occurrence, in corpus order, and spans for the duplicates."""
    order, rank = _argsort_by_corpus_position(contexts)
    extent = np.column_stack([contexts["lead"], contexts["windows"]]).view(np.uint8)
    first_idx, is_duplicate = _find_first_and_duplicates(
        _factorize_strings(
            to_fixed_width_strings(np.hstack([extent, contexts["frame"]]))
        )[order],
        rank,
    )
    duplicates = contexts.take(order[is_duplicate])
    lead = duplicates["lead"].astype(int)
    return order[np.sort(first_idx)], _build_spans(
        duplicates, lead, lead - duplicates["windows"] + 1, sampling
    )


def _factorize_strings(strings: np.ndarray) -> np.ndarray:
    """Map each distinct string to a unique integer code, sorting the strings only on a hash collision."""
    words = to_uint64_words(strings)
    hashes = words @ multipliers(words.shape[1])
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~changes(hashes[order]))
    if np.array_equal(words[order[duplicate_idx]], words[order[duplicate_idx - 1]]):
        return hashes
    return np.unique(strings, return_inverse=True)[1]


def _find_duplicate_windows(
    contexts: np.ndarray, sampling: SuffixSampling
) -> np.ndarray:
    """Return spans covering the windows that duplicate an earlier one. `contexts` must be in corpus order.

    Equal windows have the same lead (bytes before their suffix). For each lead, two windows are equal if they
    share an LCP interval of that many bytes in the backward order, and of the remaining bytes in the forward order.
    """
    _, rank = _argsort_by_corpus_position(contexts)
    backward_rank, backward_lcp = _rank_rows_with_lcp(
        contexts["frame"][:, sampling.reach - 1 :: -1]
    )
    forward_rank, forward_lcp = _rank_rows_with_lcp(
        contexts["frame"][:, sampling.reach :]
    )
    first_lead = contexts["lead"].astype(np.int32)
    last_lead = first_lead - contexts["windows"] + 1
    # A context's longest match is with a neighbour in sort order, which prunes most false positives.
    first_lead = np.minimum(first_lead, _max_neighbour_lcp(backward_lcp)[backward_rank])
    last_lead = np.maximum(
        last_lead, sampling.length - _max_neighbour_lcp(forward_lcp)[forward_rank]
    )
    max_lead = np.full(len(contexts), -1)
    min_lead = np.full(len(contexts), sampling.reach)
    for lead in range(sampling.reach + 1):
        candidates = np.flatnonzero((last_lead <= lead) & (lead <= first_lead))
        backward_group = np.cumsum(backward_lcp < lead)[backward_rank[candidates]]
        forward_group = np.cumsum(forward_lcp < sampling.length - lead)[
            forward_rank[candidates]
        ]
        duplicates = candidates[
            _find_first_and_duplicates(
                (backward_group << 32) | forward_group, rank[candidates]
            )[1]
        ]
        max_lead[duplicates], min_lead[duplicates] = lead, np.minimum(
            min_lead[duplicates], lead
        )
    matched_idx = np.flatnonzero(max_lead >= 0)
    # All windows of a context overlap, so its first and last duplicate windows cover those in between.
    return _build_spans(
        contexts.take(matched_idx),
        max_lead[matched_idx],
        min_lead[matched_idx],
        sampling,
    )


def _argsort_by_corpus_position(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort contexts by corpus position, and their dense ranks in that order."""
    keys = [contexts[name] for name in ("position", "version", "doc_id")]
    order = np.lexsort(keys)
    return order, np.cumsum(changes(*(key[order] for key in keys)))


def _find_first_and_duplicates(
    values: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct value's first index, and a mask of values ranked after their first occurrence."""
    _, first_idx, inverse = np.unique(values, return_index=True, return_inverse=True)
    return first_idx, rank > rank[first_idx][inverse]


def _rank_rows_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array (leading bytes each sorted row shares with its predecessor)."""
    order = np.argsort(to_fixed_width_strings(rows))
    sorted_rows = rows[order]
    mismatches = np.pad(
        sorted_rows != np.roll(sorted_rows, 1, axis=0),
        [(0, 0), (0, 1)],
        constant_values=True,
    )
    return np.argsort(order), mismatches.argmax(axis=1).astype(np.int32)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each sorted row's maximum LCP with either neighbour, given the LCP array from `_rank_rows_with_lcp`."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _build_spans(
    contexts: np.ndarray,
    first_lead: np.ndarray,
    last_lead: np.ndarray,
    sampling: SuffixSampling,
) -> np.ndarray:
    endpoints = [
        contexts["position"] - first_lead,
        contexts["position"] - last_lead + sampling.length,
    ]
    return np.rec.fromarrays(
        [contexts["doc_id"], contexts["version"], *endpoints], SPAN_DTYPE
    )


def _remove_spans(marked: pa.StructArray) -> Columns:
    """Merge each text's overlapping or adjacent byte ranges and remove them."""
    texts, starts, ends = marked.flatten()
    data, bounds = get_bytes_and_offsets(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), starts.value_lengths().fill_null(0).to_numpy()
    )
    # Starts and ends can be sorted independently: a merged span ends once as many ranges have closed as opened.
    starts, ends = (
        np.sort(endpoints.flatten().to_numpy() + bounds[text_idx])
        for endpoints in (starts, ends)
    )
    is_span_start = changes(text_idx) | (starts > np.roll(ends, 1))
    text_idx, starts, ends = (
        text_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(bounds)))

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept = to_binary_column(
        data[keep_mask], bounds - lengths_to_offsets(ends - starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_idx], ends - bounds[text_idx]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(bounds),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": kept,
        "kept_text": _build_retained_texts(
            kept,
            data,
            bounds,
            keep_mask,
            np.concatenate([starts, ends[ends < len(data)]]),
        ),
    }


def _build_retained_texts(
    kept: pa.Array,
    data: np.ndarray,
    bounds: np.ndarray,
    keep_mask: np.ndarray,
    cut_offsets: np.ndarray,
) -> pa.Array:
    """Cast `kept` to strings. Decode only texts cut mid-character, or all texts if any still hold invalid UTF-8."""

    def decode_texts(indices: np.ndarray) -> pa.Array:
        # 0xFF is never valid UTF-8, so decoding drops it along with the partial characters on either side.
        masked_texts = (
            np.where(keep_mask[text_slice], data[text_slice], 0xFF)
            for text_slice in map(slice, bounds[indices], bounds[indices + 1])
        )
        return pa.array(
            [value.tobytes().decode(errors="ignore") for value in masked_texts],
            pa.large_binary(),
        )

    all_indices = np.arange(len(kept))
    has_split_char = np.isin(
        all_indices,
        find_sequence_indices(bounds, cut_offsets[(data[cut_offsets] & 0xC0) == 0x80]),
    )
    try:
        return pc.replace_with_mask(
            kept, has_split_char, decode_texts(all_indices[has_split_char])
        ).cast(pa.large_string())
    except pa.ArrowInvalid:
        return decode_texts(all_indices).cast(pa.large_string())


def _in_range(start: int | None, end: int | None) -> Column:
    start_condition = lit(True) if start is None else col("doc_id") >= start
    return start_condition if end is None else start_condition & (col("doc_id") < end)


def _text_version_hash() -> Column:
    return F.hash("text")
