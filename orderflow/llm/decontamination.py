"""Detect benchmark contamination in a corpus using spaced seeds.

A document overlaps a benchmark item if at least 12 words match in an aligned 16-word window. This tolerates
substitution of up to a quarter of the words, which would defeat exact 13-gram matching. Items of 8 to 15
words must match on three quarters of their words, and on at least 8. Shorter items must appear in full and
unchanged, and items under four words must match the entire document. Words are case-insensitive runs of
letters and digits; each Chinese or Japanese character counts as a word.

Both sides hash their words under a few fixed masks. The corpus is scanned once against a Bloom filter of
the benchmark's seeds, and the hits are joined to those seeds in Spark. Each seed match gives a candidate
alignment of two text frames, which is then verified word by word.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.arrays import decode_strings
from orderflow.llm.seeds import (
    CORE,
    FRAME_SCHEMA,
    ITEM_PADDING,
    MATCHING_SHARE,
    MIN_MATCHES,
    SKETCH_BITS,
    TEXT_PADDING,
    WINDOW,
    SeedHits,
    SeedFilter,
    build_frames,
    item_seeds,
    match_frame_words,
    binary_to_matrix,
    find_seed_hits,
)
from orderflow.llm.tasks import (
    Batches,
    Columns,
    repartition_small_input,
    map_chunks,
    map_partitions,
    materialize_large_rows,
    unpack_row,
    pack_row,
)
from orderflow.llm.words import Words, letters_and_digits, split_words
from orderflow.operators.joins import skew_join, tiled_join
from orderflow.sources.scratch import run_with_cleanup

FILTER_BYTES = 2**27


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `contaminated`, n_items (number of overlapping benchmark items) and matched_words (in the longest overlap).

    Each row is checked on its own full `text`, even if its doc_id is null or duplicated. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Other columns pass through unless
    they share a name with a new column. Empty input produces an empty result.
    """
    grouped_overlaps = find_overlaps(docs, benchmark).groupBy("text_key")
    overlap_stats = grouped_overlaps.agg(
        count_distinct(struct("item_id")).alias("items"),
        F.max("matched_words").alias("words"),
    )
    keyed_docs = docs.select(pack_row().alias("row"), _text_key())
    new_columns = {
        "contaminated": isnotnull("items"),
        "n_items": coalesce("items", lit(0)),
        "matched_words": coalesce("words", lit(0)),
    }
    return unpack_row(
        keyed_docs.join(
            materialize_large_rows(overlap_stats, "contaminated"), "text_key", "left"
        ),
        new_columns,
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return the best alignment for each overlapping pair of document and benchmark item (item_id, text).

    `start` and `end` are the overlap's character offsets in the document, and matched_words counts
    its matching words. Ties resolve to the earliest alignment in the document. text_key
    distinguishes rows with the same doc_id.

    Each task holds a Bloom filter of at most `filter_bytes`. Its size does not affect the result, but more of the
    corpus is shuffled when it is less than four times the size of the benchmark text.
    """
    texts = repartition_small_input(
        docs.select(col("doc_id").cast("bigint"), _text_key(), "text")
    )
    items = benchmark.select(
        col("item_id").cast("bigint"),
        xxhash64("item_id", "text").alias("item_key"),
        "text",
    )

    def compute_overlaps() -> DataFrame:
        item_frames = _extract_seed_frames(items.distinct(), item_seeds, ITEM_PADDING)
        short_lengths_agg = collect_set(
            when(col("n_words") < MIN_MATCHES, col("n_words"))
        )
        n_seeds, short_lengths = item_frames.agg(
            F.sum(size("seeds")), short_lengths_agg
        ).first()
        seeds = item_frames.select(explode("seeds.seed").alias("seed"))
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            SeedFilter.of(seeds, n_seeds or 0, filter_bytes)
        )
        text_frames = _extract_seed_frames(
            texts,
            lambda words: find_seed_hits(words, short_lengths, broadcast_filter.value),
            TEXT_PADDING,
        )
        broadcast_filter.destroy()
        return materialize_large_rows(
            _find_best_alignments(text_frames, item_frames), "overlaps"
        )

    return run_with_cleanup(docs.sparkSession, compute_overlaps)


def _extract_seed_frames(
    texts: DataFrame, find_seeds: Callable[[Words], SeedHits], padding: np.uint64
) -> DataFrame:
    """Materialize frames containing a seed, with their texts' bigint id columns. Identical frames share a `frame` hash."""
    id_cols = texts.drop("text").columns

    def extract_frames(chunks: Batches) -> Iterator[Columns]:
        for chunk in chunks:
            words = split_words(
                decode_strings(chunk["text"]), letters_and_digits(), split_unspaced=True
            )
            for row_indices, frames in build_frames(words, find_seeds(words), padding):
                yield {name: chunk[name].take(row_indices) for name in id_cols} | frames

    frames = map_partitions(
        texts,
        extract_frames,
        "".join(f"{name} bigint, " for name in id_cols) + FRAME_SCHEMA,
    )
    return materialize_large_rows(
        frames.withColumn("frame", xxhash64("words", "spans")), "frames"
    )


def _find_candidate_pairs(text_frames: DataFrame, item_frames: DataFrame) -> DataFrame:
    """Join on seed to find candidate (frame, item_frame, shift) rows, with the matches `needed` per window.

    A common phrase can be a hot key on both sides. Its pairs are distributed across tasks, and comparing
    sketches prunes nearly all of them within the join stage.
    """
    window_size = least("n_words", lit(WINDOW))
    required_matches = least(
        window_size, greatest(ceil(MATCHING_SHARE * window_size), lit(MIN_MATCHES))
    )
    text_seed_rows = text_frames.select("frame", inline("seeds"))
    item_seed_rows = item_frames.select("frame", required_matches, inline("seeds"))
    item_seed_rows = item_seed_rows.toDF(
        "item_frame", "needed", "seed", "item_place", "item_sketch"
    )
    mismatch_mask = " | ".join(
        f"(sketch[{bit}] ^ item_sketch[{bit}])" for bit in range(SKETCH_BITS)
    )
    candidates = tiled_join([text_seed_rows, item_seed_rows], "seed").filter(
        f"bit_count(~bigint({mismatch_mask}) & {2**32 - 1}) >= needed"
    )
    return candidates.selectExpr(
        "frame", "item_frame", "place - item_place AS shift", "needed"
    ).distinct()


def _verify_pairs(pairs: pa.RecordBatch) -> Columns:
    text_words, item_words = (
        binary_to_matrix(pairs[name], np.uint64) for name in ("words", "item_words")
    )
    match_mask = match_frame_words(
        text_words, item_words, pairs["shift"].to_numpy(), pairs["needed"].to_numpy()
    )
    spans = binary_to_matrix(pairs["spans"], np.uint32).reshape(-1, CORE, 2)
    row_indices = np.arange(len(match_mask))
    return {name: pairs[name] for name in ("frame", "item_frame", "shift")} | {
        "start": spans[row_indices, match_mask.argmax(axis=1), 0],
        "end": spans[row_indices, -1 - match_mask[:, ::-1].argmax(axis=1), 1],
        "matched_words": match_mask.sum(axis=1),
    }


def _find_best_alignments(text_frames: DataFrame, item_frames: DataFrame) -> DataFrame:
    """Verify each distinct frame pair once, aggregate by full-text alignment, and keep the best per document and item."""
    unique_text_frames, unique_item_frames = (
        frames.dropDuplicates(["frame"]) for frames in (text_frames, item_frames)
    )
    pairs = skew_join(
        _find_candidate_pairs(unique_text_frames, unique_item_frames),
        unique_text_frames.select("frame", "words", "spans"),
        "frame",
    )
    pairs = skew_join(
        pairs,
        unique_item_frames.selectExpr("frame AS item_frame", "words AS item_words"),
        "item_frame",
    )
    schema = "frame bigint, item_frame bigint, shift int, start bigint, end bigint, matched_words bigint"
    verified = map_chunks(pairs, _verify_pairs, schema).filter("matched_words > 0")

    items = item_frames.selectExpr(
        "frame AS item_frame", "item_id", "item_key", "first_word AS item_first_word"
    )
    texts = text_frames.select("frame", "doc_id", "text_key", "first_word").distinct()
    matches = skew_join(texts, skew_join(verified, items, "item_frame"), "frame")
    key_cols = ["doc_id", "text_key", "item_id"]
    overlap_agg = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("matched_words").alias("words"),
    )
    alignment_offset = expr("first_word - item_first_word + shift")
    alignments = matches.groupBy(*key_cols, "item_key", alignment_offset).agg(
        overlap_agg.alias("on")
    )
    best_alignments = alignments.groupBy(key_cols).agg(
        min_by("on", struct(-col("on.words"), "on")).alias("on")
    )
    return best_alignments.select(
        *key_cols, "on.start", "on.end", col("on.words").alias("matched_words")
    )


def _text_key() -> Column:
    return xxhash64("doc_id", "text").alias("text_key")
