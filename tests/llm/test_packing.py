"""Tests for sequence packing, compared with a reference best-fit decreasing that places one piece at a time."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from orderflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from orderflow.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, read_rows


def reference_fill_lengths(lengths, capacity):
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (fill for fill in fill_lengths if fill + length <= capacity), default=0
        )
        if best_fit:
            fill_lengths.remove(best_fit)
        fill_lengths.append(best_fit + length)
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(pieces):
    fill_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == fill_lengths[piece["sequence_id"]]
        fill_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")


@pytest.mark.parametrize(
    "capacity, longest", [(1, 1), (7, 7), (64, 64), (100, 45), (2048, 2048)]
)
def test_packing_plan_matches_reference(capacity, longest):
    lengths = random.Random(capacity).choices(range(1, longest + 1), k=1000)
    fill_lengths = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert fill_lengths[sequence_id] == step.offset
            fill_lengths[sequence_id] += step.each * step.length
    assert sorted(fill_lengths.values()) == reference_fill_lengths(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(counts, 2048))) < 20_000


def test_pack_pieces_matches_reference_regardless_of_partitioning(
    spark, like_a_cluster
):
    lengths = random.Random(1).choices(range(1, 51), k=1000) + [17] * 500
    pieces_df = with_conflicting_columns(
        create_pieces_df(spark, lengths), "offset", "rank", "key"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "key",
        "sequence_id",
        "offset",
    ]
    assert get_contiguous_fill_lengths(
        collect_dicts(packed_df)
    ) == reference_fill_lengths(lengths, 50)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 50)
    )


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_pieces_df(spark, [5, length]), 50)


def test_sequences_include_all_edge_case_rows(spark):
    boundary_rows = [(10 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (500, generate_text(100_000, 1)),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(create_documents_df(spark, rows), "length"),
        tokenizer_path(PACKING_TOKENIZER),
        0,
        64,
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows], 0)
    ):
        expected.update(
            (doc_id, *ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )

    actual = Counter()
    for sequence in collect_dicts(assemble_sequences(pack_pieces(pieces_df, 64))):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) <= 64
        parts = np.split(ids, np.cumsum(sequence["lengths"]))
        actual.update(
            (doc_id, *part.tolist()) for doc_id, part in zip(sequence["doc_ids"], parts)
        )
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(
            create_numbered_documents_df(spark, []),
            tokenizer_path(PACKING_TOKENIZER),
            0,
        )
    ).isEmpty()


def test_packed_pieces_query_covers_every_token(spark, small_shop):
    pieces = collect_dicts(packed_pieces(spark, small_shop))
    docs = read_rows(small_shop, "documents")
    pieces_by_doc = defaultdict(list)
    assert get_contiguous_fill_lengths(pieces) == reference_fill_lengths(
        [piece["length"] for piece in pieces], 2048
    )
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        pieces_by_doc[piece["doc_id"]].append(
            (piece["start"], piece["length"], piece["ids_crc32"])
        )
    for row, ids in zip(
        docs, reference_token_ids(PACKING_TOKENIZER, [row["text"] for row in docs], 0)
    ):
        bounds = [
            (max(end - 2048, 0), end) for end in reversed(range(len(ids), 0, -2048))
        ]
        assert pieces_by_doc[row["doc_id"]] == [
            (start, end - start, zlib.crc32(np.array(ids[start:end], "<u4")))
            for start, end in bounds
        ]
