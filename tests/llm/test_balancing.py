"""Test cost-balanced packing against a brute-force reference and check that token IDs round-trip exactly."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderflow.llm.balancing import (
    AttentionCost,
    balance_sequences,
    compute_batch_costs,
    pack_balanced,
)
from orderflow.llm.queries import PACKING_TOKENIZER, balanced_pieces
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

COST = AttentionCost(linear=3)


def reference_balance(lengths, capacities):
    """Apply Graham's longest-processing-time rule, scanning every sequence for each document."""
    free_space = list(capacities)
    loads = [0] * len(capacities)
    pending = [(length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda piece: (-piece[0], piece[1]))
        length, document, start = pending.pop(0)
        piece_length = min(length, max(free_space))
        _, sequence = min(
            (loads[i], i) for i, space in enumerate(free_space) if space >= piece_length
        )
        yield document, start, piece_length, sequence, capacities[
            sequence
        ] - free_space[sequence]
        free_space[sequence] -= piece_length
        loads[sequence] += COST(piece_length)
        pending += [(length - piece_length, document, start + piece_length)] * (
            piece_length < length
        )


def pack(docs_df, **options):
    return pack_balanced(docs_df, tokenizer_path(PACKING_TOKENIZER), 1, **options)


def group_contiguous_pieces(pieces, key, offset_column):
    """Group pieces by `key`, ordered by `offset_column`, and assert that each group has no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        group = groups[piece[key]]
        assert piece[offset_column] == (
            group[-1][offset_column] + group[-1]["length"] if group else 0
        )
        group.append(piece)
    return groups


def sequence_lengths(pieces):
    return [
        sum(piece["length"] for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]


@pytest.mark.parametrize("seed", range(30))
def test_heap_balancing_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = [
        rng.choice([rng.randint(1, 6), rng.randint(1, 70)])
        for _ in range(rng.randint(0, 120))
    ]
    capacities = [32] * (sum(lengths) // 32) + [rng.choice([32, sum(lengths) % 32])]
    assert list(balance_sequences(lengths, capacities, COST)) == list(
        reference_balance(lengths, capacities)
    )


def test_prefers_lower_cost_sequence_when_equally_full():
    assignments = balance_sequences([6, 3, 3, 2], [8, 8], AttentionCost(linear=0))
    assert [assignment.sequence for assignment in assignments] == [0, 1, 1, 1]


def test_batches_are_better_balanced_than_sequential_packing(spark):
    rng = random.Random(1)
    texts = [
        generate_text(min(int(rng.paretovariate(1)) + 1, 40), seed)
        for seed in range(3000)
    ]
    options = {"capacity": 512, "batch_sequences": 16, "cost": COST}
    batches = collect_dicts(
        compute_batch_costs(
            pack(create_numbered_documents_df(spark, texts, partitions=1), **options)
        ).filter("tokens = 512 * 16")
    )
    assert len(batches) > 3 and {batch["sequences"] for batch in batches} == {16}

    doc_ends = np.cumsum(
        [len(ids) for ids in reference_token_ids(PACKING_TOKENIZER, texts, 1)]
    )
    boundaries = np.union1d(doc_ends, range(0, doc_ends[-1], 512))
    sequential_costs = np.bincount(boundaries[:-1] // 512, COST(np.diff(boundaries)))[
        : 16 * len(batches)
    ].reshape(-1, 16)
    assert (
        sum(batch["max_cost"] for batch in batches)
        < 0.75 * sequential_costs.max(axis=1).sum()
    )


def test_token_ids_round_trip_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300_000, 1),
        *["the same"] * 40,
        *(generate_text(n, n) for n in range(90)),
    ]
    pieces = collect_dicts(
        pack(
            with_conflicting_columns(
                create_numbered_documents_df(spark, texts), "task", "start", "ids"
            ),
            capacity=64,
            batch_sequences=700,
        )
    )
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in enumerate(reference_token_ids(PACKING_TOKENIZER, texts, 1)):
        assert (
            np.frombuffer(
                b"".join(piece["ids"] for piece in by_document[doc_id]), "<u4"
            ).tolist()
            == ids
        )
        assert {piece["doc_tokens"] for piece in by_document[doc_id]} == {len(ids)}
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= 3


def test_packs_documents_with_duplicate_and_null_ids(spark):
    rows = [(None, "a b"), (None, None), (7, "a b c"), (7, "a b c")]
    token_counts = Counter()
    for piece in collect_dicts(pack(create_documents_df(spark, rows), capacity=3)):
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {None: 4, 7: 8}
    assert pack(create_numbered_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="0 tokens"):
        pack(create_numbered_documents_df(spark, []), capacity=0)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 50, generate_text(n, n)) for n in range(60)]
    forward_df, reversed_df = (
        pack(create_documents_df(spark, input_rows, 1), capacity=64, batch_sequences=4)
        for input_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


def test_query_packs_corpus_without_padding(spark, medium_shop):
    docs = read_rows(medium_shop, "documents")
    pieces = collect_dicts(balanced_pieces(spark, medium_shop))
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc, ids in zip(
        docs, reference_token_ids(PACKING_TOKENIZER, [doc["text"] for doc in docs], 1)
    ):
        assert sum(piece["length"] for piece in by_document[doc["doc_id"]]) == len(ids)
        for piece in by_document[doc["doc_id"]]:
            assert piece["ids_crc32"] == zlib.crc32(
                np.array(ids[piece["start"] :][: piece["length"]], "<u4")
            )
    assert sum(length != 2048 for length in sequence_lengths(pieces)) <= 2
