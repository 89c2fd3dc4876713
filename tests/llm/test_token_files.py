"""Tests for per-word tokenization, Simple-8b encoding, and token file round trips."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderflow.llm import simple8b, tokenizing
from orderflow.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER, stored_tokens
from orderflow.llm.token_files import read_token_files, write_token_files
from orderflow.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r.,'!-_1aZsé東🍐\0\x1c\x85\xa0    　́̈İΣſ",
    *["  ", " ", " ", "'s", "'ll", "...", "the", "ΟΣ", "<|endoftext|>", "각", "Å"],
]


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500_000)
    rng = random.Random(1)
    encoder = Encoder(Tokenizer.from_file(tokenizer_path(name)))
    assert encoder.by_word
    for _ in range(6):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(2000)
        ] + EDGE_CASE_TEXTS
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            [*doc_tokens, 0] for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, texts, 0)


@pytest.mark.parametrize("count", [0, 1, 479, 480, 481, 5000])
@pytest.mark.parametrize("bits", [0, 1, 3, 7, 15, 16, 32])
def test_simple8b_decodes_full_and_partial_ranges(count, bits):
    rng = np.random.default_rng(count + bits)
    ids = (
        rng.integers(0, 2**bits, count)
        >> rng.integers(0, bits + 1, count // 50 + 1).repeat(50)[:count]
    )
    ids[-1:] = 2**bits - 1
    segment = simple8b.encode(ids.astype(np.uint32))
    assert simple8b.decode(segment).tolist() == ids.tolist()
    for start, stop in np.sort(rng.integers(0, count + 1, (20, 2))).tolist():
        assert (
            simple8b.decode(segment, start, stop).tolist() == ids[start:stop].tolist()
        )


@pytest.mark.parametrize(
    "value, words, escapes",
    [(0, 8, 0), (2, 16, 0), (2**15 - 2, 120, 0), (2**15 - 1, 2, 480)],
)
def test_simple8b_packs_maximum_ids_per_word(value, words, escapes):
    assert (
        len(simple8b.encode(np.full(480, value, np.uint32)))
        == 16 + 16 + 8 * words + 2 * escapes
    )


def test_simple8b_rejects_invalid_segment_and_out_of_bounds_range():
    with pytest.raises(ValueError, match="not a Simple-8b"):
        simple8b.decode(bytes(64))
    with pytest.raises(IndexError):
        simple8b.decode(simple8b.encode(np.zeros(3, np.uint32)), 2, 4)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, like_a_cluster):
    long_rows = [
        (100 + n, generate_text(count, n))
        for n, count in enumerate([200_000, *[500] * 200])
    ]
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        *long_rows,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "part", "start"
    )
    write_token_files(
        docs_df, str(tmp_path / "tokens"), tokenizer_path(FILE_TOKENIZER), end_id=70_000
    )

    stored_rows = sorted(
        read_token_files(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    expected = reference_token_ids(FILE_TOKENIZER, [text for _, text in rows], 70_000)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )


def test_empty_input_round_trips_to_no_rows(spark, tmp_path):
    write_token_files(
        create_numbered_documents_df(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(FILE_TOKENIZER),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_stored_tokens_query_returns_every_document(spark, small_shop):
    docs = sorted(read_rows(small_shop, "documents"), key=lambda row: row["doc_id"])
    ids = reference_token_ids(FILE_TOKENIZER, [row["text"] for row in docs], 1)
    assert collect_sorted_tuples(stored_tokens(spark, small_shop)) == [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, start, doc_tokens in zip(
            docs, accumulate(map(len, ids), initial=0), ids
        )
    ]
