"""Tests for substring deduplication, compared with a brute-force reference that tracks every window seen."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from orderflow.llm import repeats, suffix_index, tasks
from orderflow.llm.definitions import REPEATED_TEXT_SQL
from orderflow.llm.queries import repeated_text
from orderflow.llm.repeats import (
    remove_spans,
    matched_places,
    remove_repeats,
    repeated_spans,
)
from orderflow.llm.suffix_index import SuffixIndex, deal_texts
from orderflow.llm.tasks import materialize_large_rows
from orderflow.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, query_duckdb, count_shuffled_rows


def brute_force(texts, length=100):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_results(deduplicated_df):
    return [
        (row["n_bytes"], row["spans"], row["kept"])
        for _, row in sorted(collect_by_id(deduplicated_df).items())
    ]


def generate_overlapping_texts(count, seed):
    """Generate texts from excerpts of one source, with many excerpts just below or above the minimum match length."""
    rng = random.Random(seed)
    source = generate_text(900, seed)

    def sample_excerpt():
        start = rng.randrange(len(source))
        length = rng.choice([30, 85, 88, 90, 92, 95, 130, 400])
        return source[start : start + length] + rng.choice(["", "#", "\0"])

    return [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("hot_matches", [100_000, 3])
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, like_a_cluster, hot_matches
):
    monkeypatch.setattr(repeats, "HOT_MATCHES", hot_matches)
    monkeypatch.setattr(repeats, "CONTEXTS_PER_SHARD", 900)
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_SHARD", 400)
    source = "".join(random.Random(1).choices("abcdefgh", k=600))
    boundary_texts = [
        source[:99],
        source[:99],
        source[100:200],
        source[100:200],
        source[200:350],
        source[350:500],
        source[290:410],
    ]
    periodic_texts = [
        "a" * 100,
        "a" * 101,
        "a" * 3000,
        "ab" * 200,
        "ba" * 60,
        "\0" * 150,
        source[500:] * 3,
        "é" * 120,
    ]
    texts = (
        generate_overlapping_texts(200, 2)
        + boundary_texts
        + periodic_texts
        + EDGE_CASE_TEXTS
    )
    assert collect_results(
        remove_repeats(create_numbered_documents_df(spark, texts))
    ) == brute_force(texts)


def test_index_merges_equal_sized_levels_and_accepts_out_of_order_batches(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(120)]
    rows = list(enumerate(texts))
    index = SuffixIndex(10_000, length=13, depth=9)
    level_sizes = []
    for batch in (4, 0, 5, 2, 1, 3):
        index.add(create_documents_df(spark, rows[batch::6]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    docs_df = create_numbered_documents_df(spark, texts)
    spans_df = repeated_spans(docs_df, matched_places(index), index.sampling)
    assert collect_results(remove_spans(docs_df, spans_df)) == brute_force(
        texts, length=13
    )


@pytest.mark.parametrize("step", [suffix_index, repeats], ids=["suffixes", "contexts"])
def test_result_is_correct_when_shards_read_different_task_attempts(
    spark, monkeypatch, step
):
    def simulate_partial_retry(df, func):
        """Feed even shards from one task attempt and odd shards from a retry with the same rows in a different order."""
        reordered_dfs = (
            df.coalesce(1).sortWithinPartitions(F.hash("doc_id", lit(attempt)))
            for attempt in (1, 2)
        )
        first_attempt_df, retry_df = (
            deal_texts(materialize_large_rows(input_df, "attempt").repartition(1), func)
            for input_df in reordered_dfs
        )
        return first_attempt_df.filter("shard % 2 = 0").union(
            retry_df.filter("shard % 2 = 1")
        )

    monkeypatch.setattr(step, "deal_texts", simulate_partial_retry)
    monkeypatch.setattr(repeats, "CONTEXTS_PER_SHARD", 40)
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_SHARD", 40)
    texts = [generate_text(25, seed) for seed in range(30)] * 2
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert collect_results(
            remove_repeats(create_numbered_documents_df(spark, texts), batches=1)
        ) == brute_force(texts)


def test_frequent_phrase_is_not_shuffled_once_per_window(spark, monkeypatch):
    def spy_map_shards(blocks_df, func, schema):
        shuffled_bytes.append(
            blocks_df.agg(F.sum(octet_length("records"))).first()[0] or 0
        )
        return suffix_index.map_shards(blocks_df, func, schema)

    rng = random.Random(4)
    phrase = generate_text(40, 4)[:70]
    byte_totals = []
    texts = [
        rng.randbytes(60).hex() + phrase + rng.randbytes(60).hex() for _ in range(300)
    ]
    texts += [texts[0][100:215], texts[1][110:]]
    monkeypatch.setattr(repeats, "map_shards", spy_map_shards)
    for hot_matches in (100_000, 50):
        shuffled_bytes = []
        monkeypatch.setattr(repeats, "HOT_MATCHES", hot_matches)
        assert collect_results(
            remove_repeats(create_numbered_documents_df(spark, texts), batches=1)
        ) == brute_force(texts)
        byte_totals.append(sum(shuffled_bytes))
    assert byte_totals[0] < byte_totals[1] < 8 * byte_totals[0]


@pytest.mark.parametrize("length, depth", [(100, 24), (13, 9), (30, 5)])
def test_frequent_phrase_removal_is_exact_across_lengths(
    spark, monkeypatch, length, depth
):
    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    monkeypatch.setattr(repeats, "HOT_MATCHES", 5)
    rng = random.Random(5)
    phrases = [
        generate_text(80, delta)[: length + delta] for delta in (-8, -3, -1, 0, 2, 40)
    ]
    texts = [
        generate_noise() + rng.choice(phrases) + generate_noise() for _ in range(400)
    ]
    assert collect_results(
        remove_repeats(
            create_numbered_documents_df(spark, texts), length, depth, batches=1
        )
    ) == brute_force(texts, length)


def test_task_chunks_are_combined_into_one_block_per_shard():
    records = np.arange(100)
    (blocks,) = suffix_index.partition_record_batches(
        (records, 0, records) for _ in range(20)
    )
    assert blocks["shard"].tolist() == records.tolist()
    assert blocks["records"].to_pylist() == [
        np.full(20, record).tobytes() for record in records
    ]


def test_hash_collisions_do_not_merge_distinct_contexts(monkeypatch):
    monkeypatch.setattr(
        repeats, "multipliers", lambda count: np.zeros(count, np.uint64)
    )
    first_code, other_code, duplicate_code = repeats._factorize_strings(
        np.array([b"one", b"other", b"one"])
    )
    assert first_code == duplicate_code != other_code


def test_invalid_utf8_is_preserved_in_bytes_but_dropped_from_text(spark):
    # The invalid UTF-8 is synthetic test data.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62C3') AS text")
    assert to_multiset(remove_repeats(docs_df).select("kept", "kept_text")) == {
        (b"a\xffb\xc3", "ab"): 1
    }


def test_large_task_output_is_buffered_until_input_is_exhausted():
    batches = [
        pa.record_batch({"data": [bytes([size % 251]) * size]})
        for size in (3, 2_000_000, 0)
    ]
    source = iter(batches)
    results = tasks.held_back(source)
    assert next(results) == batches[0] and next(source, None) is None
    assert list(results) == batches[1:]


def test_handles_edge_case_rows(spark):
    text_a = "x" + generate_text(40, 1)
    text_b = "y" + generate_text(60, 2)
    long_text = generate_text(300_000, 3)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, None),
        (4, long_text),
        (5, f"new {long_text[-500:]}"),
    ]
    rows += [(6, f"ä{'z' * 99}ä"), (7, f"Ĥ{'z' * 99}é")]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            create_documents_df(spark, rows), "spans", "version", "starts", "row"
        ),
        batches=2,
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "version",
        "starts",
        "row",
        "n_bytes",
        "spans",
        "kept",
        "kept_text",
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "kept_text")) == {
        **dict.fromkeys(
            [
                (None, text_a),
                (2, ""),
                (2, text_b),
                (3, ""),
                (4, long_text),
                (5, "new "),
                rows[-2],
                (7, ""),
            ],
            1,
        ),
        (1, text_a): 2,
    }
    assert [
        row["kept"] for row in collect_dicts(deduplicated_df.filter("doc_id = 7"))
    ] == [b"\xc4\xa9"]


def test_documents_without_spans_or_id_are_not_shuffled(spark, like_a_cluster):
    docs_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'some text' AS text"
    )
    repeated_df = docs_df.filter("doc_id % 300 = 1")
    spans_df = repeated_df.selectExpr(
        "doc_id", "hash(text) AS version", "array(0) AS starts", "array(5) AS ends"
    )
    deduplicated_df = remove_spans(docs_df, spans_df)
    assert to_multiset(deduplicated_df.select("kept_text")) == {
        ("some text",): 29_900,
        ("text",): 100,
    }
    assert count_shuffled_rows(deduplicated_df) < 1_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_numbered_documents_df(spark, [])).isEmpty()


def test_repeated_text_query_matches_sql_definition(spark, small_shop):
    result_df = repeated_text(spark, small_shop)
    expected = query_duckdb(small_shop, REPEATED_TEXT_SQL)
    assert result_df.columns == expected.column_names and to_multiset(
        result_df
    ) == to_multiset(expected)
