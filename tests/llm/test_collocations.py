"""Test phrase counts against a naive n-gram counter, and collocations against their SQL definition."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderflow.llm.collocations import (
    select_top_collocations,
    mine_collocations,
    score_phrases,
)
from orderflow.llm.definitions import TOP_COLLOCATIONS_SQL
from orderflow.llm.phrase_trees import Suffixes, count_phrases, plan_groups
from orderflow.llm.queries import top_collocations
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset, query_duckdb, collect_sorted_tuples

TEXT_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(rows):
    return pa.Table.from_pylist(
        [dict(zip(TEXT_SCHEMA.names, row)) for row in rows], TEXT_SCHEMA
    )


def generate_skewed_rows():
    """Generate rows with every separator type, where one word, in runs of any length, is a third of all words."""
    rng = random.Random(1)
    vocabulary = ["the"] * 5 + [
        "The",
        "É",
        "é",
        "a\x00b",
        "no gap",
        "x",
        "東京",
        "long" * 50,
        "new york",
        "-",
        "'",
    ]
    separators = [" "] * 30 + list("\t.,;:!?\n\v\f\r") + ["  ", " . "]
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n * 3)
        ).strip()
        for n in range(100)
    ]
    rows = [
        (rng.choice(["en", "en", "de", "", "a b"]), text)
        for text in [*texts, *EDGE_CASE_TEXTS]
    ]
    return [*rows, *[("en", "the " * 300)] * 10, ("en", generate_text(2000, 1))]


def reference_ngram_counts(rows, max_words, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER_CASE)):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                sizes = range(min(max_words, len(words) - start) + 1)
                counts.update(
                    (lang, " ".join(words[start : start + size]), size)
                    for size in sizes
                )
    return Counter((*key, count) for key, count in counts.items() if count >= min_count)


@pytest.mark.parametrize(
    "max_words, min_count, group_suffixes",
    [(4, 3, 2**20), (4, 3, 400), (2, 1, 100), (1, 2, 100), (6, 5, 1000)],
)
def test_counts_are_exact_for_any_group_size_limit(
    spark, max_words, min_count, group_suffixes
):
    rows = generate_skewed_rows()
    counts_df = count_phrases(
        spark.createDataFrame(table(rows)).repartition(3),
        max_words,
        min_count,
        group_suffixes,
    )
    assert to_multiset(counts_df) == reference_ngram_counts(rows, max_words, min_count)


def test_counts_are_exact_with_prefix_hash_collisions(spark):
    rows = generate_skewed_rows()
    assert to_multiset(
        count_phrases(spark.createDataFrame(table(rows)), 4, 3, 500, cells=7)
    ) == reference_ngram_counts(rows, 4, 3)


def test_frequent_prefixes_are_extended_until_every_group_fits(spark):
    docs_table = table(generate_skewed_rows())
    plan = plan_groups(spark.createDataFrame(docs_table), 4, group_suffixes=400)
    (suffixes,) = Suffixes.of(docs_table.to_batches()[0], 4)
    groups, prefix_words = plan.route(suffixes.prefix_hashes())
    assert set(prefix_words) == {1, 2, 3, 4}
    assert np.bincount(groups[prefix_words < 4]).max() <= 400

    # Thousands of identical suffixes cannot be split across groups, so they are shuffled as one aggregated leaf.
    leaves = suffixes.leaves(plan)
    assert np.bincount(groups).max() > 2900
    assert (
        np.bincount(
            leaves["subtrees"],
            [len(counts) // 4 for counts in leaves["counts"].to_pylist()],
        ).max()
        <= 400
    )


def test_counts_phrases_across_chunk_boundaries_in_long_text(spark):
    counts_df = count_phrases(
        spark.createDataFrame(table([("en", "a b c " * 400_000)])), 4, 1
    )
    assert {("a b c a", 399_999), ("b c", 400_000), ("", 1_200_000)} <= set(
        collect_sorted_tuples(counts_df.select("phrase", "count"))
    )


def test_scoring_handles_splits_subsumed_phrases_and_large_counts(spark):
    large_count = 2**62
    phrase_counts = {
        "": large_count,
        "a": large_count,
        "b": large_count,
        "a b": large_count // 3,
    }
    phrase_counts |= {"x": 200, "y": 300, "z": 199, "x y": 100, "y z": 101, "x y z": 80}
    phrase_counts |= {"p": 50, "q": 90, "r": 60, "p q": 40, "q r": 50, "p q r": 30}
    rows = [
        ("en", phrase, len(phrase.split()), count)
        for phrase, count in phrase_counts.items()
    ]
    scored_df = score_phrases(
        spark.createDataFrame(
            rows, "lang string, phrase string, words int, count bigint"
        ),
        80,
    )
    assert collect_sorted_tuples(
        scored_df.select("phrase", "left_count", "right_count", "score")
    ) == [
        ("a b", large_count, large_count, 333_333),
        ("p q", 50, 90, 571_428),
        ("p q r", 50, 50, 600_000),
        ("q r", 90, 60, 666_666),
        ("x y z", 200, 101, 531_561),
        ("y z", 300, 199, 404_809),
    ]


def test_ties_are_broken_by_count_then_byte_order(spark):
    rows = [
        (None, "é e. z w. 🍐 a. ｚ b"),
        ("und", "é e. z w. 🍐 a. ｚ b"),
        *[(None, "m n")] * 3,
        ("en", "m n;m n"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(table(rows)), "phrase", "count", "words", "key"
    )
    top_df = select_top_collocations(mine_collocations(docs_df, min_count=2), 4).select(
        "lang", "rank", "phrase"
    )
    expected_ranking = enumerate(["m n", "z w", "é e", "ｚ b"], 1)
    assert collect_sorted_tuples(top_df) == [
        ("en", 1, "m n"),
        *(("und", rank, phrase) for rank, phrase in expected_ranking),
    ]


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS])
def test_returns_empty_without_frequent_phrases(spark, texts):
    assert mine_collocations(
        spark.createDataFrame(table([(None, text) for text in texts]))
    ).isEmpty()


def test_query_matches_sql_definition(spark, medium_shop, tmp_path, like_a_cluster):
    rows = [*generate_skewed_rows(), *[(None, "Lorem ipsum dolor sit amet")] * 30]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    for data_dir in (medium_shop, tmp_path):
        result_df = top_collocations(spark, data_dir)
        expected = query_duckdb(data_dir, TOP_COLLOCATIONS_SQL)
        assert result_df.columns == expected.column_names and expected.num_rows > 20
        assert to_multiset(result_df) == to_multiset(expected)
