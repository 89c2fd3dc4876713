"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from orderflow.llm import near_duplicates
from orderflow.llm.definitions import DUPLICATE_DOCUMENTS_SQL
from orderflow.llm.near_duplicates import find_near_duplicate_groups
from orderflow.llm.queries import duplicate_documents
from orderflow.llm.shingles import Banding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, query_duckdb, collect_sorted_tuples


def brute_force(texts):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in token_lists
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def test_groups_match_brute_force(spark, monkeypatch, like_a_cluster):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 16)
    rng = random.Random(1)
    base_words = words(120, 1)
    chain_words = words(400, 2)
    boilerplate = generate_text(70, 3)

    def generate_variant():
        changed_positions = rng.sample(range(len(base_words)), rng.randint(2, 3))
        return " ".join(
            str(rng.random()) if n in changed_positions else word
            for n, word in enumerate(base_words)
        )

    variants_without_base = [generate_variant() for _ in range(150)]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)]
    mostly_boilerplate = [
        f"{boilerplate} {generate_text(rng.randint(5, 40), 100 + n)}"
        for n in range(100)
    ]
    threshold_cases = [
        " ".join(words(104, seed)[:count])
        for seed, prefix_length in ((4, 79), (5, 78))
        for count in (104, prefix_length)
    ]
    short_texts = [
        "a b",
        "A\tB\n",
        "a b c",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "la " * 50,
        "la " * 9,
        "la " * 4,
    ]
    texts = (
        variants_without_base
        + chain
        + mostly_boilerplate
        + threshold_cases
        + short_texts
        + EDGE_CASE_TEXTS * 2
        + chain[:3]
    )
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        find_near_duplicate_groups(create_numbered_documents_df(spark, texts))
    ) == brute_force(texts)


def test_handles_edge_case_rows(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    long_text = generate_text(300_000, 3)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (-3, None),
        (8, long_text),
        (9, f"other start {long_text}"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, rows), "kept", "node", "size", "digest"
        )
    )
    assert collect_sorted_tuples(groups_df.drop("n_shingles")) == [
        (-3, -3, True),
        *[(5, 5, True)] * 2,
        (7, 5, False),
        (7, 7, True),
        (8, 8, True),
        (9, 8, False),
        (None, None, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_numbered_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.75])
def test_lsh_collision_rate_matches_theoretical_probability(similarity):
    banding = Banding()
    overlap = round(200 * similarity)
    unions = np.random.default_rng(1).integers(0, 2**63, (3000, 200), dtype=np.uint64)
    sides = unions[:, : 100 + overlap // 2], unions[:, 100 - overlap // 2 :]
    key_matches = np.equal(*(banding.half_keys(list(side)) for side in sides))
    assert key_matches.mean() == pytest.approx(similarity**banding.rows, abs=0.005)
    collisions = key_matches[:, 0::2].any(axis=1) & key_matches[:, 1::2].any(axis=1)
    assert collisions.mean() == pytest.approx(
        1 - banding.miss_chance(similarity), abs=0.03
    )


def test_query_matches_sql_definition(spark, medium_shop):
    result_df = duplicate_documents(spark, medium_shop)
    expected = query_duckdb(medium_shop, DUPLICATE_DOCUMENTS_SQL)
    assert result_df.columns == expected.column_names and to_multiset(
        result_df
    ) == to_multiset(expected)


def test_words_with_colliding_polynomial_hashes_are_not_deduplicated(spark):
    # The Thue-Morse word and its complement collide under polynomial hashing.
    texts = [
        "".join(alphabet[i.bit_count() % 2] for i in range(2048))
        for alphabet in ("ab", "ba")
    ]
    assert (
        find_near_duplicate_groups(create_numbered_documents_df(spark, texts))
        .filter("kept")
        .count()
        == 2
    )
