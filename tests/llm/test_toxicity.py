"""Tests for lexicon matching against a reference edit distance, and for scoring synthetic insults and held-out data."""

import math
import random
from itertools import product

import numpy as np
import pytest

from orderflow.llm import toxicity_training
from orderflow.llm.lexicon import Lexicon, allowed_edits
from orderflow.llm.queries import document_toxicity
from orderflow.llm.toxicity import ToxicityModel, score_toxicity
from orderflow.llm.toxicity_training import train_toxicity_model
from orderflow.llm.words import letters, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows


def edit_distance(word, term):
    if term.endswith("*"):
        return 0 if word[:-1].startswith(term[:-1]) else None
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (term_char != word_char),
                )
            )
    return row[-1] if row[-1] <= allowed_edits(term) else None


def compute_scores(spark, model, *texts):
    return [
        row["score"]
        for _, row in sorted(
            collect_by_id(
                score_toxicity(create_numbered_documents_df(spark, texts), model)
            ).items()
        )
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_lexicon_search_matches_reference_edit_distance():
    rng = random.Random(1)

    def generate_word(min_length, max_length):
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    long_terms = ["a" * 29, "a" * 31, "ab" * 40, "ab" * 35 + "*"]
    terms = sorted(
        {*(generate_word(2, 10) for _ in range(60)), "abab*", "é*", *long_terms}
    )
    words = [
        *(generate_word(1, 12) for _ in range(1500)),
        *("a" * n for n in range(26, 35)),
        "abab" * 20,
        "xbabab",
    ]
    words += ["éé" + "ab" * 39, "ab" * 41, "ab" * 42]
    matches = Lexicon(terms, letters()).search(
        split_words(words, letters()), np.arange(len(words))
    )
    pairs = product(enumerate(words), enumerate(terms))
    distances = (
        (word_idx, term_idx, edit_distance(word, term))
        for (word_idx, word), (term_idx, term) in pairs
    )
    assert sorted(map(tuple, matches.tolist())) == [
        match for match in distances if match[2] is not None
    ]
    assert set(matches[:, 2]) == {0, 1, 2}


@pytest.mark.parametrize("term", ["", "two words", "*"])
def test_lexicon_requires_single_word_terms(term):
    with pytest.raises(ValueError, match="one word"):
        Lexicon([term], letters())


def test_flags_misspelled_abuse_but_not_quoted_mentions(spark):
    abusive_texts = [
        "You idiot.",
        "what a stupid moron",
        "you are an idiiot",
        "such a 5TUP1D imbecill",
        "It's your moron's",
    ]
    abusive_texts += [
        "you ynbecile",
        '"You are a stupid idiot."',
        'Well. "You are a stupid idiot." Bye.',
    ]
    harmless_texts = [
        'He called me "a stupid idiot".',
        "The word moron is an insult.",
        "Sie rief „you idiot“.",
        "Thank you.",
    ]
    scores = compute_scores(spark, ToxicityModel(), *abusive_texts, *harmless_texts)
    assert [score >= 0.5 for score in scores] == [True] * len(abusive_texts) + [
        False
    ] * len(harmless_texts)


def test_scores_match_reference_scorer(spark):
    weights = {"imbecile": 0.9, "moron": 0.7, "dolt*": 0.4}
    rng = random.Random(1)
    vocabulary = [
        "imbecile",
        "ynbecile",
        "imbezyle",
        "ynbezile",
        "moran",
        "dolts",
        "dolt",
        *["tree"] * 200,
    ]
    word_lists = [rng.choices(vocabulary, k=rng.randrange(700)) for _ in range(20)]

    def compute_word_weight(word):
        distances = {term: edit_distance(word, term) for term in weights}
        return max(
            (
                weights[term] * 0.9**edits
                for term, edits in distances.items()
                if edits is not None
            ),
            default=0,
        )

    def compute_reference_score(words):
        word_weights = list(map(compute_word_weight, words))
        max_window_sum = max(
            (
                sum(word_weights[start : start + 200])
                for start in range(len(word_weights))
            ),
            default=0,
        )
        return 1 / (
            1
            + math.exp(
                3 - 0.5 * max_window_sum - sum(word_weights) * 100 / (len(words) + 100)
            )
        )

    scores = compute_scores(
        spark,
        ToxicityModel(weights, coefficients=(-3, 0.5, 1)),
        *map(" ".join, word_lists),
    )
    assert scores == pytest.approx(list(map(compute_reference_score, word_lists)))


def test_training_drops_only_verified_near_duplicates(spark):
    shared_suffix_texts = [
        f"{generate_text(30, n)} {generate_text(20, 999)}" for n in range(500)
    ]
    near_duplicates = [f"{generate_text(400, 1000)} {n}" for n in range(20)]
    texts_df = spark.createDataFrame(
        [(1, text) for text in shared_suffix_texts + near_duplicates],
        "label int, text string",
    )
    retained_texts = {
        row.text for row in toxicity_training._drop_near_duplicates(texts_df).collect()
    }
    assert (
        retained_texts >= set(shared_suffix_texts)
        and len(retained_texts & set(near_duplicates)) == 1
    )


def test_oversized_model_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity_training, "MAX_MODEL_WORDS", 1)
    with pytest.raises(ValueError, match="over 1 words"):
        train_toxicity_model(
            create_numbered_documents_df(spark, ["stupid idiot"]),
            create_labels_df(spark, [(0, 1)]),
        )


def test_scores_are_calibrated_to_class_priors_despite_downsampling(spark):
    labels_df = create_labels_df(spark, [(n, int(n % 10 == 0)) for n in range(2000)])
    model = train_toxicity_model(
        create_numbered_documents_df(spark, [generate_text(5, n) for n in range(2000)]),
        labels_df,
        texts_per_label=200,
    )
    assert compute_scores(spark, model, "") == [pytest.approx(0.1, abs=0.02)]


def test_training_learns_terms_stems_and_harmless_near_matches(spark):
    insults = [
        "grobnik",
        "zarfling",
        *(f"snark{suffix}" for suffix in "abcdefghijklmnopqrst"),
    ]
    toxic_texts = [
        f"{generate_text(30, n)} {insults[n % 2]} {generate_text(20, -n)} {insults[2 + n % 20]}"
        for n in range(1, 61)
    ]
    near_duplicates = [f"{toxic_texts[0]} {n}" for n in range(10)]
    clean_texts = [
        f"{generate_text(50, n)} {'grobnit grobnit' * (n % 9 == 0)}"
        for n in range(100, 400)
    ]
    texts = toxic_texts + near_duplicates + clean_texts + [None]
    labels_df = create_labels_df(
        spark,
        [
            *((n, int(n < 70)) for n in range(len(texts))),
            (0, 1),
            (None, 1),
            (75, None),
            (9999, 1),
        ],
    )
    model = train_toxicity_model(
        with_conflicting_columns(create_numbered_documents_df(spark, texts), "label"),
        with_conflicting_columns(labels_df, "text"),
    )

    assert {"grobnik", "zarfling", "snark*"} <= set(model.weights)
    assert len(model.weights.keys() - ToxicityModel().weights.keys()) < 8
    cases = [
        "grobnik snarkz",
        "grobniik zarflinng",
        "grobnit grobnit grobnit",
        generate_text(30, 1),
    ]
    scores = compute_scores(
        spark, model, *(f"{generate_text(20, 999)} {case}" for case in cases)
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_training_without_labels_returns_default_model(spark):
    assert (
        train_toxicity_model(
            create_numbered_documents_df(spark, []), create_labels_df(spark, [])
        )
        == ToxicityModel()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_training_supports_single_class_labels(spark, label):
    model = train_toxicity_model(
        create_numbered_documents_df(spark, EDGE_CASE_TEXTS),
        create_labels_df(spark, [(n, label) for n in range(len(EDGE_CASE_TEXTS))]),
    )
    assert all(
        0 <= score <= 1 for score in compute_scores(spark, model, *EDGE_CASE_TEXTS)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(400_000, 1) + " you stupid idiot"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "you moron"),
        *[(20, "you moron")] * 2,
        (21, long_text),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows), "toxic", "row"),
        ToxicityModel(),
    )
    assert scored_df.columns == ["doc_id", "text", "row", "score", "toxic"]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert to_multiset(scored_df.filter("toxic").select("doc_id")) == {
        (None,): 1,
        (20,): 2,
        (21,): 1,
    }
    assert score_toxicity(
        create_numbered_documents_df(spark, []), ToxicityModel()
    ).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark, large_shop):
    results_by_id = collect_by_id(document_toxicity(spark, large_shop))
    held_out = [
        row
        for row in read_rows(large_shop, "labels")
        if results_by_id[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], results_by_id[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert (
        y_true @ y_pred >= 0.95 * y_pred.sum()
        and y_true @ y_pred >= 0.9 * y_true.sum() > 50
    )
