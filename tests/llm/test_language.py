"""Test language identification on synthetic languages and held-out documents."""

import math
import re
from collections import Counter

import pytest

from orderflow.llm.language import identify_language, train_language_model
from orderflow.llm.queries import document_languages
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, read_rows

SCRIPTS = {
    "north": ["sk ja rn øy vik stad fj".split()],
    "south": ["la mi ción os ue rr ñ".split()],
    "both": ["ka to shi mu ne ri".split(), "ка то ши му не ри".split()],
}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(20 + n, n, script))
        for lang, scripts in SCRIPTS.items()
        for script in scripts
        for n in range(60)
    ]
    mislabelled_rows = [
        ("north", generate_text(200, n, SCRIPTS["south"][0])) for n in range(8)
    ]
    invalid_rows = [
        (None, generate_text(50, 1)),
        ("mute", None),
        ("mute", "12 34"),
        ("north", ""),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_labelled_df(spark, rows * 2 + mislabelled_rows + invalid_rows),
            "row",
            "draw",
        )
    )


def test_identifies_language_in_each_script(spark, model):
    cases = [
        (lang, generate_text(40, 100 + n, script))
        for lang, scripts in SCRIPTS.items()
        for script in scripts
        for n in range(10)
    ]
    predictions = collect_by_id(
        identify_language(
            create_numbered_documents_df(spark, [text for _, text in cases]), model
        )
    )
    assert [predictions[n]["lang_pred"] for n in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(
        0.5 < row["score"] <= 1 and not row["rejected"] for row in predictions.values()
    )
    assert set(model.languages) == set(SCRIPTS) and model.languages.count("both") > 1


def test_rejects_unknown_language(spark, model):
    (row,) = collect_dicts(
        identify_language(
            create_numbered_documents_df(
                spark, [generate_text(80, 1, "αβ γο δε λυ".split())]
            ),
            model,
        )
    )
    assert row["rejected"] and row["lang_pred"] in SCRIPTS


def test_long_text_is_not_truncated(model):
    text = (
        generate_text(30, 1, SCRIPTS["north"][0])
        + " "
        + generate_text(300_000, 2, SCRIPTS["south"][0])
    )
    assert model.languages[model.nearest(text)[0]] == "south"


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 🍐"),
        (None, "skjarn vikstad"),
        *[(5, "lamición osue")] * 2,
    ]
    result_df = identify_language(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "row", "a.b"
        ),
        model,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert to_multiset(
        result_df.selectExpr("doc_id", "lang_pred", "score = 0", "row")
    ) == {
        **{(n, "und", True, "extra"): 1 for n in (1, 2, 3)},
        (None, "north", False, "extra"): 1,
        (5, "south", False, "extra"): 2,
    }
    assert identify_language(create_numbered_documents_df(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(create_labelled_df(spark, []))
    assert to_multiset(
        identify_language(
            create_numbered_documents_df(spark, ["some text"]), model
        ).drop("text")
    ) == {(0, "und", 0, True): 1}


def test_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        create_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert model.languages[model.nearest("same text")[0]] == "a"


def test_model_retains_all_languages_in_three_way_tie(spark):
    model = train_language_model(
        create_labelled_df(spark, [(lang, "same text") for lang in "cab"])
    )
    assert model.languages == list("abc")
    assert (
        collect_dicts(
            identify_language(create_numbered_documents_df(spark, ["some text"]), model)
        )[0]["lang_pred"]
        == "a"
    )


def test_training_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="600 languages"):
        train_language_model(
            create_labelled_df(spark, [(str(n), "text") for n in range(600)])
        )


def test_scores_match_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return Counter(
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )

    def l2_normalize(weights):
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rows = [
        (lang, generate_text(30, n, scripts[0]))
        for lang, scripts in SCRIPTS.items()
        for n in range(10)
    ]
    doc_frequencies = Counter(ngram for _, text in rows for ngram in count_ngrams(text))
    centroids = {
        lang: l2_normalize(
            sum((vectorize(text) for label, text in rows if label == lang), Counter())
        )
        for lang in SCRIPTS
    }
    texts = [
        f"{generate_text(n, 50, scripts[0])}, 12 {generate_text(3, n).upper()}"
        for scripts in SCRIPTS.values()
        for n in (4, 40)
    ]
    predictions = collect_by_id(
        identify_language(
            create_numbered_documents_df(spark, texts),
            train_language_model(create_labelled_df(spark, rows), centroids=1),
        )
    )
    for doc_id, text in enumerate(texts):
        similarities = {
            lang: sum(
                centroid[ngram] * weight for ngram, weight in vectorize(text).items()
            )
            for lang, centroid in centroids.items()
        }
        assert predictions[doc_id]["lang_pred"] == max(
            similarities, key=similarities.get
        )
        # The tolerance allows for a few feature hash collisions between n-grams.
        assert predictions[doc_id]["score"] == pytest.approx(
            max(similarities.values()), abs=0.015
        )


def test_held_out_documents_meet_accuracy_threshold(spark, medium_shop):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_shop, "documents")}
    predictions = collect_by_id(document_languages(spark, medium_shop))
    held_out_matches = [
        row["lang_pred"] == labels[doc_id]
        for doc_id, row in predictions.items()
        if row["held_out"]
    ]
    assert (
        predictions.keys() == labels.keys()
        and sum(held_out_matches) >= 0.99 * len(held_out_matches) > 200
    )
