"""Train a toxicity model (lexicon, fuzzy-match allowlist and coefficients) from labelled texts."""

import math
from collections import Counter
from dataclasses import replace
from functools import lru_cache
from heapq import nlargest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    log,
    lower,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderflow.llm.arrays import decode_strings
from orderflow.llm.lexicon import STEM_WILDCARD
from orderflow.llm.samples import sample_rows
from orderflow.llm.tasks import Columns, map_chunks, materialize_large_rows
from orderflow.llm.toxicity import (
    CHUNK_BYTES,
    SEED_TERMS,
    ToxicityModel,
    logistic,
    undisguised,
)
from orderflow.llm.words import code_points, split_words
from orderflow.operators.joins import skew_join
from orderflow.sources.scratch import scratch_scope

STEM_LENGTHS = range(4, 9)
# Cap on the number of occurrences of a term counted from a single text.
MAX_OCCURRENCES_PER_TEXT = 3
# Candidate term thresholds: document frequency in toxic texts, lift over clean texts, and log-likelihood ratio.
MIN_TEXTS, MIN_LIFT, MIN_EVIDENCE = 3, 8, 6.0
# The model is shipped to every task, so training fails if it or its candidate set exceeds this many words.
MAX_MODEL_WORDS = 1_000_000
# Minimum Jaccard similarity of word trigrams for two texts to be near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.75
# Each toxic text selects its top-k candidates, plus any whose log-likelihood ratio is too high to be chance.
VOTES_PER_TEXT, CERTAIN_EVIDENCE = 3, 20.0
# Expected fraction of a term's occurrences that are misspelled.
MISSPELLING_RATE = 0.05
NEWTON_STEPS, PRIOR_STRENGTH = 50, 0.5


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = 6_000
) -> ToxicityModel:
    """Train on the `text` of up to `texts_per_label` sampled documents per `label`, 1 (toxic) and 0 (clean).

    Labels are joined to documents on doc_id, and most near-duplicates are dropped. Null texts and other
    label values are ignored. Seed terms are retained unless the labels contradict them, so empty labels
    yield the default model. Scores are calibrated to the class distribution of the full label set, not
    that of the sample.
    """
    spark = docs.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    with scratch_scope(spark):
        sampled_labels = broadcast(
            sample_rows(valid_labels, texts_per_label, per="label")
        )
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id").dropna()
        sample = materialize_large_rows(
            _drop_near_duplicates(texts).repartition(parallelism), "toxicity-sample"
        )
        model = _calibrate_fuzzy_matching(
            ToxicityModel(_compute_term_weights(sample)), sample
        )
        intercept, *slopes = _fit_coefficients(model, sample)
    label_counts = valid_labels.distinct().groupBy("label").count().collect()
    sample_rates = {
        label: min(texts_per_label / count, 1) for label, count in label_counts
    }
    return replace(
        model,
        coefficients=(
            intercept + math.log(sample_rates.get(0, 1) / sample_rates.get(1, 1)),
            *slopes,
        ),
    )


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Drop texts that are verified near-duplicates of the first text in their (label, MinHash) bucket.

    Otherwise the rare words of a heavily duplicated text would appear predictive.
    """
    trigrams = "array_distinct(transform(words, (word, n) -> xxhash64(word, get(words, n + 1), get(words, n + 2))))"
    tokenized = (
        texts.select("label", "text")
        .distinct()
        .withColumn("words", split(lower("text"), r"\s+"))
    )
    hashed = tokenized.selectExpr(
        "label", "text", "xxhash64(text) AS key", f"{trigrams} AS triples"
    )
    hashed = materialize_large_rows(
        hashed.withColumn("bucket", xxhash64("label", array_min("triples"))),
        "labelled-texts",
    )
    buckets = hashed.groupBy("bucket").agg(
        F.min(struct("key", "triples")).alias("first"), F.count("*").alias("texts")
    )
    intersection_size, union_size = (
        size(op("triples", "first.triples")) for op in (array_intersect, array_union)
    )
    is_duplicate = (col("key") != col("first.key")) & (
        intersection_size >= NEAR_DUPLICATE_THRESHOLD * union_size
    )
    joined = skew_join(hashed, buckets.filter("texts > 1"), "bucket", "left")
    return joined.filter(isnull("first") | ~is_duplicate).select("label", "text")


def _compute_term_weights(sample: DataFrame) -> dict[str, float]:
    """Return the terms that predict toxicity, each weighted by the fraction of its occurrences in toxic texts."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        toxic = Counter()
        clean = Counter()
        toxic_doc_freq = Counter()
        for text, label in zip(
            decode_strings(chunk["text"]), chunk["label"].to_pylist()
        ):
            term_freq = Counter(
                chain.from_iterable(
                    map(_get_matching_terms, _split_normalized_words(text))
                )
            )
            (toxic if label else clean).update(
                {
                    term: min(n, MAX_OCCURRENCES_PER_TEXT)
                    for term, n in term_freq.items()
                }
            )
            toxic_doc_freq.update(term_freq.keys() if label else ())
        terms = list(toxic.keys() | clean.keys())
        counts = {"toxic": toxic, "clean": clean, "holders": toxic_doc_freq}
        return {"term": terms} | {
            name: [counter[term] for term in terms] for name, counter in counts.items()
        }

    toxic_share = (
        sample.selectExpr(
            "try_divide(sum(length(text) * label), sum(length(text)))"
        ).first()[0]
        or 0
    )
    partial_counts = map_chunks(
        sample,
        count_terms,
        "term string, toxic int, clean int, holders int",
        CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean", "holders")]
    )
    is_seed = col("term").isin(*SEED_TERMS)
    weight = (col("toxic") + is_seed.cast("int")) / expr("toxic + clean + 1")
    scored = totals.withColumns(
        {"weight": weight, "evidence": _log_likelihood_ratio(toxic_share)}
    )
    has_min_lift = (
        col("toxic") * (1 - toxic_share) >= MIN_LIFT * col("clean") * toxic_share
    )
    is_candidate = (
        (col("holders") >= MIN_TEXTS) & has_min_lift & (col("evidence") >= MIN_EVIDENCE)
    )
    candidates = sorted(
        _collect_vocabulary(
            scored.filter(is_candidate | is_seed).select("term", "evidence", "weight")
        )
    )

    selected_terms = _select_terms(
        sample, {row.term: row.evidence for row in candidates}
    ) | set(SEED_TERMS)
    return dict.fromkeys(SEED_TERMS, 1.0) | {
        row.term: row.weight for row in candidates if row.term in selected_terms
    }


def _log_likelihood_ratio(toxic_share: float) -> Column:
    """Return the one-sided log-likelihood ratio of a term's counts against the split expected from `toxic_share`."""
    total = col("toxic") + col("clean")
    toxic, clean = (
        coalesce(col(name) * log(try_divide(col(name), total * share)), lit(0.0))
        for name, share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    return when(col("toxic") > total * toxic_share, toxic + clean).otherwise(0.0)


def _select_terms(sample: DataFrame, evidence: dict[str, float]) -> set[str]:
    """Return the candidates that are among the highest-scoring terms of at least one toxic text.

    Some rare words occur only in toxic texts by chance, but the truly toxic terms in those texts outrank them.
    """

    def rank_key(term: str) -> tuple[float, bool, int, str]:
        """Rank by evidence, breaking ties in favour of the most specific term, i.e. the whole word."""
        return evidence[term], not term.endswith(STEM_WILDCARD), len(term), term

    def select_top_terms(chunk: pa.RecordBatch) -> Columns:
        selected = set()
        for text in decode_strings(chunk["text"]):
            terms_per_word = (
                evidence.keys() & _get_matching_terms(word)
                for word in set(_split_normalized_words(text))
            )
            best_terms = {max(terms, key=rank_key) for terms in terms_per_word if terms}
            selected.update(nlargest(VOTES_PER_TEXT, best_terms, rank_key))
            selected.update(
                term for term in best_terms if evidence[term] >= CERTAIN_EVIDENCE
            )
        return {"term": list(selected)}

    return {
        row.term
        for row in map_chunks(
            sample.filter("label = 1"), select_top_terms, "term string"
        )
        .distinct()
        .collect()
    }


def _calibrate_fuzzy_matching(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Allowlist fuzzy matches found in clean texts, and downweight misspellings of terms with many false positives.

    False positives seen exactly once give a Good-Turing estimate of the rate of unseen ones (Good, 1953).
    """

    def count_matches(chunk: pa.RecordBatch) -> Columns:
        words = split_words(decode_strings(chunk["text"]), undisguised())
        word_ids, matches = model.matches(words)
        labels = np.repeat(chunk["label"].to_numpy(), np.diff(words.bounds))
        toxic, clean = (
            np.bincount(word_ids[labels == label], minlength=len(word_ids))
            for label in (1, 0)
        )
        matched_ids, hashes, terms, edits = (
            map(list, zip(*matches)) if matches else ([], [], [], [])
        )
        hashes = np.array(hashes, np.uint64).view(np.int64)
        return {
            "hash": hashes,
            "term": terms,
            "edits": edits,
            "toxic": toxic[matched_ids],
            "clean": clean[matched_ids],
        }

    matched = map_chunks(
        sample,
        count_matches,
        "hash bigint, term string, edits int, toxic bigint, clean bigint",
        CHUNK_BYTES,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    words = materialize_large_rows(
        matched.groupBy("hash", "term", "edits").agg(*sum_exprs), "matched-words"
    )
    allowlist = _collect_vocabulary(
        words.filter("edits > 0 AND clean > 0").select("hash").distinct()
    )
    term_stats = (
        words.groupBy("term", "edits")
        .agg(sum_exprs[0], count_if(col("clean") == 1).alias("once"))
        .collect()
    )

    expected_misspellings = {
        row.term: MISSPELLING_RATE * row.toxic for row in term_stats if not row.edits
    }
    fuzzy_stats = [
        (row, 1 + expected_misspellings.get(row.term, 0))
        for row in term_stats
        if row.edits
    ]
    return replace(
        model,
        trust={
            (row.term, row.edits): misspellings / (misspellings + row.once)
            for row, misspellings in fuzzy_stats
        },
        innocent=frozenset(row.hash % 2**64 for row in allowlist),
    )


def _fit_coefficients(model: ToxicityModel, sample: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the current coefficients."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        return {
            "features": list(
                broadcast_model.value.features(decode_strings(chunk["text"]))
            ),
            "label": chunk["label"],
        }

    rows = sorted(
        map_chunks(
            sample, extract_features, "features array<double>, label int", CHUNK_BYTES
        ).collect()
    )
    coefficients = prior = np.array(model.coefficients)
    features = np.array([row.features for row in rows]).reshape(-1, len(prior))
    labels = np.array([row.label for row in rows])
    for _ in range(NEWTON_STEPS):
        probabilities = logistic(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


def _collect_vocabulary(words: DataFrame) -> list[Row]:
    """Collect all rows, raising if there are more than MAX_MODEL_WORDS. One extra row is fetched to detect this."""
    rows = words.repartition(1).take(MAX_MODEL_WORDS + 1)
    if len(rows) > MAX_MODEL_WORDS:
        raise ValueError(
            f"The model would have over {MAX_MODEL_WORDS} words; train it on fewer texts per label"
        )
    return rows


def _split_normalized_words(text: str) -> list[str]:
    codes = undisguised()[code_points(text)]
    return (
        np.where(codes == 0, ord(" "), codes)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .split()
    )


@lru_cache(maxsize=2**15)
def _get_matching_terms(word: str) -> list[str]:
    """Return the terms that match a word exactly: its wildcard stems and the word itself."""
    stems = [
        word[:length] + STEM_WILDCARD for length in STEM_LENGTHS if length < len(word)
    ]
    return [*stems, word]
