"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word that matches a term is a hit. Hits are down-weighted when misspelled, quoted or in reported speech,
and up-weighted when directed at the reader. The score is a logistic function of the peak total weight in
any passage, which keeps long texts from diluting abuse, and of the density (weight per word).
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.arrays import changes, find_sequence_indices, decode_strings
from orderflow.llm.lexicon import Lexicon
from orderflow.llm.tasks import Columns, add_columns, repartition_small_input
from orderflow.llm.words import Words, code_points, letters_and_digits, split_words

# Common English insults, used as the default lexicon until labeled data is available.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)
# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES, DISGUISED = "013457@$", "oieastas"
# Cue words near a hit that indicate direct address or reported speech.
SECOND_PERSON_PATTERN = re.compile(
    r"\b(?:you|your|yours|yourself|u|ur)\b", re.IGNORECASE
)
REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted?|words?|terms?|slurs?|insults?)\b",
    re.IGNORECASE,
)
# An opening quote before the hit with no other quote in between, and a closing quote after the hit.
OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'](?!\s)|[“„«‘])(?:[^"'“”„«»‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
CLOSING_QUOTE_PATTERN = re.compile(r"""[^\n]*?["'”“»’](?!\w)""")
# Quotation marks only count as a quotation if a sentence leads into them or continues after them.
LEAD_IN = re.compile(r"\w[,:]? *\Z")
FOLLOW_UP = re.compile(r"(?:,|(?<![.].)) +\w")
CUE_CHARACTERS, QUOTE_CHARACTERS = 30, 120
ADDRESSED, REPORTED, QUOTED = 2.0, 0.5, 0.3

MISSPELLING_WEIGHT = 0.9
PASSAGE_WORDS = 200
# Smoothing term added to the word count, so a single hit in a short text does not produce a high density.
DENSITY_WORDS = 100
# Large chunks amortize the fixed cost of a trie traversal over more words.
CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon model with term weights from 0 to 1. Use `train_toxicity_model` to fit it to labeled data.

    `trust` scales the weight of fuzzy matches, keyed by term and edit distance. `innocent` is an allowlist
    of hashes of ordinary words that resemble misspelled terms. `coefficients` holds the intercept and the
    coefficients for peak passage weight and density.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    trust: Mapping[tuple[str, int], float] = field(default_factory=dict)
    innocent: frozenset[int] = frozenset()
    coefficients: tuple[float, float, float] = (-4.5, 2.0, 1.5)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(list(self.weights), undisguised())

    def matches(
        self, words: Words
    ) -> tuple[np.ndarray, list[tuple[int, int, str, int]]]:
        """Return each word's factorized id, and the distinct words' matches as (id, hash, term, edit distance)."""
        word_ids, hashes = pd.factorize(words.hashes)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[word_ids] = np.arange(len(word_ids))
        terms = list(self.weights)
        matches = self.lexicon.search(words, representative_indices).tolist()
        return word_ids, [
            (word_id, int(hashes[word_id]), terms[term_index], edits)
            for word_id, term_index, edits in matches
        ]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words that match a term, and their context-adjusted weights."""
        word_ids, matches = self.matches(words)
        weights = np.zeros(len(word_ids))
        for word_id, word_hash, term, edits in matches:
            if not edits or word_hash not in self.innocent:
                weight = (
                    self.weights[term]
                    * MISSPELLING_WEIGHT**edits
                    * self.trust.get((term, edits), 1)
                )
                weights[word_id] = max(weights[word_id], weight)
        hits = np.flatnonzero((weights > 0)[word_ids])
        factors = [
            _context_factor(words, *location)
            for location in zip(
                hits.tolist(), find_sequence_indices(words.bounds, hits).tolist()
            )
        ]
        return hits, weights[word_ids[hits]] * factors

    def features(self, texts: list[str]) -> np.ndarray:
        """Return one feature row per text: a constant 1, peak passage weight, and weight per `DENSITY_WORDS` words."""
        words = split_words(texts, undisguised())
        hits, weights = self.hits(words)
        text_indices = find_sequence_indices(words.bounds, hits)
        features = np.tile([1.0, 0.0, 0.0], (len(texts), 1))
        group_starts = np.flatnonzero(changes(text_indices))
        for text_index, positions, hit_weights in zip(
            text_indices[group_starts],
            np.split(hits, group_starts[1:]),
            np.split(weights, group_starts[1:]),
        ):
            prefix_sums = np.append(0, np.cumsum(hit_weights))
            peak = (
                prefix_sums[np.searchsorted(positions, positions + PASSAGE_WORDS)]
                - prefix_sums[:-1]
            ).max()
            num_words = words.bounds[text_index + 1] - words.bounds[text_index]
            features[text_index, 1:] = peak, prefix_sums[-1] * DENSITY_WORDS / (
                num_words + DENSITY_WORDS
            )
        return features


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full `text`, adding a `score` from 0 to 1 and a `toxic` flag for scores of at least 0.5.

    Null or empty texts score the same as texts with no hits. Rows are scored independently. Other columns
    are preserved unless they share a name with an output column. Empty input produces an empty DataFrame.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        scores = logistic(
            (
                broadcast_model.value.features(decode_strings(texts))
                * broadcast_model.value.coefficients
            ).sum(axis=1)
        )
        return {"score": scores, "toxic": scores >= 0.5}

    return add_columns(
        repartition_small_input(docs_df),
        "text",
        score_texts,
        "score double, toxic boolean",
        CHUNK_BYTES,
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@cache
def undisguised() -> np.ndarray:
    """Return the alphanumeric lookup table with leetspeak characters mapped to the letters they replace."""
    alphabet = letters_and_digits().copy()
    alphabet[code_points(DISGUISES)] = code_points(DISGUISED)
    return alphabet


def _context_factor(words: Words, word_index: int, text_index: int) -> float:
    """Return a hit's weight multiplier based on the context windows before and after it within the same text."""
    start = words.starts[word_index]
    end = words.ends[word_index]
    before = words.joined[
        max(start - QUOTE_CHARACTERS, words.text_starts[text_index]) : start
    ]
    after = words.joined[
        end : min(end + QUOTE_CHARACTERS, words.text_starts[text_index + 1] - 1)
    ]
    cue_window = f"{before[-CUE_CHARACTERS:]} {after[:CUE_CHARACTERS]}"
    factor = REPORTED if REPORTED_SPEECH_PATTERN.search(cue_window) else 1.0
    if (closing := CLOSING_QUOTE_PATTERN.match(after)) and (
        opening := OPEN_QUOTE_PATTERN.search(before)
    ):
        if LEAD_IN.search(before, 0, opening.start()) or FOLLOW_UP.match(
            after, closing.end()
        ):
            return factor * QUOTED
    return factor * ADDRESSED if SECOND_PERSON_PATTERN.search(cue_window) else factor
