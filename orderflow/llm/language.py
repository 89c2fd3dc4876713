"""Nearest-centroid language identification, with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over hashed letter n-grams. Each language's sample is
clustered with spherical k-means to support multiple scripts or registers, and a text is assigned the
language of the centroid with the highest cosine similarity. A text is rejected if it is substantially
further from that centroid than the centroid's training texts are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, isnotnull, lit, percentile, when

from orderflow.llm.arrays import decode_strings
from orderflow.llm.samples import sample_rows
from orderflow.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    make_batch_builder,
    repartition_small_input,
    map_partitions,
    materialize_large_rows,
)
from orderflow.llm.words import code_points, letters
from orderflow.sources.scratch import scratch_scope

SparseVector = tuple[np.ndarray, np.ndarray]

UNDETERMINED = "und"
LONGEST_NGRAM, FEATURE_BITS = 3, 16
NUM_FEATURES = 2**FEATURE_BITS
HASH_FACTOR = np.uint32(0x9E3779B1)
KMEANS_STEPS = 8
# The rejection threshold is LENIENCY times the OUTLIER_SHARE quantile of a centroid's training cosine similarities.
LENIENCY, OUTLIER_SHARE = 0.8, 0.01
# A cluster below this fraction of its language counts as mislabelled if its nearest neighbour is another language.
MINOR_CLUSTER_FRACTION = 0.15
# Limits the size of the broadcast model. This many centroids take 512 MB.
MAX_CENTROIDS = 2048


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier. `centroids` has one 256 KB column per entry in `languages` and `radii`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def nearest(self, text: str) -> tuple[int, float]:
        """Return the nearest centroid's index and cosine similarity, or (-1, 0) with no letters or no centroids."""
        features, weights = compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return -1, 0.0
        similarities = weights @ self.centroids[features]
        return int(similarities.argmax()), min(float(similarities.max()), 1.0)


def train_language_model(
    docs: DataFrame, centroids: int = 4, texts_per_language: int = 2_000
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and a `text` containing letters.

    Document frequencies use all such rows. Up to `centroids` centroids per language are fitted on a
    sample of at most `texts_per_language` texts. If no rows qualify, the model has no languages.
    Raises `ValueError` if there are more languages than `MAX_CENTROIDS` allows for.
    """
    if (
        num_languages := docs.select("lang").distinct().count()
    ) * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages with {centroids} centroids each make too large a model"
        )
    labelled_df = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(repartition_small_input(labelled_df))
    schema = "lang string, centroid binary"
    to_batch = make_batch_builder(docs.sparkSession, schema)

    def fit_centroids(group: pa.Table) -> pa.Table:
        fitted = _spherical_kmeans(
            [compute_tfidf_vector(text, idf) for text in decode_strings(group["text"])],
            centroids,
        )
        columns = {
            "lang": [group["lang"][0].as_py()] * len(fitted),
            "centroid": [row.tobytes() for row in fitted],
        }
        return pa.table(to_batch(columns))

    with scratch_scope(docs.sparkSession):
        sample_df = materialize_large_rows(
            sample_rows(labelled_df, texts_per_language, per="lang"), "language-sample"
        )
        rows = sorted(
            sample_df.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
        )
        matrix = (
            np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
            .reshape(-1, NUM_FEATURES)
            .T.copy()
        )
        return _prune_centroids(
            LanguageModel(idf, matrix, [row.lang for row in rows], np.ones(len(rows))),
            sample_df,
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected` based on each row's full `text`.

    `lang_pred` is the nearest language even if the text is rejected as an outlier. Null texts and texts
    without letters get `und` with score 0 and are rejected, as are all texts if the model has no
    languages. Ties go to the first language by name. Rows are classified independently, and other
    columns are preserved unless their names collide with the new ones. Empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        centroid_ids, similarities = map(
            np.array, zip(*map(broadcast_model.value.nearest, decode_strings(texts)))
        )
        return {
            "lang_pred": np.array(
                [*broadcast_model.value.languages, UNDETERMINED], object
            )[centroid_ids],
            "score": similarities,
            "rejected": 1 - similarities
            > np.append(broadcast_model.value.radii, 0)[centroid_ids],
        }

    return add_columns(
        repartition_small_input(docs),
        "text",
        predict_batch,
        "lang_pred string, score double, rejected boolean",
    )


def count_ngrams(text: str) -> SparseVector:
    """Return a text's distinct hashed n-grams and their counts. Each run of non-letters is one word boundary."""
    codes = letters()[code_points(f" {text} ")]
    is_letter = codes != 0
    if not is_letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = codes[is_letter | np.append(True, is_letter[:-1])] + 1
    ngrams = [codes * HASH_FACTOR]
    for size in range(2, LONGEST_NGRAM + 1):
        ngrams.append((ngrams[-1][:-1] + codes[size - 1 :]) * HASH_FACTOR)
    return np.unique(np.concatenate(ngrams) >> (32 - FEATURE_BITS), return_counts=True)


def compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    """Return a text's feature indices and their L2-normalized (1 + log count) * idf weights."""
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_frequencies(chunks: Batches) -> Iterator[Columns]:
        # The last entry holds the total document count.
        frequencies = np.zeros(NUM_FEATURES + 1, np.int64)
        for chunk in chunks:
            frequencies[NUM_FEATURES] += chunk.num_rows
            for text in decode_strings(chunk["text"]):
                frequencies[count_ngrams(text)[0]] += 1
        nonzero_indices = np.flatnonzero(frequencies)
        yield {"feature": nonzero_indices, "texts": frequencies[nonzero_indices]}

    partial_counts_df = map_partitions(
        docs.select("text"), count_frequencies, "feature int, texts bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + frequencies[NUM_FEATURES]) / (1 + frequencies[:NUM_FEATURES]))
    ).astype(np.float32)


def _spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Return up to `num_clusters` unit centroids as rows, initialized by bucketing the vectors by feature count."""
    vectors = sorted(vectors, key=lambda vector: (len(vector[0]), vector[1].tobytes()))
    assignments = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(KMEANS_STEPS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids[norms > 0]


def _prune_centroids(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    """Compute the radii, and drop clusters that are dominated by other languages or are small and nearest to one.

    A language that would lose all its centroids keeps the one with the most of its texts assigned.
    """
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    def assign_centroids(texts: pa.Array) -> Columns:
        return dict(
            zip(
                ("centroid", "cosine"),
                map(
                    list,
                    zip(*map(broadcast_model.value.nearest, decode_strings(texts))),
                ),
            )
        )

    assigned_df = add_columns(
        repartition_small_input(sample_df),
        "text",
        assign_centroids,
        "centroid int, cosine double",
    ).filter("centroid >= 0")
    is_correct = col("lang") == get(
        lit(model.languages).cast("array<string>"), "centroid"
    )
    radius = 1 - LENIENCY * percentile(when(is_correct, col("cosine")), OUTLIER_SHARE)
    agg_exprs = (
        radius.alias("radius"),
        count_if(is_correct).alias("own"),
        count_if(~is_correct).alias("foreign"),
    )
    defaults = {
        i: Row(centroid=i, radius=None, own=0, foreign=0)
        for i in range(len(model.languages))
    }
    stats = (
        defaults
        | {
            row.centroid: row
            for row in assigned_df.groupBy("centroid").agg(*agg_exprs).collect()
        }
    ).values()
    candidates = [row for row in stats if row.own >= max(row.foreign, 1)]
    similarities = model.centroids.T @ model.centroids - np.eye(len(model.languages))

    def is_mislabelled(row: Row) -> bool:
        language, neighbour_language = (
            model.languages[i]
            for i in (row.centroid, similarities[row.centroid].argmax())
        )
        num_texts = sum(
            other.own
            for other in candidates
            if model.languages[other.centroid] == language
        )
        return (
            neighbour_language != language
            and row.own < MINOR_CLUSTER_FRACTION * num_texts
        )

    retained = [row for row in candidates if not is_mislabelled(row)]
    fallbacks = {
        model.languages[row.centroid]: row
        for row in sorted(stats, key=lambda row: row.own)
    }
    covered_languages = {model.languages[row.centroid] for row in retained}
    retained = sorted(
        [
            *retained,
            *(
                row
                for language, row in fallbacks.items()
                if language not in covered_languages
            ),
        ]
    )
    return replace(
        model,
        centroids=np.ascontiguousarray(
            model.centroids[:, [row.centroid for row in retained]]
        ),
        languages=[model.languages[row.centroid] for row in retained],
        radii=np.array([row.radius or 0.0 for row in retained]),
    )
