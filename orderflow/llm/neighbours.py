"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, "ADSampling", 2023).

Vectors are randomly rotated, so that any few dimensions give a representative sample of a distance, and
assigned to inverted lists by nearest centroid. Each list stores its vectors in column blocks. A query
scans its nearest lists block by block, and prunes a candidate as soon as its partial distance makes it
unlikely to enter the current top k. The remaining candidates are scored exactly on the original vectors.

The number of lists is about the square root of the row count. If one sample is too small to train that
many, it only defines coarse regions, and Spark fits each region's lists on a separate sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from orderflow.functions.numbers import array_literal
from orderflow.llm.arrays import lengths_to_offsets, concat_ranges
from orderflow.llm.samples import sample_rows
from orderflow.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    add_columns,
    make_batch_builder,
    map_partitions,
    materialize_large_rows,
)
from orderflow.operators.joins import union_all
from orderflow.sources.scratch import release

BLOCK_COLUMNS = 16
# Standard errors by which a distance estimate must exceed the radius to be pruned. The paper uses 2.1.
CONFIDENCE = 2.1
# Upper bound on single-precision rounding error, relative to the vector's norm.
ROUNDING_TOLERANCE = 1e-5
# Approximate number of values in each shard, and in the query tile that a task scans it with.
SHARD_VALUES = 2**19
PAIRS_PER_STEP = 2**18
# Size of each scan batch as a multiple of the rows already scanned. The radius shrinks between batches.
SCAN_BATCH_GROWTH = 3
MIN_SAMPLE_PER_LIST, KMEANS_STEPS = 32, 10
# Every task holds all centroids. This is enough for 30 billion vectors of 768 dimensions.
MAX_CENTROID_BYTES = 2**30
# Fraction of a query's probed lists that is scanned first, to get a search radius for the rest.
NEAR_SHARE = 0.05
NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer: a rotation about the sample's centre, and the list centroids in rotated space.

    Lists bounds[r]:bounds[r + 1] belong to the region centred on regions[r].
    """

    centre: np.ndarray
    rotation: np.ndarray
    regions: np.ndarray
    bounds: np.ndarray
    centroids: np.ndarray

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.rotation

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return _squared_distances(self.rotated(vectors), self.centroids)

    def file(self, column: pa.Array) -> Columns:
        """Assign each vector to the nearest `list` within its nearest region."""
        points = self.rotated(_to_matrix(column, len(self.centre)))
        region_ids = _find_nearest_centroids(points, self.regions)
        list_ids = self.bounds[region_ids]
        for region in np.unique(region_ids[np.diff(self.bounds)[region_ids] > 1]):
            list_centroids = self.centroids[
                self.bounds[region] : self.bounds[region + 1]
            ]
            list_ids[region_ids == region] += _find_nearest_centroids(
                points[region_ids == region], list_centroids
            )
        return {"list": list_ids}


@dataclass(frozen=True)
class SearchMetrics:
    """Counts of the query-candidate pairs that a search considered (`scanned`) and scored exactly (`measured`)."""

    scanned: Accumulator
    measured: Accumulator


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index.

    `shards` has one row per list shard, `sizes` is the vector count per list, and `probes` is the
    number of lists to scan per query.
    """

    quantizer: Quantizer
    sizes: np.ndarray
    shards: DataFrame
    probes: int

    @property
    def dimensions(self) -> int:
        return len(self.quantizer.centre)


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run `find_nearest_neighbours` on vectors of mixed lengths, building one index per distinct query length."""
    lengths = sorted(
        length
        for (length,) in _filter_valid_vectors(queries)
        .select(F.size("embedding"))
        .distinct()
        .collect()
    )
    indexes = (
        build_index(vectors.filter(F.size("embedding") == length), k)
        for length in lengths or [0]
    )
    return union_all(find_nearest_neighbours(index, queries, k) for index in indexes)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_size: int = 20_000,
    trial_queries: int = 200,
) -> VectorIndex:
    """Index all valid (vec_id, embedding) rows into about sqrt(row count) inverted lists.

    Regions are fitted on at most `sample_size` rows. Up to `trial_queries` rows are searched by brute
    force to estimate how many lists a query must probe to reach the target `recall` at `k`.

    A row is invalid if its id or vector is null, or the vector is zero or has a null or non-finite
    component. Valid vectors of different lengths raise `ValueError`. Duplicate rows are separate candidates;
    other columns are ignored. If no rows are valid, the index is empty and searches return no rows.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, min_dimensions, max_dimensions = valid_vectors.agg(
        F.count("*"), F.min(F.size("embedding")), F.max(F.size("embedding"))
    ).first()
    if min_dimensions != max_dimensions:
        raise ValueError(
            f"One index cannot hold vectors of {min_dimensions} and of {max_dimensions} dimensions"
        )
    sampled_vectors = sample_rows(
        valid_vectors.select("embedding"), sample_size
    ).withColumn("order", xxhash64("embedding"))
    sample = _to_matrix(
        sampled_vectors.toArrow().sort_by("order")["embedding"], max_dimensions or 1
    )
    num_lists = math.isqrt(num_rows)
    if num_lists * sample[:1].nbytes > MAX_CENTROID_BYTES:
        raise ValueError(
            f"The centroids for {num_rows} vectors are too large to share; index the table in parts"
        )
    quantizer = _fit_quantizer(
        sample, max(min(num_lists, len(sample) // MIN_SAMPLE_PER_LIST), 1)
    )
    if num_lists * MIN_SAMPLE_PER_LIST > sample_size:
        quantizer = _subdivide_regions(
            quantizer, valid_vectors, num_lists * MIN_SAMPLE_PER_LIST / num_rows
        )

    assigned_vectors = materialize_large_rows(
        add_columns(valid_vectors, "embedding", quantizer.file, "list int"),
        "filed-vectors",
    )
    list_sizes = np.zeros(len(quantizer.centroids), np.int64)
    for list_id, size in assigned_vectors.groupBy("list").count().collect():
        list_sizes[list_id] = size
    shards = materialize_large_rows(
        _build_columnar_shards(assigned_vectors, quantizer, list_sizes), "vector-index"
    )
    # Use the end of the sample: the first rows seeded the centroids and would overestimate recall.
    probes = _estimate_probes_for_recall(
        quantizer, assigned_vectors, sample[-trial_queries:], k, recall
    )
    release(assigned_vectors)
    return VectorIndex(quantizer, list_sizes, shards, probes)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    work: SearchMetrics | None = None,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (vec_id, embedding) query, excluding its own vec_id.

    Returns query_id, a 1-based `rank`, vec_id and `score`: the double-precision Euclidean distance between
    the original vectors. Ties go to the smaller vec_id. Queries that are invalid or do not match the index's
    dimensions return no rows. If queries share an id, the lexicographically smallest vector is used.
    """
    quantizer = index.quantizer
    list_sizes = index.sizes
    dimensions = index.dimensions
    probes = index.probes

    def select_probe_lists(column: pa.Array) -> Columns:
        probe_order = np.argsort(
            quantizer.distances(_to_matrix(column, dimensions)), axis=1
        ).astype(np.int32)
        min_lists = (np.cumsum(list_sizes[probe_order], axis=1) <= k).sum(axis=1) + 1
        near_counts = np.maximum(min_lists, math.ceil(NEAR_SHARE * probes))
        return {
            "near": [
                list_ids[:count] for list_ids, count in zip(probe_order, near_counts)
            ],
            "far": [
                list_ids[count:probes]
                for list_ids, count in zip(probe_order, near_counts)
            ],
        }

    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == dimensions
    )
    distinct_queries = valid_queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )
    chunk_bytes = max(CHUNK_BYTES * dimensions // max(len(list_sizes), dimensions), 1)
    routed_queries = add_columns(
        distinct_queries,
        "embedding",
        select_probe_lists,
        "near array<int>, far array<int>",
        chunk_bytes,
    )
    routed_queries = materialize_large_rows(routed_queries, "queries")
    near_results = _scan_index(
        index, routed_queries.withColumn("radius", lit(math.inf)), "near", k, work
    )
    near_results = materialize_large_rows(
        _select_top_k(near_results, k), "near-neighbours"
    )
    radii = near_results.filter(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    far_results = _scan_index(
        index,
        routed_queries.join(radii, "query_id", "left").fillna(math.inf, "radius"),
        "far",
        k,
        work,
    )
    return _select_top_k(near_results.drop("rank").unionByName(far_results), k)


def prune_candidate_pairs(
    queries: np.ndarray, radii: np.ndarray, blocks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of rotated `queries` and rows of `blocks` that pass every partial-distance radius test.

    After d of D dimensions, the partial distance times sqrt(D / d) estimates the full distance, with a
    relative error that shrinks like sqrt(1 / d - 1 / D). Later blocks are only read for unpruned pairs.
    """
    dimensions, scanned_dims = queries.shape[1], blocks[0].shape[1]
    radii = radii + ROUNDING_TOLERANCE * (radii + np.linalg.norm(queries, axis=1))

    def compute_thresholds() -> np.ndarray:
        return (
            (radii * (1 + CONFIDENCE * math.sqrt(1 / scanned_dims - 1 / dimensions)))
            ** 2
            * scanned_dims
            / dimensions
        )

    partial_distances = _squared_distances(
        queries[:, :scanned_dims], blocks[0].astype(np.float64)
    )
    query_idx, row_idx = np.nonzero(partial_distances <= compute_thresholds()[:, None])
    partial_distances = partial_distances[query_idx, row_idx]
    for block in blocks[1:]:
        diffs = queries[:, scanned_dims : scanned_dims + block.shape[1]].take(
            query_idx, axis=0
        ) - block.take(row_idx, axis=0)
        partial_distances, scanned_dims = (
            partial_distances + np.einsum("ij,ij->i", diffs, diffs),
            scanned_dims + block.shape[1],
        )
        in_range = partial_distances <= compute_thresholds()[query_idx]
        query_idx = query_idx[in_range]
        row_idx = row_idx[in_range]
        partial_distances = partial_distances[in_range]
    return query_idx, row_idx


def _scan_index(
    index: VectorIndex,
    queries: DataFrame,
    lists_col: str,
    k: int,
    work: SearchMetrics | None,
) -> DataFrame:
    """Return each query's top `k` candidates within its radius from every shard of the lists in `lists_col`."""
    quantizer = index.quantizer
    dimensions = index.dimensions
    to_batch = make_batch_builder(queries.sparkSession, NEIGHBOURS_SCHEMA)

    def scan_shard(query_tile: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            list(_scan_shard(quantizer, query_tile, shard, k, work))
            if query_tile.num_rows and shard.num_rows
            else []
        )
        return pa.Table.from_batches(
            map(to_batch, results or [{"query_id": [], "vec_id": [], "score": []}])
        )

    query_probes = queries.select(
        "query_id", "embedding", "radius", explode(lists_col).alias("list")
    )
    # Small enough to broadcast: one row per list.
    tile_counts = broadcast(
        query_probes.groupBy("list").agg(
            ceil(F.count("*") * dimensions / SHARD_VALUES).alias("tiles")
        )
    )
    tiled_queries = query_probes.join(tile_counts, "list").withColumn(
        "tile", pmod(xxhash64("query_id"), col("tiles"))
    )
    tiled_queries = tiled_queries.withColumn(
        "shard", _explode_range(_shard_count(index.sizes, dimensions))
    )
    tiled_shards = index.shards.join(tile_counts, "list").withColumn(
        "tile", _explode_range(col("tiles"))
    )
    by_tile = [
        df.drop("tiles").groupBy("list", "shard", "tile")
        for df in (tiled_queries, tiled_shards)
    ]
    return by_tile[0].cogroup(by_tile[1]).applyInArrow(scan_shard, NEIGHBOURS_SCHEMA)


def _scan_shard(
    quantizer: Quantizer,
    query_tile: pa.Table,
    shard: pa.Table,
    k: int,
    work: SearchMetrics | None,
) -> Iterator[Columns]:
    """Scan a shard in row batches, shrinking each query's radius to its current k-th smallest distance."""
    vec_ids = shard["vec_ids"][0].values.to_numpy()
    originals = shard["originals"][0].values.to_numpy().reshape(len(vec_ids), -1)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(vec_ids), -1)
        for block in shard["blocks"][0].as_py()
    ]
    for query_batch in query_tile.combine_chunks().to_batches(
        PAIRS_PER_STEP // len(vec_ids) + 1
    ):
        queries, query_ids = (
            _to_matrix(query_batch["embedding"], originals.shape[1]),
            query_batch["query_id"].to_numpy(),
        )
        rotated_queries = quantizer.rotated(queries)
        radii = query_batch["radius"].to_numpy().copy()
        query_idx, row_idx, scores, start = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            0,
        )
        while start < len(vec_ids):
            end = max((1 + SCAN_BATCH_GROWTH) * start, 2 * (k + 1))
            new_query_idx, new_row_idx = prune_candidate_pairs(
                rotated_queries, radii, [block[start:end] for block in blocks]
            )
            not_self = query_ids[new_query_idx] != vec_ids[start + new_row_idx]
            new_query_idx, new_row_idx, start = (
                new_query_idx[not_self],
                start + new_row_idx[not_self],
                end,
            )
            chunks = np.array_split(
                np.arange(len(new_row_idx)),
                len(new_row_idx) * originals.shape[1] // SHARD_VALUES + 1,
            )
            exact_distances = [
                np.linalg.norm(
                    originals[new_row_idx[chunk]] - queries[new_query_idx[chunk]],
                    axis=1,
                )
                for chunk in chunks
            ]
            query_idx = np.append(query_idx, new_query_idx)
            row_idx = np.append(row_idx, new_row_idx)
            scores = np.concatenate([scores, *exact_distances])

            counts = np.bincount(query_idx, minlength=len(queries))
            top_k = np.lexsort([vec_ids[row_idx], scores, query_idx])[
                concat_ranges(lengths_to_offsets(counts)[:-1], counts.clip(max=k))
            ]
            query_idx = query_idx[top_k]
            row_idx = row_idx[top_k]
            scores = scores[top_k]
            has_k_results = counts >= k
            radii[has_k_results] = np.minimum(
                radii[has_k_results],
                scores[np.cumsum(counts.clip(max=k))[has_k_results] - 1],
            )
            if work:
                work.measured.add(len(new_row_idx))
        if work:
            work.scanned.add(len(queries) * len(vec_ids))
        yield {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
        }


def _build_columnar_shards(
    assigned_vectors: DataFrame, quantizer: Quantizer, list_sizes: np.ndarray
) -> DataFrame:
    """Build one row per shard. Lists are hash-partitioned by id, so even identical vectors are split evenly."""
    dimensions = len(quantizer.centre)
    vector_type = assigned_vectors.schema["embedding"].dataType.simpleString()
    schema = f"list int, shard bigint, vec_ids array<bigint>, blocks array<binary>, originals {vector_type}"
    to_batch = make_batch_builder(assigned_vectors.sparkSession, schema)

    def build_shard_row(shard: pa.Table) -> pa.Table:
        float32_max = np.finfo(np.float32).max
        rotated = (
            quantizer.rotated(_to_matrix(shard["embedding"], dimensions))
            .clip(-float32_max, float32_max)
            .astype(np.float32)
        )
        blocks = np.split(
            rotated, range(BLOCK_COLUMNS, dimensions, BLOCK_COLUMNS), axis=1
        )
        row = {
            "list": shard["list"][0].as_py(),
            "shard": shard["shard"][0].as_py(),
            "vec_ids": shard["vec_id"].to_numpy(),
            "blocks": [block.tobytes() for block in blocks],
            "originals": pc.list_flatten(shard["embedding"]).to_numpy(),
        }
        return pa.table(to_batch({name: [value] for name, value in row.items()}))

    sharded = assigned_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), _shard_count(list_sizes, dimensions))
    )
    return sharded.groupBy("list", "shard").applyInArrow(build_shard_row, schema)


def _fit_quantizer(sample: np.ndarray, num_lists: int) -> Quantizer:
    """Fit a quantizer with a random rotation and one list per region."""
    sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((sample.shape[1],) * 2)
    )
    centre = np.median(sample, axis=0)
    centroids = _kmeans((sample - centre) @ rotation, num_lists)
    return Quantizer(
        centre, rotation, centroids, np.arange(len(centroids) + 1), centroids
    )


def _subdivide_regions(
    quantizer: Quantizer, vectors: DataFrame, share: float
) -> Quantizer:
    """Split each region into one list per `MIN_SAMPLE_PER_LIST` sampled vectors. `share` is the sampling fraction."""
    dimensions = len(quantizer.centre)
    schema = "region int, centroids array<double>"
    to_batch = make_batch_builder(vectors.sparkSession, schema)

    def fit_region(sample: pa.Table) -> pa.Table:
        points = quantizer.rotated(
            _to_matrix(sample.sort_by("draw")["embedding"], dimensions)
        )
        centroids = _kmeans(points, max(round(len(points) / MIN_SAMPLE_PER_LIST), 1))
        return pa.table(
            to_batch(
                {
                    "region": [sample["list"][0].as_py()],
                    "centroids": [centroids.ravel()],
                }
            )
        )

    hashed_vectors = vectors.select(
        "embedding",
        (shiftrightunsigned(xxhash64("embedding"), 1) / 2.0**63).alias("draw"),
    )
    sampled_vectors = add_columns(
        hashed_vectors.filter(col("draw") < share).distinct(),
        "embedding",
        quantizer.file,
        "list int",
    )
    fitted_regions = (
        sampled_vectors.groupBy("list").applyInArrow(fit_region, schema).toArrow()
    )
    centroids_by_region = list(quantizer.regions[:, None])
    for region, centroids in zip(
        fitted_regions["region"].to_pylist(), fitted_regions["centroids"]
    ):
        centroids_by_region[region] = centroids.values.to_numpy().reshape(
            -1, dimensions
        )
    return replace(
        quantizer,
        bounds=lengths_to_offsets(list(map(len, centroids_by_region))),
        centroids=np.vstack(centroids_by_region),
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit k-means centroids, initialized from the first `count` points. The input order is effectively random."""
    centroids = points[:count].copy()
    for _ in range(KMEANS_STEPS):
        assignments = _find_nearest_centroids(points, centroids)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) * len(centroids) // PAIRS_PER_STEP + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _estimate_probes_for_recall(
    quantizer: Quantizer,
    assigned_vectors: DataFrame,
    queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate the probes needed for `recall` from the ranks of the lists holding the queries' exact neighbours."""
    dimensions = len(quantizer.centre)

    def find_partition_neighbours(chunks: Batches) -> Iterator[Columns]:
        scores, list_ids = np.empty((len(queries), 0)), np.empty(
            (len(queries), 0), np.int32
        )
        for chunk in chunks:
            scores = np.hstack(
                [
                    scores,
                    _squared_distances(
                        queries, _to_matrix(chunk["embedding"], dimensions)
                    ),
                ]
            )
            list_ids = np.hstack(
                [list_ids, np.tile(chunk["list"].to_numpy(), (len(queries), 1))]
            )
            nearest_idx = np.argpartition(scores, min(k, scores.shape[1] - 1), axis=1)[
                :, : k + 1
            ]
            scores, list_ids = (
                np.take_along_axis(values, nearest_idx, axis=1)
                for values in (scores, list_ids)
            )
        yield {
            "trial": np.arange(len(queries)).repeat(scores.shape[1]),
            "score": scores.ravel(),
            "list": list_ids.ravel(),
        }

    candidates = map_partitions(
        assigned_vectors, find_partition_neighbours, "trial int, score double, list int"
    )
    rank = row_number().over(Window.partitionBy("trial").orderBy("score", "list"))
    # Skip rank 1, which is the trial query itself.
    neighbours = (
        candidates.withColumn("place", rank)
        .filter(col("place").between(2, k + 1))
        .collect()
    )
    list_ranks = (
        np.argsort(np.argsort(quantizer.distances(queries), axis=1), axis=1) + 1
    )
    return int(
        np.quantile(
            [list_ranks[row.trial, row.list] for row in neighbours] or [1],
            recall,
            method="higher",
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _shard_count(list_sizes: np.ndarray, dimensions: int) -> Column:
    return get(
        array_literal((list_sizes * dimensions // SHARD_VALUES + 1).tolist(), "bigint"),
        "list",
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(np.float64).reshape(-1, dimensions)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
