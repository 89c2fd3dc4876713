"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH table key form a
bucket. Instead of enumerating a bucket's pairs, each member is compared with the bucket's leader; if all
end up in one connected component, no other edge in the bucket can change the result. Members of the
remaining buckets go through an exact prefix filter (Xiao et al., "Efficient similarity joins", 2008),
which prunes those that only share boilerplate, and the resulting pairs are verified as well. No
candidate pair is lost, and bucket sizes are not capped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.shingles import SHINGLE_WORDS, Banding, set_digest, shingle_sets
from orderflow.llm.tasks import (
    Columns,
    repartition_small_input,
    map_chunks,
    materialize_large_rows,
    unpack_row,
    pack_row,
)
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.components import connected_components
from orderflow.operators.joins import skew_join, repartition_for_fan_out
from orderflow.sources.scratch import run_with_cleanup

MIN_PERCENT = 75
# Target number of nodes on each side of a tile when self-joining nodes on a prefix shingle.
TILE_NODES = 1_000


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    banding: Banding = Banding(),
) -> DataFrame:
    """Group texts into connected components, linking those with shingle Jaccard similarity of at least `min_percent`.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the component)
    and `kept` (whether component_id equals doc_id). Texts that are null or have no words are never linked.
    Neither are rows with a null doc_id, which are kept with a null component_id. Rows that share a doc_id
    are grouped independently by their text. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")

    def build_groups() -> DataFrame:
        signatures = materialize_large_rows(
            _compute_signatures(texts, shingle_words, banding), "signatures"
        )
        is_linkable = isnotnull("doc_id") & (col("size") > 0)
        node_aggs = [
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            first("halves").alias("halves"),
        ]
        distinct_sets = signatures.filter(is_linkable).groupBy("digest").agg(*node_aggs)
        nodes = materialize_large_rows(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        nodes_with_root = _with_root(
            nodes, _find_connected_components(texts, nodes, min_percent, shingle_words)
        )
        min_doc_ids = nodes_with_root.groupBy("root").agg(
            F.min("doc_id").alias("smallest")
        )
        component_by_digest = skew_join(nodes_with_root, min_doc_ids, "root").select(
            "digest", "smallest"
        )
        component_id = when(is_linkable, col("smallest")).otherwise(col("doc_id"))
        groups = skew_join(signatures, component_by_digest, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize_large_rows(groups, "duplicate-groups")

    return run_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the full rows that `find_near_duplicate_groups` keeps, deduplicated on doc_id and text.

    Only rows with a null or repeated doc_id can be exact duplicates, so only those are shuffled for comparison.
    """
    id_status = (
        find_near_duplicate_groups(docs, **settings)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*"))
    )
    flagged_ids = id_status.toDF("doc_id", "kept", "rows").filter(
        "NOT kept OR rows > 1 OR doc_id IS NULL"
    )
    flagged_ids = materialize_large_rows(flagged_ids, "unusual-ids")
    rows = docs.select(
        pack_row().alias("row"), "doc_id", xxhash64("text").alias("text_key")
    )
    rows_with_id = rows.filter(isnotnull("doc_id"))
    deduplicated = skew_join(rows_with_id, flagged_ids, "doc_id", "left_anti")
    if not flagged_ids.filter("kept").isEmpty():
        repeated_id_rows = skew_join(
            rows_with_id, flagged_ids.filter("kept"), "doc_id", "left_semi"
        )
        duplicate_candidates = repeated_id_rows.unionByName(
            rows.filter(isnull("doc_id"))
        )
        deduplicated = deduplicated.unionByName(
            duplicate_candidates.dropDuplicates(["doc_id", "text_key"])
        )
    return unpack_row(deduplicated, {})


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(chunk["text"], shingle_words))
        return {
            "doc_id": chunk["doc_id"],
            "size": list(map(len, sets)),
            "digest": list(map(set_digest, sets)),
            "halves": list(banding.half_keys(sets)),
        }

    return map_chunks(
        repartition_small_input(texts),
        compute_chunk_signatures,
        "doc_id bigint, size bigint, digest binary, halves array<bigint>",
    )


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Return each linked node with the `root` of its connected component."""
    leader_pairs = materialize_large_rows(
        _pair_with_bucket_leaders(
            materialize_large_rows(_find_lsh_candidates(nodes), "candidates")
        ),
        "followers",
    )
    candidate_nodes = leader_pairs.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    sets = materialize_large_rows(
        _compute_shingle_sets(
            texts, nodes.join(candidate_nodes, "node"), shingle_words
        ),
        "shingle-sets",
    )
    components = connected_components(_verify_pairs(leader_pairs, sets, min_percent))

    prefixes = materialize_large_rows(
        _select_prefix_shingles(
            sets.join(_find_unresolved_nodes(leader_pairs, components), "node"),
            min_percent,
        ),
        "prefixes",
    )
    if prefixes.isEmpty():
        return components
    cross_component_edges = _verify_pairs(
        _find_cross_component_pairs(prefixes, min_percent), sets, min_percent
    )
    return connected_components(cross_component_edges.union(components))


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that collide on both a left and a right half key, with their collision groups and centrality.

    A collision group (`crowd`) is the set of nodes sharing a half key, identified by a hash of its members. Most
    half keys shared by two similar texts have the same group, so hundreds of identical buckets collapse into one.
    """
    half_keys = nodes.select("node", "size", explode("halves").alias("half"))
    collision_groups = half_keys.groupBy("half").agg(
        count("*").alias("members"), bit_xor(xxhash64("node")).alias("crowd")
    )
    is_left = col("half") % 2 == 0
    return (
        skew_join(half_keys, collision_groups.filter("members > 1"), "half")
        .groupBy("node", "size")
        .agg(
            collect_set(when(is_left, col("crowd"))).alias("left"),
            collect_set(when(~is_left, col("crowd"))).alias("right"),
            F.sum("members").alias("centrality"),
        )
        .filter((F.size("left") > 0) & (F.size("right") > 0))
    )


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each bucket's most central node (`source`) with every other member (`target`).

    `in_company` is true if the pair comes from any bucket with more than two members.
    """
    left_groups = candidates.select(
        "node", "centrality", explode("left").alias("left"), "right"
    )
    members = left_groups.withColumn("right", explode("right")).withColumn(
        "bucket", xxhash64("left", "right")
    )
    leader = F.max(struct("centrality", "node"))["node"]
    buckets = members.groupBy("bucket").agg(
        leader.alias("source"), count("*").alias("members")
    )
    return (
        skew_join(
            members.select("bucket", col("node").alias("target")),
            buckets.filter("members > 1"),
            "bucket",
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg((F.max("members") > 2).alias("in_company"))
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for the few candidate nodes, which is cheaper than storing them for the whole corpus.

    A Bloom filter removes nearly all other texts before the join.
    """

    def compute_chunk_shingles(chunk: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(chunk["text"], shingle_words))
        # Check the digest, since different texts may share a doc_id.
        matching_rows = [
            row
            for row, digest in enumerate(chunk["digest"].to_pylist())
            if digest == set_digest(sets[row])
        ]
        return {
            "node": chunk["node"].to_numpy()[matching_rows],
            "shingles": [sets[row].tobytes() for row in matching_rows],
        }

    nodes = materialize_large_rows(
        nodes.select("doc_id", "node", "digest"), "compared-nodes"
    )
    candidate_texts = KeyBloomFilter(nodes, "doc_id")(
        repartition_small_input(texts), "doc_id"
    ).join(nodes, "doc_id")
    return map_chunks(
        candidate_texts, compute_chunk_shingles, "node bigint, shingles binary"
    ).dropDuplicates(["node"])


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the (source, target) pairs whose full shingle sets meet the Jaccard threshold."""

    def verify_chunk(chunk: pa.RecordBatch) -> Columns:
        is_similar = []
        for set_pair in zip(
            chunk["source_set"].to_pylist(), chunk["target_set"].to_pylist()
        ):
            source_set, target_set = (
                np.frombuffer(shingles, np.uint64) for shingles in set_pair
            )
            overlap = np.count_nonzero(
                source_set.take(np.searchsorted(source_set, target_set), mode="clip")
                == target_set
            )
            is_similar.append(
                _meets_jaccard_threshold(
                    overlap, len(source_set), len(target_set), min_percent
                )
            )
        return {
            endpoint: chunk[endpoint].filter(is_similar)
            for endpoint in ("source", "target")
        }

    pairs = pairs.select("source", "target")
    for endpoint in ("target", "source"):
        pairs = skew_join(pairs, sets.toDF(endpoint, f"{endpoint}_set"), endpoint)
    return map_chunks(pairs, verify_chunk, "source bigint, target bigint")


def _find_unresolved_nodes(leader_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, root) for each target of a bucket leader whose targets span multiple components."""
    targets_with_root = _with_root(
        leader_pairs.filter("in_company").selectExpr("source", "target AS node"),
        components,
    )
    unresolved_leaders = (
        targets_with_root.groupBy("source")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    return (
        skew_join(targets_with_root, unresolved_leaders, "source", "left_semi")
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )


def _select_prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Select the shingles that could be the rarest one a node shares with a similar node in another component.

    Only shingles that occur in multiple components can be shared. `remaining` counts such a shingle plus
    the node's more frequent ones, which is an upper bound on the overlap.
    """

    def decode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles = [
            np.frombuffer(value, np.int64) for value in chunk["shingles"].to_pylist()
        ]
        return {
            "node": chunk["node"],
            "root": chunk["root"],
            "size": list(map(len, shingles)),
            "shingle": shingles,
        }

    node_shingles = map_chunks(
        sets,
        decode_shingles,
        "node bigint, root bigint, size bigint, shingle array<bigint>",
    )
    node_shingles = materialize_large_rows(node_shingles, "unsettled").withColumn(
        "shingle", explode("shingle")
    )
    spans_components = (F.min("root") < F.max("root")).alias("spans")
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(count("*").alias("frequency"), spans_components)
        .filter("spans")
    )
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    )
    return (
        skew_join(node_shingles, shared_shingles, "shingle")
        .select(
            "shingle",
            "node",
            "root",
            "size",
            remaining.cast("bigint").alias("remaining"),
        )
        .filter(100 * col("remaining") >= min_percent * col("size"))
    )


def _find_cross_component_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs from different components that share a prefix shingle and pass its overlap bound.

    A shingle's largest component is never joined with itself, and the other pairs come from a tiled join.
    """
    component_stats = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        F.min("size").alias("least_size"),
        ceil((F.sum("count") - F.max("count")) / TILE_NODES).alias("tiles_down"),
        ceil(F.sum("count") / TILE_NODES).alias("tiles_across"),
    )
    can_meet_threshold = _meets_jaccard_threshold(
        col("remaining"), col("size"), col("least_size"), min_percent
    )
    candidates = materialize_large_rows(
        skew_join(prefixes, shingle_stats.filter("tiles_down > 0"), "shingle").filter(
            can_meet_threshold
        ),
        "hopeful",
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str, alias: str
    ) -> DataFrame:
        tile = pmod(xxhash64("node"), col(f"tiles_{hashed_axis}")).alias(hashed_axis)
        replicas = explode(sequence(lit(0), col(f"tiles_{replicated_axis}") - 1)).alias(
            replicated_axis
        )
        return repartition_for_fan_out(
            df.select("shingle", tile, replicas, pack_row().alias(alias)),
            "shingle",
            "down",
            "across",
        )

    return (
        assign_tiles(candidates.filter("root != largest"), "down", "across", "a")
        .join(
            assign_tiles(candidates, "across", "down", "b"),
            ["shingle", "down", "across"],
        )
        .filter("b.root = b.largest OR a.root < b.root")
        .filter(
            _meets_jaccard_threshold(
                least("a.remaining", "b.remaining"),
                col("a.size"),
                col("b.size"),
                min_percent,
            )
        )
        .select(
            least("a.node", "b.node").alias("source"),
            greatest("a.node", "b.node").alias("target"),
        )
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: int | Column,
    size: int | Column,
    other_size: int | Column,
    min_percent: int,
) -> bool | Column:
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component `root`. An isolated node is its own root."""
    return skew_join(df, components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
