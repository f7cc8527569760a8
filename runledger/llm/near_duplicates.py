"""Near-duplicate detection using LSH over HyperMinHash sketches, followed by exact verification.

Documents with identical shingle sets are first deduplicated into one node. Nodes with the same band key
share a bucket, and any two nodes in a bucket are a candidate pair. These pairs are never enumerated, because
a skewed bucket can hold a third of the corpus. Instead, nodes are assigned to tiles of bounded size, and
each task returns only enough verified edges to span the components in its tile:

1. Each node is compared with its leader (the most central node in its buckets) and with nodes that have
   the same leader. This connects nearly every group while shuffling each text once.
2. In buckets that still span several components, nodes outside the largest component are compared with
   all others, unless they have too many unique shingles to reach the similarity threshold.

As a result, every candidate pair is either connected or shown to be dissimilar.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from runledger.llm import hyperminhash
from runledger.llm.batches import Batches, map_batches, map_partitions
from runledger.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    attach,
    with_document_key,
    unique_column_name,
    without,
)
from runledger.llm.shingle_sets import (
    NearDuplicateConfig,
    to_register_matrix,
    compute_shingle_sets,
    find_spanning_edges,
)
from runledger.operators.graphs import connected_components
from runledger.operators.joins import broadcast_if_small, join_lookup_by_size
from runledger.sources.scratch import materialize, stores_result

# Per-node overhead added to the shingle count when sizing blocks. This bounds the number of short texts in a tile.
_NODE_WEIGHT = 1000
_LINKS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component, and rows with that ``doc_id``
    are kept. Edges are verified against the full sets of shingle hashes. Null, empty and blank texts
    never match. Null ids sort last, and rows with the same id but different text are treated as
    separate documents.
    """
    assignments = _assign_group_representatives(docs, settings)
    is_kept = F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        F.col("head.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the one with the smallest id, breaking ties arbitrarily."""
    is_representative = F.struct(*KEY_COLUMNS) == F.struct(
        "head.doc_id", "head.variant"
    )
    key_counts = (
        _assign_group_representatives(docs, settings)
        .groupBy(*KEY_COLUMNS, is_representative.alias("is_head"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_head") | (F.col("count") > 1))
    )
    key_column = unique_column_name(docs, "key")
    repeated_representatives = attach(
        docs, broadcast_if_small(duplicate_keys.filter("is_head")), key_column, "inner"
    )
    return without(docs, duplicate_keys).union(
        repeated_representatives.dropDuplicates([key_column]).drop(key_column)
    )


@stores_result
def _assign_group_representatives(
    docs: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return each row's ``KEY_COLUMNS``, ``n_shingles`` and group representative (``head``)."""
    keyed_docs = with_document_key(docs)
    schema = f"{KEY_SCHEMA}, n_shingles BIGINT, digest BINARY, registers BINARY"
    raw_sketches = map_batches(
        keyed_docs, partial(_compute_sketches, width=settings.shingle_words), schema
    )
    sketches = materialize(
        raw_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), *KEY_COLUMNS, "node"
    )
    distinct_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_sets = materialize(
        distinct_sets.agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    # Skip sets so small that even one extra shingle puts the similarity below the threshold.
    can_match = 100 * F.col("n_shingles") >= settings.min_percent * (
        F.col("n_shingles") + 1
    )
    labels = _find_components(
        keyed_docs,
        distinct_sets.filter(can_match).select("first.*", "n_shingles", "registers"),
        settings,
    )

    labelled = distinct_sets.select("digest", "first", "first.node", "copies").join(
        broadcast_if_small(labels), "node", "left"
    )
    duplicate_sets = labelled.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    duplicate_sets = duplicate_sets.withColumn(
        "component", F.coalesce("component", "node")
    )
    representatives = materialize(
        duplicate_sets.groupBy("component").agg(F.min("first").alias("head"))
    )
    representatives_by_digest = materialize(
        join_lookup_by_size(duplicate_sets, representatives, ["component"]).select(
            "digest", "head"
        )
    )
    assignments = join_lookup_by_size(
        sketches.drop("registers"), representatives_by_digest, ["digest"], "left"
    )
    return assignments.select(
        *KEY_COLUMNS, "n_shingles", F.coalesce("head", sort_key).alias("head")
    )


def _find_components(
    rows: DataFrame, nodes: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    members = materialize(_find_shared_buckets(nodes, settings))
    node_tiles = materialize(_assign_tiles_by_leader(members, settings))
    candidate_nodes = nodes.join(
        broadcast_if_small(node_tiles.select("node")), "node", "left_semi"
    )
    candidate_keys = broadcast_if_small(
        materialize(candidate_nodes.select(*KEY_COLUMNS, "node"))
    )
    texts = attach(rows, candidate_keys, "wanted", "inner").select(
        "wanted.node", "text"
    )
    candidates = materialize(
        texts.dropDuplicates(["node"]).join(candidate_nodes.drop(*KEY_COLUMNS), "node")
    )

    tile_members = node_tiles.select(
        F.explode(F.array("node", "leader")).alias("node"), "tile"
    ).distinct()
    labels = connected_components(
        _verify_candidate_edges(
            tile_members.withColumn("component", F.col("node")), candidates, settings
        )
    )

    labelled = node_tiles.join(broadcast_if_small(labels), "node", "left")
    labelled = labelled.select(
        "node", "tile", F.coalesce("component", "node").alias("component")
    )
    unresolved_members = _find_unresolved_members(
        members.join(broadcast_if_small(labelled), "node")
    )
    eligible_members = _find_unresolved_members(
        _filter_by_similarity_bound(unresolved_members, candidates, settings)
    )
    cross_component_edges = _verify_candidate_edges(
        _assign_tiles_by_bucket(eligible_members, settings), candidates, settings
    )
    return (
        labels
        if cross_component_edges.isEmpty()
        else _merge_component_labels(
            labels, connected_components(cross_component_edges)
        )
    )


def _merge_component_labels(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` to ``labels``. Each node in ``merges`` is a component id or a previously isolated node."""
    joined = join_lookup_by_size(
        labels, merges.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return materialize(relabelled.union(merges).distinct())


def _find_shared_buckets(nodes: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return the LSH buckets each node shares with other nodes, with the sum of their sizes as ``centrality``."""
    schema = "node BIGINT, n_shingles BIGINT, buckets ARRAY<BIGINT>"
    node_buckets = map_batches(
        nodes.select("node", "n_shingles", "registers"),
        partial(_compute_lsh_buckets, settings=settings),
        schema,
    )
    members = materialize(node_buckets).select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return (
        join_lookup_by_size(members, shared_buckets, ["bucket"])
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _assign_tiles_by_leader(
    members: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Assign each node a ``leader`` and a ``tile``, hash-partitioning large leader groups across several tiles."""
    bucket_leaders = materialize(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("centre")
        )
    )
    node_leaders = join_lookup_by_size(members, bucket_leaders, ["bucket"]).groupBy(
        "node", "n_shingles"
    )
    node_leaders = materialize(
        node_leaders.agg(F.max("centre")["node"].alias("leader"))
    )
    block_counts = node_leaders.groupBy("leader").agg(
        _block_count(F.sum(_node_weight()), settings).alias("blocks")
    )
    with_block_counts = join_lookup_by_size(
        node_leaders,
        materialize(block_counts.filter(F.col("blocks") > 1)),
        ["leader"],
        "left",
    )
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    return with_block_counts.select(
        "node", "leader", F.xxhash64("leader", block).alias("tile")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span both multiple components and multiple tiles.

    Adds ``smallest``, the minimum shingle count in the bucket.
    """
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("tile") != F.max("tile")
    )
    buckets = members.groupBy("bucket").agg(
        is_unresolved.alias("is_mixed"), F.min("n_shingles").alias("smallest")
    )
    return materialize(
        join_lookup_by_size(
            members,
            materialize(buckets.filter("is_mixed").drop("is_mixed")),
            ["bucket"],
        )
    )


def _filter_by_similarity_bound(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes the bucket's smallest set contains every shingle the member shares with any other member.
    """
    node_tiles = broadcast_if_small(
        materialize(members.select("node", "tile").distinct())
    )
    # Partition by tile to co-locate near duplicates, so shared shingles are emitted once per batch, not once per node.
    texts = (
        candidates.select("node", "text")
        .join(node_tiles, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    count_shingles = partial(_count_shingle_frequencies, width=settings.shingle_words)
    partial_counts = map_batches(
        texts.select("node", "text"),
        count_shingles,
        "node BIGINT, shingle BIGINT, holders BIGINT",
    )
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = materialize(
        doc_frequencies.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )

    max_intersection = F.col("n_shingles") - F.zeroifnull("private")
    union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    with_unique_counts = members.join(broadcast_if_small(unique_counts), "node", "left")
    return with_unique_counts.filter(
        100 * max_intersection >= settings.min_percent * union_size
    ).drop("private", "smallest")


def _assign_tiles_by_bucket(
    members: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Assign a ``tile`` to each pair of blocks in a bucket, skipping pairs within its largest component."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(_node_weight()).alias("weight")
    )
    block_counts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        _block_count(F.max("weight"), settings).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), settings).alias("stray_blocks"),
    )
    n_minor_blocks = F.col("stray_blocks")
    is_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_main, n_minor_blocks + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, n_minor_blocks))
    partner_blocks = F.sequence(
        F.lit(0).cast("bigint"),
        n_minor_blocks + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1,
    )
    block_pairs = join_lookup_by_size(
        members, materialize(block_counts), ["bucket"]
    ).withColumn("partner", F.explode(partner_blocks))
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return block_pairs.filter(F.col("partner") != block).select(
        "node", "component", tile.alias("tile")
    )


def _verify_candidate_edges(
    tile_members: DataFrame, candidates: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Repartition candidate sketches and texts by tile, and materialize the edges verified within each tile."""
    materialized_members = materialize(tile_members)
    tiles = (
        candidates.join(broadcast_if_small(materialized_members), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return materialize(
        map_partitions(
            tiles,
            partial(_find_tile_edges, settings=settings),
            "node BIGINT, parent BIGINT",
        )
    )


def _node_weight() -> Column:
    return F.col("n_shingles") + _NODE_WEIGHT


def _block_count(weight: Column, settings: NearDuplicateConfig) -> Column:
    return F.ceil(weight / settings.block_shingles)


def _compute_sketches(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingle_sets = compute_shingle_sets(batch["text"], width)
    columns = {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "registers": [
            hyperminhash.sketch(shingles).tobytes() for shingles in shingle_sets
        ],
    }
    return pa.record_batch({name: batch[name] for name in KEY_COLUMNS} | columns)


def _compute_lsh_buckets(
    batch: pa.RecordBatch, settings: NearDuplicateConfig
) -> pa.RecordBatch:
    keys = hyperminhash.band_keys(
        to_register_matrix(batch["registers"]), settings.band_registers
    )
    buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
        pa.list_(pa.int64())
    )
    return batch.drop_columns("registers").append_column("buckets", buckets)


def _count_shingle_frequencies(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each distinct ``shingle``, its document frequency in the batch (``holders``) and one source ``node``."""
    shingle_sets = compute_shingle_sets(batch["text"], width)
    nodes = np.repeat(
        batch["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
    )
    shingles, first_indices, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    return pa.record_batch(
        {
            "node": nodes[first_indices],
            "shingle": shingles.view(np.int64),
            "holders": doc_frequencies,
        }
    )


def _find_tile_edges(
    batches: Batches, settings: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
        )

    edge_buffer = []
    for _, tile_slices in groupby(_split_batches_by_tile(batches), key=itemgetter(0)):
        edge_buffer += find_spanning_edges(
            pa.concat_batches([tile_slice for _, tile_slice in tile_slices]), settings
        )
        if len(edge_buffer) >= _LINKS_PER_BATCH:
            yield to_record_batch(edge_buffer)
            edge_buffer = []
    yield to_record_batch(edge_buffer)


def _split_batches_by_tile(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for tile, start, count in zip(
            *np.unique(batch["tile"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield tile, batch.slice(start, count)
