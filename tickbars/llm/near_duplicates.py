"""Near-duplicate clustering by weighted Jaccard similarity, using BagMinHash, LSH and exact verification.

Two texts are linked if they share an LSH bucket and their shingle bags (multisets) meet the similarity threshold.
Clusters are the connected components. Candidate pairs are never materialized as rows, and buckets are neither
capped nor required to fit in one task:

1. Exact duplicates are collapsed into one node.
2. Each node picks the most central node in its buckets as its pivot (`home`). Nodes with the same pivot are
   verified in bounded-size blocks that each include the pivot, which resolves nearly every bucket of any size.
3. A bucket is unresolved if it spans several blocks and several clusters. Nodes with too many exclusive shingles
   to be similar to any other, such as pages generated from one template, are pruned. Nodes outside a bucket's
   largest cluster are then verified against all its other nodes, in tiles (pairs of blocks).

Each candidate is shingled once, and its materialized bag is joined to its tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tickbars.llm.arrays import (
    Words,
    counts_to_offsets,
    factorize,
    to_list_array,
    split_batches,
)
from tickbars.llm.bag_minhash import (
    bags_to_sets,
    compute_minhash_signatures,
    merge_similar_sets,
    build_shingle_bags,
)
from tickbars.llm.frames import (
    row_fingerprint,
    stored,
    unpack_row,
    pack_row,
    with_running_sum,
)
from tickbars.operators.graphs import connected_components

# Target words per block, and the minimum word count attributed to a node.
BLOCK_WORDS, NODE_WORDS = 128_000, 250

# Minimum size that blocks shrink to when there would be fewer blocks than tasks, and maximum packs of tiles per task.
SMALL_BLOCK_WORDS, TASK_PACKS = 16_000, 512

# Prevents floating-point rounding from pruning a bag that is exactly at a bound.
ROUNDING_TOLERANCE = 1e-6

# Shingles per partition when counting exclusive shingles, and the sentinel owner ID for a shingle in several nodes.
PART_POINTS, SHARED = 2_000_000, -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters. The defaults miss 3 in a million pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    @property
    def slots(self) -> int:
        """The MinHash signature length."""
        return self.bands * self.band_slots


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's minimum ID (`class_id`) and size (`class_size`), and a `kept` flag.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle counts as
    one shingle. Texts with no words match only identical texts, and null is treated as empty. The row with the
    smallest ID is kept, and a null ID is kept only if the cluster has no other. Rows with the same ID are clustered
    by their own texts. Identical rows are counted separately and get the same `kept` value. Long texts are hashed
    and compared without truncation. Other columns are ignored, and empty input yields no rows.
    """
    members, clusters = _cluster_documents(docs, similarity, block_words)
    is_kept = F.col("fingerprint") == F.col("keeper")
    return members.join(clusters, "root").select(
        "fingerprint.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster, the one `cluster_near_duplicates` marks as kept, with all its columns."""
    representatives = _cluster_documents(docs, similarity, BLOCK_WORDS)[1].select(
        F.col("keeper").alias("fingerprint")
    )
    packed_docs = docs.select(
        pack_row(docs), row_fingerprint(docs).alias("fingerprint")
    )
    return unpack_row(
        packed_docs.join(representatives, "fingerprint", "semi").dropDuplicates(
            ["fingerprint"]
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `fingerprint` and cluster `root`, and each root's representative (`keeper`) and size."""
    texts = docs.select(_text_digest(), "text")
    nodes = stored(_build_nodes(texts, similarity))
    roots = connected_components(
        _find_similarity_edges(texts, nodes, similarity, block_words)
    )
    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    fingerprints = docs.select(
        _text_digest(), row_fingerprint(docs).alias("fingerprint")
    )
    members = stored(fingerprints.join(stored(digest_roots), "digest").drop("digest"))
    representative = F.min(
        F.struct(F.col("fingerprint.doc_id").isNull(), "fingerprint")
    )["fingerprint"]
    return members, stored(
        members.groupBy("root").agg(
            representative.alias("keeper"), F.count("*").alias("class_size")
        )
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a `node` ID to each distinct text, and compute its MinHash `signature` and LSH `buckets`."""
    width = similarity.band_slots
    buckets = F.array(
        *(
            F.xxhash64(F.slice("signature", band * width + 1, width))
            for band in range(similarity.bands)
        )
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity=similarity),
        "digest binary, n_words long, signature array<long>",
    )
    return signatures.dropDuplicates(["digest"]).select(
        F.monotonically_increasing_id().alias("node"),
        "digest",
        F.greatest("n_words", F.lit(NODE_WORDS)).alias("load"),
        "signature",
        F.when(F.col("n_words") > 0, buckets).alias("buckets"),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        minhashes = compute_minhash_signatures(
            build_shingle_bags(words, similarity.shingle_words), similarity.slots
        )
        signatures = to_list_array(
            pa.array(minhashes.view(np.int64).ravel()),
            np.arange(len(batch) + 1) * similarity.slots,
        )
        yield pa.record_batch(
            [batch["digest"], words.counts, signatures],
            ["digest", "n_words", "signature"],
        )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_words: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all similar candidate pairs."""
    node_buckets = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    bucket_sizes = stored(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where("crowd > 1")
    )
    members = stored(node_buckets.join(bucket_sizes, "bucket"))
    node_pivots = stored(_assign_pivots(members))
    candidates = nodes.join(node_pivots.select("node", "centrality"), "node").select(
        "digest", "node", "load", "centrality", "buckets"
    )
    candidate_texts = (
        texts.join(candidates, "digest").drop("digest").dropDuplicates(["node"])
    )
    schema = (
        candidate_texts.drop("text")
        .schema.add("size", "long")
        .add("items", ArrayType(LongType()))
    )
    contents = stored(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_bags, width=similarity.shingle_words), schema
        )
    )
    verify = partial(
        _verify_candidates, contents=contents, threshold=similarity.threshold
    )

    words_per_task = (
        node_pivots.agg(F.sum("load")).first()[0] or 0
    ) // _get_shuffle_partitions(node_pivots)
    pivot_block_words = min(block_words, max(words_per_task, SMALL_BLOCK_WORDS))
    blocks = stored(_assign_blocks(node_pivots, ["home"], pivot_block_words))
    block_pivots = blocks.select("block", F.col("home").alias("node"))
    pivot_tiles = (
        blocks.select("block", "node")
        .union(block_pivots)
        .selectExpr("block AS tile", "node", "node AS label")
    )
    initial_edges = verify(pivot_tiles, block_words=pivot_block_words)
    own_block_edges = blocks.join(
        initial_edges,
        [
            blocks["block"] == initial_edges["tile"],
            blocks["node"] == initial_edges["a"],
        ],
    )
    labelled_members = members.join(
        own_block_edges.select("node", "home", "block", F.col("b").alias("label")),
        "node",
    )

    unresolved_members = stored(
        _find_unresolved_buckets(stored(labelled_members.drop("crowd")))
    )
    if unresolved_members.isEmpty():
        return initial_edges
    eligible_members = stored(
        _filter_by_overlap_bound(unresolved_members, contents, similarity.threshold)
    )
    return initial_edges.union(
        verify(_tiles(eligible_members, block_words), block_words=block_words)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_shingle_bags(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        items, sizes = bags_to_sets(build_shingle_bags(Words.of(batch["text"]), width))
        with_sizes = batch.drop_columns("text").append_column("size", pa.array(sizes))
        yield with_sizes.append_column(
            "items",
            to_list_array(pa.array(items.view(np.int64)), counts_to_offsets(sizes)),
        )


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Compute each node's `centrality` (sum of its bucket sizes) and pivot (`home`), its buckets' most central node."""
    centralities = stored(
        members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
    )
    scored_members = members.join(centralities, "node")
    pivots = stored(
        scored_members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("pivot")
        )
    )
    return (
        scored_members.join(pivots, "bucket")
        .groupBy("node", "load", "centrality")
        .agg(F.max("pivot")["node"].alias("home"))
    )


def _assign_blocks(nodes: DataFrame, key: list[str], block_words: int) -> DataFrame:
    """Hash-partition the nodes of each key into blocks of about `block_words` words, adding a `block` column."""
    block_counts = stored(
        nodes.groupBy(*key).agg(F.ceil(F.sum("load") / block_words).alias("blocks"))
    )
    return (
        nodes.join(block_counts, key)
        .withColumn("block", F.xxhash64(*key, F.pmod(F.xxhash64("node"), "blocks")))
        .drop("blocks")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with a pair of nodes that were neither compared nor put in the same cluster."""
    mismatch_flags = [
        (F.min(name) < F.max(name)).alias(f"{name}s_differ")
        for name in ("block", "label")
    ]
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(*mismatch_flags)
        .where("blocks_differ AND labels_differ")
    )
    return members.join(stored(unresolved_buckets), "bucket", "semi").drop("block")


def _filter_by_overlap_bound(
    members: DataFrame, contents: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that have enough non-exclusive shingles to be similar to another node in their bucket.

    Bags of sizes x and y need at least t (x + y) / (1 + t) shingles in common to reach threshold t, and shingles
    exclusive to one node cannot count toward that overlap. The bound is exact, so no edges are lost.
    """
    bags = contents.join(members, "node", "semi")
    num_partitions = math.ceil(bags.agg(F.sum("size")).first()[0] / PART_POINTS)
    partitioned_shingles = bags.select("node", "items").mapInArrow(
        partial(_partition_shingles, parts=num_partitions),
        "part long, points array<long>, holders array<long>",
    )
    exclusive_counts = partitioned_shingles.groupBy("part").applyInArrow(
        _count_exclusive_shingles, "node long, points long"
    )
    bag_stats = bags.select("node", "size").join(
        exclusive_counts.groupBy("node").agg(F.sum("points").alias("lone")),
        "node",
        "left",
    )
    max_overlap = F.col("size") - F.zeroifnull("lone") + ROUNDING_TOLERANCE
    candidates = stored(
        members.join(bag_stats.where(max_overlap >= threshold * F.col("size")), "node")
    )
    min_sizes = stored(candidates.groupBy("bucket").agg(F.min("size").alias("least")))
    required_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("least"))
    return (
        candidates.join(min_sizes, "bucket")
        .where(max_overlap >= required_overlap)
        .select(members.columns)
    )


def _find_sole_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the sole owner of each, or `SHARED` if it has several."""
    first_indices, group_ids = factorize(shingles)
    return shingles[first_indices], np.where(
        np.bincount(group_ids) == 1, owners[first_indices], SHARED
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and hash partition, deduplicating shingles within each batch before the shuffle."""
    for batch in batches:
        owners = np.repeat(
            batch["node"].to_numpy(), pc.list_value_length(batch["items"]).to_numpy()
        )
        shingles, owners = _find_sole_owners(
            batch["items"].flatten().to_numpy(), owners
        )
        order = np.argsort(shingles % parts)
        partition_ids, starts = np.unique(shingles[order] % parts, return_index=True)
        columns = (
            to_list_array(pa.array(values[order]), np.append(starts, len(order)))
            for values in (shingles, owners)
        )
        yield pa.record_batch([partition_ids, *columns], ["part", "points", "holders"])


def _count_exclusive_shingles(part: pa.Table) -> pa.Table:
    owners = _find_sole_owners(
        *(pc.list_flatten(part[name]).to_numpy() for name in ("points", "holders"))
    )[1]
    return pa.table(
        list(np.unique(owners[owners != SHARED], return_counts=True)),
        ["node", "points"],
    )


def _tiles(members: DataFrame, block_words: int) -> DataFrame:
    """For each `tile` (pair of blocks), list the nodes that share a bucket across it and may differ in cluster."""
    nodes = members.selectExpr(
        "node", "load", "home", "label = home AS at_home"
    ).distinct()
    blocks = _assign_blocks(stored(nodes), ["home", "at_home"], block_words).select(
        "node", "block"
    )
    dominant_labels = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "label"))["label"].alias("main"))
    )
    flagged_members = stored(
        members.join(blocks, "node")
        .join(stored(dominant_labels), "bucket")
        .selectExpr("bucket", "node", "label", "block", "label <> main AS outside")
    )
    partner_blocks = stored(
        flagged_members.groupBy("bucket", F.col("block").alias("partner")).agg(
            F.max("outside").alias("has_outsider")
        )
    )
    node_block_pairs = (
        flagged_members.where("outside")
        .join(partner_blocks, "bucket")
        .union(
            flagged_members.where("NOT outside").join(
                partner_blocks.where("has_outsider"), "bucket"
            )
        )
    )
    return node_block_pairs.select(
        F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner")).alias(
            "tile"
        ),
        "node",
        "label",
    )


def _verify_candidates(
    tiles: DataFrame, contents: DataFrame, threshold: float, block_words: int
) -> DataFrame:
    """Link each node `a` in a tile to the most central node `b` of its cluster.

    Tiles are grouped by cumulative load into evenly sized packs, which are assigned to tasks round-robin.
    """
    tiles = stored(tiles.distinct().join(contents.select("node", "load"), "node"))
    tile_loads = stored(tiles.groupBy("tile").agg(F.sum("load").alias("load")))
    cumulative_loads = with_running_sum(tile_loads, "reach", "load", ["tile"])
    packs = cumulative_loads.selectExpr(
        "tile", f"int((reach - load) div {block_words} % {1 << 31}) AS pack"
    )
    num_packs = math.ceil((tile_loads.agg(F.sum("load")).first()[0] or 1) / block_words)
    num_partitions = max(
        min(num_packs, _get_shuffle_partitions(tiles)),
        math.ceil(num_packs / TASK_PACKS),
    )

    def link_pack(pack: pa.Table) -> pa.Table:
        return _link_similar_nodes(pack, threshold)

    packed_tiles = (
        tiles.drop("load")
        .join(packs, "tile")
        .join(contents, "node")
        .repartitionById(num_partitions, "pack")
    )
    return stored(
        packed_tiles.groupBy("pack").applyInArrow(
            link_pack, "tile long, a long, b long"
        )
    )


def _link_similar_nodes(pack: pa.Table, threshold: float) -> pa.Table:
    pack = pack.sort_by([("centrality", "descending"), ("node", "descending")])
    nodes = pack["node"].to_numpy()
    _, first_indices, inverse = np.unique(nodes, return_index=True, return_inverse=True)
    row_indices = np.sort(first_indices)
    unique_nodes = pack.take(row_indices).combine_chunks().to_batches()[0]
    _, label_roots, label_ids = np.unique(
        unique_nodes["label"].to_numpy(), return_index=True, return_inverse=True
    )
    items = unique_nodes["items"].flatten().to_numpy()
    sizes = unique_nodes["size"].to_numpy()
    bands = unique_nodes["buckets"].flatten().to_numpy().reshape(len(row_indices), -1)
    roots = nodes[row_indices][
        merge_similar_sets(items, sizes, bands, label_roots[label_ids], threshold)
    ]
    return pa.table(
        [
            pack["tile"],
            nodes,
            roots[np.searchsorted(row_indices, first_indices[inverse])],
        ],
        ["tile", "a", "b"],
    )
