"""Build a trie of conversation prefixes and aggregate subtree totals with a depth-band rollup.

Each node is a distinct prefix of turns. Its id is the XOR of a 128-bit hash of each turn and its position, so it can
be computed chunk by chunk. Texts are hashed map-side and never shuffled.

Exploding each node to all of its ancestors would produce rows quadratic in the depth, and aggregating level by level
would take one round per turn. Depths are therefore split into fixed-height bands, each attached to a band root:

1. Sum the nodes in the band directly below each band root.
2. The band roots form a trie that is shallower by a factor of the band height. Roll that trie up recursively to get
   their full subtree totals.
3. Explode each node only to its ancestors within its band, with band roots contributing their full totals. Nodes with
   all-zero totals are skipped. That covers most nodes: the interior nodes that belong to a single conversation.

Each node thus produces at most `height` rows, and the number of rounds grows as log base `height` of the depth.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.conversations import (
    EMPTY_SHA256,
    CHUNK_KEY,
    content_digest,
    chunk_turns,
    ordered_sha256,
    with_turn_position,
)
from tickbars.llm.frames import stored

BAND_HEIGHT = 32

# Number of salts in the child-to-parent join. Avoids skew on nodes with many children, such as a shared system prompt.
PARENT_SALTS = 4096

# A node's conversation ids are concatenated in buckets that each span this many low-order bits of the id.
ID_RUN_BITS = 14

TURN_ORDER = ("turn", "role", "content")
HASH_COLUMNS = ("high", "low")
TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    Each node has an id (`node`), a `depth`, a `parent`, and the `role` and `tokens` of its last turn. `n_convs` counts
    the conversations that start with this prefix. `conv_id` is the smallest of their ids, `turn` locates the text in
    that conversation, and `parent_conv_id` is the parent's `conv_id`. `n_children` counts direct children, and
    `n_leaves` counts the leaves of the subtree, including the node itself. `saved_tokens` is the number of tokens
    saved by storing each turn of that subtree only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns_df: DataFrame,
    conv_ids_df: DataFrame | None = None,
    tokens: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build the trie of the conversations in `turns_df`. Ids in `conv_ids_df` that have no turns end at the root.

    `tokens` is an expression for the size of `text` and defaults to UTF-8 bytes; null counts as 0. Turns are ordered
    by turn number, nulls first, with ties broken by role and then by text digest. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null `conv_id` are ignored. Texts and conversations
    are never truncated. Other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two turns high.")
    tokens = F.octet_length("text") if tokens is None else tokens
    paths = stored(
        _assign_bands(_build_paths(turns_df, conv_ids_df, tokens), band_height)
    )
    representative = F.min(
        F.struct(
            "conv_id",
            "turn",
            "depth",
            "parent",
            "role",
            "tokens",
            "band_root",
            "lineage",
        )
    )
    nodes_df = stored(
        paths.groupBy("node")
        .agg(
            representative.alias("least"),
            F.count("*").alias("n_convs"),
            F.max("length").alias("longest"),
        )
        .selectExpr(
            "node",
            "least.*",
            "n_convs",
            "bigint(longest = least.depth) AS n_leaves",
            "(n_convs - 1) * least.tokens AS saved_tokens",
        )
    )
    totals_df = _roll_up(
        nodes_df, paths, nodes_df.agg(F.max("depth")).first()[0] or 0, band_height
    )
    enriched_df = _with_parent_and_child_count(
        nodes_df.drop("band_root", "lineage", *TOTAL_COLUMNS)
    ).join(totals_df, "node")
    return PrefixTrie(
        enriched_df, paths.where("depth = length").select("conv_id", "node")
    )


def with_texts(nodes_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Add the last turn's `text` to any subset of the nodes built from `turns_df`. It is null only for the root.

    The full set of nodes with texts, plus the trie's `ends`, represents every conversation with shared turns
    deduplicated.
    """
    positioned_df = with_turn_position(
        chunk_turns(turns_df).withColumn("content", content_digest()), TURN_ORDER
    )
    return nodes_df.join(
        positioned_df.selectExpr("conv_id", "place AS depth", "text"),
        ["conv_id", "depth"],
        "left",
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids of conversations ending at each."""
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    id_buckets_df = trie.ends.groupBy(
        "node", F.shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(joined_ids.alias("ids"))
    digests_df = ordered_sha256(
        id_buckets_df, "node", "run", F.col("ids"), ","
    ).withColumnRenamed("sha256", "ends_sha256")
    return trie.nodes.join(digests_df, "node", "left").fillna(
        {"ends_sha256": EMPTY_SHA256}
    )


def _node_id_sql(high: str, low: str) -> str:
    return f"unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0'))"


ROOT_ID_SQL = _node_id_sql("0", "0")


def _build_paths(
    turns_df: DataFrame, conv_ids_df: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return the `node` and `parent` of each conversation at every `depth` from 0 to its `length`."""
    derived_cols = content_digest().alias("content"), F.zeroifnull(
        tokens.cast("long")
    ).alias("tokens")
    hashed_df = stored(
        chunk_turns(turns_df).select(*CHUNK_KEY, "turn", "role", *derived_cols)
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "place", "content") for half in HASH_COLUMNS
    }
    positioned_df = with_turn_position(hashed_df, TURN_ORDER).withColumns(turn_hashes)

    chunk_window = Window.partitionBy("conv_id").orderBy("piece")
    chunk_prefixes_df = (
        positioned_df.groupBy(CHUNK_KEY)
        .agg(*(F.bit_xor(half).alias(half) for half in HASH_COLUMNS))
        .select(
            *CHUNK_KEY,
            *(
                F.bit_xor(h)
                .over(chunk_window)
                .bitwiseXOR(F.col(h))
                .alias(f"prefix_{h}")
                for h in HASH_COLUMNS
            ),
        )
    )
    turn_window = (
        Window.partitionBy(CHUNK_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_hashes = {
        f"prefix_{h}": F.bit_xor(h).over(turn_window).bitwiseXOR(F.col(f"prefix_{h}"))
        for h in HASH_COLUMNS
    }
    # The first turn of each conversation also emits its root row (depth 0).
    steps_df = (
        positioned_df.join(chunk_prefixes_df, CHUNK_KEY)
        .withColumns(prefix_hashes)
        .selectExpr("*", "explode(if(place = 1, array(0L, 1L), array(place))) AS depth")
    )
    paths = steps_df.selectExpr(
        "conv_id",
        "length",
        "depth",
        f"if(depth = 0, {ROOT_ID_SQL}, {_node_id_sql('prefix_high', 'prefix_low')}) AS node",
        "if(depth = 0, 0L, tokens) AS tokens",
        f"if(depth = 0, NULL, {_node_id_sql('prefix_high ^ high', 'prefix_low ^ low')}) AS parent",
        "if(depth = 0, NULL, turn) AS turn",
        "if(depth = 0, NULL, role) AS role",
    )
    if conv_ids_df is None:
        return paths
    empty_convs_df = (
        conv_ids_df.selectExpr("bigint(conv_id) AS conv_id")
        .dropna()
        .subtract(hashed_df.select("conv_id"))
    )
    root_paths_df = empty_convs_df.selectExpr(
        "conv_id",
        "0L AS length",
        "0L AS depth",
        f"{ROOT_ID_SQL} AS node",
        "0L AS tokens",
    )
    return paths.unionByName(root_paths_df, allowMissingColumns=True)


def _assign_bands(paths: DataFrame, height: int) -> DataFrame:
    """Add each node's `band_root` and its `lineage`, the path from that root (exclusive) to the node (inclusive)."""
    band_window = Window.partitionBy(
        "conv_id", F.expr(f"(depth + {height - 1}) div {height}")
    ).orderBy("depth")
    return paths.withColumns(
        {
            "band_root": F.first("parent").over(band_window),
            "lineage": F.collect_list("node").over(band_window),
        }
    )


def _sum_totals_by_node(rows: DataFrame, node_col: Column) -> DataFrame:
    return (
        rows.select(node_col.alias("node"), *TOTAL_COLUMNS)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )


def _roll_up(
    nodes_df: DataFrame, paths: DataFrame, max_depth: int, height: int
) -> DataFrame:
    """Sum `TOTAL_COLUMNS` over the subtree of each `node`."""
    descendant_totals_df = _sum_totals_by_node(
        nodes_df.where("depth > 0"), F.col("band_root")
    )
    if max_depth > height:
        band_root_paths_df = paths.where(
            f"depth % {height} = 0 AND length > {height}"
        ).selectExpr(
            "conv_id",
            f"length div {height} AS length",
            f"depth div {height} AS depth",
            "node",
            "band_root AS parent",
        )
        band_root_paths_df = stored(_assign_bands(band_root_paths_df, height))
        band_roots_df = (
            band_root_paths_df.select("node", "depth", "band_root", "lineage")
            .dropDuplicates(["node"])
            .join(descendant_totals_df, "node")
        )
        descendant_totals_df = _roll_up(
            stored(band_roots_df), band_root_paths_df, max_depth // height, height
        )
    combined_df = nodes_df.join(
        descendant_totals_df.select("node", F.struct(*TOTAL_COLUMNS).alias("below")),
        "node",
        "left",
    ).withColumns(
        {name: F.col(name) + F.zeroifnull(f"below.{name}") for name in TOTAL_COLUMNS}
    )
    # Every node's subtree has a leaf or a band root within the same band, so each node still gets a sum.
    nonzero_df = combined_df.where(
        " OR ".join(f"{name} <> 0" for name in TOTAL_COLUMNS)
    )
    return _sum_totals_by_node(nonzero_df, F.explode("lineage"))


def _with_parent_and_child_count(nodes_df: DataFrame) -> DataFrame:
    """Add `parent_conv_id` and `n_children`. The salted join replicates a parent only for salts its children use."""
    salted_df = nodes_df.withColumn("salt", F.pmod(F.hash("node"), F.lit(PARENT_SALTS)))
    child_stats_df = salted_df.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.collect_set("salt").alias("salts")
    )
    with_counts_df = stored(
        salted_df.join(child_stats_df, "node", "left").fillna({"n_children": 0})
    )
    parents_df = with_counts_df.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "explode(salts) AS salt"
    )
    return (
        with_counts_df.drop("salts")
        .join(parents_df, ["parent", "salt"], "left")
        .drop("salt")
    )
