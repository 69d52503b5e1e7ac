"""Build the repeated subgraph of a corpus's De Bruijn graph and compact it into unitigs.

Every window of k words is an edge from the node of its first k - 1 words to that of its last k - 1, so a text is a walk
through the graph. An edge is repeated if it occurs in two documents, and is identified by its position in the first of
them, its source. A text is keyed by `doc_id` and `tag`, a short checksum that distinguishes texts with the same id.

1. Edges are grouped by fingerprint, and every later occurrence gets a pointer to the source. A text's run of pointers
   to consecutive positions is stored as one walk.
2. Each distinct repeated edge is read once from its source, with its two nodes, and node degrees are computed.
3. A node is a junction if its in-degree or out-degree over repeated edges exceeds one, or if some text enters or leaves
   the repeated subgraph there. Joining edges to junctions yields one row per unitig, a path between two junctions.

Any text that contains one edge of a unitig therefore contains the whole unitig.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.arrays import (
    MIX_MULTIPLIER_1,
    Words,
    expand_counts,
    factorize,
    keyed,
    split_batches,
    window_hashes,
)
from tickbars.llm.blocks import shuffle_into_buckets, unpack_blocks
from tickbars.llm.frames import stored

# Bytes of input text per bucket. A task holds all edges of one bucket in memory.
BUCKET_BYTES = 8 << 20

# Hot-key threshold: if an edge has more occurrences than this in one table, only the first is sent to its bucket.
CROWD = 8

# A `place` packs a word position in the low bits and the text's tag above it. The next bit flags redirected rows.
POSITION_BITS, TAG_BITS = 32, 16
POSITION_MASK = (1 << POSITION_BITS) - 1
REDIRECT_FLAG = 1 << POSITION_BITS + TAG_BITS

# Bin size, in words, for range joins on positions.
BIN_WORDS = 64

TEXT = ["doc_id", "tag"]
SOURCE = ["source", "source_tag"]
TEXT_TO_SOURCE_COLUMNS = dict(zip(TEXT, SOURCE, strict=True))
POINTERS_SCHEMA = (
    "doc_id long, place long, source long, source_place long, aside boolean"
)


def tag_texts(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `text`, with a checksum of the text as `tag`."""
    tag = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)) % (1 << TAG_BITS)
    return docs.select(F.col("doc_id").cast("long"), "text", tag.alias("tag"))


def find_repeated_walks(texts: DataFrame, window: int) -> DataFrame:
    """Find walks where a text, from word `start`, repeats an earlier source's edges from `enter` to `leave`."""
    texts = texts.where("doc_id IS NOT NULL")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(math.ceil(text_bytes / BUCKET_BYTES), shuffle_partitions)
    build_tables = partial(_build_edge_tables, window=window, buckets=buckets)
    blocks = shuffle_into_buckets(
        texts, build_tables, buckets, partial(thin_crowds, buckets=buckets)
    )
    walks = stored(
        _merge_pointers_into_walks(
            blocks.applyInArrow(_link_to_first_occurrences, POINTERS_SCHEMA)
        )
    )
    # Each iteration resolves one level of redirects; there is one level per shuffle in `shuffle_into_buckets`.
    while not walks.where("aside").isEmpty():
        walks = stored(_resolve_redirects(walks))
    return walks.where("source < doc_id").drop("aside")


def find_repeated_segments(texts: DataFrame, walks: DataFrame) -> DataFrame:
    """Return each source's `text` and `stretches`, its segments of repeated edges split at walk endpoints."""
    source_window = Window.partitionBy(SOURCE).orderBy("start")
    segments = (
        walks.selectExpr(*SOURCE, "stack(2, enter, 1, leave, -1) AS (start, flow)")
        .groupBy(*SOURCE, "start")
        .agg(F.sum("flow").alias("flow"))
        .withColumns(
            {
                "stop": F.lead("start").over(source_window),
                "repeats": F.sum("flow").over(source_window),
            }
        )
        .where("repeats > 0")
        .groupBy(SOURCE)
        .agg(F.collect_list(F.struct("start", "stop", "repeats")).alias("stretches"))
    )
    return (
        texts.withColumnsRenamed(TEXT_TO_SOURCE_COLUMNS)
        .join(stored(segments), SOURCE)
        .dropDuplicates(SOURCE)
    )


def unitigs(sources: DataFrame, window: int) -> DataFrame:
    """Return each unitig's edge range in its source (`start`, `stop`) and how many later texts have it (`repeats`)."""
    schema = "source long, source_tag long, start long, stop long, repeats long, place long, tail long, head long"
    edges = stored(
        sources.mapInArrow(partial(_extract_distinct_edges, window=window), schema)
    )
    branch_nodes = (
        edges.selectExpr("stack(2, head, 1, 0, tail, 0, 1) AS (node, enters, leaves)")
        .groupBy("node")
        .agg(F.sum("enters").alias("in_degree"), F.sum("leaves").alias("out_degree"))
        .where("in_degree > 1 OR out_degree > 1")
    )
    start_edges = edges.join(stored(branch_nodes), F.expr("tail = node"), "left").where(
        "place = start OR node IS NOT NULL"
    )
    stop = F.least(
        "stop", F.lead("place").over(Window.partitionBy(SOURCE).orderBy("place"))
    )
    return start_edges.select(
        *SOURCE, F.col("place").alias("start"), stop.alias("stop"), "repeats"
    )


def thin_crowds(edges: np.ndarray, buckets: int) -> np.ndarray:
    """Reduce skew by sending only the first occurrence of each hot edge, its leader, to the edge's bucket.

    The other occurrences and a copy of the leader are redirected under a fingerprint salted with the leader's id and
    position. This runs before every shuffle, and each bucket has bounded fan-in, so the number of rows per edge in
    one bucket is bounded no matter how many documents contain that edge.
    """
    hot_rows, leaders = _find_first_occurrences(edges, CROWD)
    redirected = edges[hot_rows]
    salted = keyed(
        keyed(redirected[:, 0].view(np.uint64), edges[leaders, 1] + 1),
        edges[leaders, 2],
    )
    redirected[:, 0], redirected[:, 3] = salted.view(np.int64), keyed(
        salted, redirected[:, 3]
    ) % np.uint64(buckets)
    redirected[:, 2] |= REDIRECT_FLAG
    return (
        np.concatenate(
            [np.delete(edges, hot_rows[hot_rows != leaders], axis=0), redirected]
        )
        if len(redirected)
        else edges
    )


def _find_first_occurrences(
    edges: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of rows whose fingerprint count exceeds `threshold`, and of their first occurrences (id, place)."""
    sorted_hashes = np.sort(edges[:, 0])
    frequent = sorted_hashes[threshold:][
        sorted_hashes[threshold:] == sorted_hashes[:-threshold]
    ]
    rows = np.flatnonzero(pc.is_in(pa.array(edges[:, 0]), pa.array(frequent)))
    rows = rows[np.lexsort((edges[rows, 2], edges[rows, 1]))]
    first_indices, group_ids = factorize(edges[rows, 0])
    return rows, rows[first_indices][group_ids]


def _build_edge_tables(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[np.ndarray]:
    """Yield the first occurrence of each edge in each text, as rows of (fingerprint, id, place, bucket)."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        rows, starts = words.windows(window)
        hashes = words.hashes()
        edges = window_hashes(hashes, window)[starts]
        first_indices = np.sort(factorize(keyed(edges, rows))[0])
        rows = rows[first_indices]
        starts = starts[first_indices]
        # A second hash selects the bucket, so fingerprints only need to be unique within a bucket.
        bucket_ids = window_hashes(hashes, window, MIX_MULTIPLIER_1)[
            starts
        ] % np.uint64(buckets)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        positions = (
            batch["tag"].to_numpy()[rows] << POSITION_BITS | starts - words.bounds[rows]
        )
        yield np.column_stack(
            [
                edges[first_indices].view(np.int64),
                doc_ids,
                positions,
                bucket_ids.view(np.int64),
            ]
        )


def _link_to_first_occurrences(blocks: pa.Table) -> pa.Table:
    edges = unpack_blocks(blocks["block"])
    coords, first_coords = (
        edges[rows, 1:3] for rows in _find_first_occurrences(edges, 1)
    )
    is_repeat = (coords != first_coords).any(axis=1)
    (doc_ids, positions), (source_ids, source_positions) = (
        coords[is_repeat].T,
        first_coords[is_repeat].T,
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "place": positions & ~REDIRECT_FLAG,
            "source": source_ids,
            "source_place": source_positions & ~REDIRECT_FLAG,
            "aside": positions >= REDIRECT_FLAG,
        }
    )


def _merge_pointers_into_walks(pointers: DataFrame) -> DataFrame:
    """Merge pointers that are consecutive in both the text and its source."""
    alignment_key = ["aside", "source", "shift"]
    return (
        pointers.withColumn("tag", F.shiftright("place", POSITION_BITS))
        .withColumn("shift", F.col("source_place") - F.col("place"))
        .withColumn(
            "walk",
            F.col("place")
            - F.dense_rank().over(
                Window.partitionBy(TEXT).orderBy(*alignment_key, "place")
            ),
        )
        .groupBy(*TEXT, *alignment_key, "walk")
        .agg(
            F.min("place").alias("place"),
            F.min("source_place").alias("first"),
            F.max("source_place").alias("last"),
        )
        .selectExpr(
            *TEXT,
            f"place & {POSITION_MASK} AS start",
            "source",
            f"shiftright(first, {POSITION_BITS}) AS source_tag",
            f"first & {POSITION_MASK} AS enter",
            f"(last & {POSITION_MASK}) + 1 AS leave",
            "aside",
        )
    )


def explode_range_bins(start: str, stop: str) -> Column:
    """Explode a position range into one row per overlapping bin (`cell`), so a range join can run as an equi-join."""
    return F.expr(
        f"explode(sequence({start} div {BIN_WORDS}, ({stop} - 1) div {BIN_WORDS})) AS cell"
    )


def _build_leader_segments(walks: DataFrame, redirected: DataFrame) -> DataFrame:
    """Split each leader's text into segments (`leg`): one per walk, and a self-referencing one per gap."""
    end_markers = stored(
        redirected.groupBy(SOURCE).agg(F.max("leave")).toDF(*TEXT, "start")
    )
    leader_walks = walks.join(end_markers, TEXT, "semi").unionByName(
        end_markers, allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy(TEXT)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_stop = leader_walks.withColumn("stop", F.expr("start + leave - enter"))
    segments = with_stop.withColumn(
        "gap", F.zeroifnull(F.max("stop").over(preceding_window))
    ).selectExpr(
        "doc_id AS source",
        "tag AS source_tag",
        """explode(array(
            (start, stop, source, source_tag, enter - start AS shift, aside),
            (gap AS start, start AS stop, doc_id AS source, tag AS source_tag, 0L AS shift, false AS aside))) AS leg""",
    )
    return segments.where("leg.start < leg.stop")


def _resolve_redirects(walks: DataFrame) -> DataFrame:
    """Repoint redirected walks at their leader's target. A leader with no target is itself the source."""
    redirected = walks.where("aside")
    segments = _build_leader_segments(walks, redirected).select(
        "*", explode_range_bins("leg.start", "leg.stop")
    )
    overlap_start = "greatest(enter, leg.start)"
    overlap_stop = "least(leave, leg.stop)"
    resolved = (
        redirected.select("*", explode_range_bins("enter", "leave"))
        .join(segments.hint("merge"), [*SOURCE, "cell"])
        .where(
            f"{overlap_start} < {overlap_stop} AND {overlap_start} div {BIN_WORDS} = cell"
        )
        .selectExpr(
            *TEXT,
            f"start + {overlap_start} - enter AS start",
            "leg.source",
            "leg.source_tag",
            f"{overlap_start} + leg.shift AS enter",
            f"{overlap_stop} + leg.shift AS leave",
            "leg.aside",
        )
    )
    return _merge_adjacent_walks(resolved.unionByName(walks.where("NOT aside")))


def _merge_adjacent_walks(walks: DataFrame) -> DataFrame:
    """Merge contiguous walks, so that a change of leader alone does not split a walk."""
    alignment_key = [*TEXT, *SOURCE, "aside", "shift"]
    alignment_window = Window.partitionBy(alignment_key).orderBy("enter")
    previous_end = F.max("leave").over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        walks.withColumn("shift", F.col("enter") - F.col("start"))
        .withColumn("opens", F.col("enter") > previous_end)
        .withColumn("walk", F.count_if("opens").over(alignment_window))
        .groupBy(*alignment_key, "walk")
        .agg(
            F.min("start").alias("start"),
            F.min("enter").alias("enter"),
            F.max("leave").alias("leave"),
        )
        .select(walks.columns)
    )


def _extract_distinct_edges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, segments = Words.of(batch["text"]), pa.RecordBatch.from_struct_array(
            batch["stretches"].flatten()
        )
        nodes = window_hashes(words.hashes(), window - 1).view(np.int64)
        segment_indices, offsets = expand_counts(
            pc.subtract(segments["stop"], segments["start"]).to_numpy()
        )
        rows = expand_counts(pc.list_value_length(batch["stretches"]).to_numpy())[0][
            segment_indices
        ]
        positions = segments["start"].to_numpy()[segment_indices] + offsets
        tails, heads = (
            nodes.take(words.bounds[rows] + positions + step, mode="clip")
            for step in (0, 1)
        )
        columns = [
            *batch.select(SOURCE).take(rows).columns,
            *segments.take(segment_indices).columns,
            positions,
            tails,
            heads,
        ]
        yield pa.record_batch(
            columns, [*SOURCE, *segments.schema.names, "place", "tail", "head"]
        )
