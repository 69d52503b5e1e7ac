"""Remove lines shared by many documents, such as menus and footers, without joining lines to their counts.

Document frequencies of line hashes are computed over the whole corpus and partitioned into shards of bounded size.
Each shard is a minimal perfect hash with fingerprint and count arrays, using 10 to 13 bytes per line. A small index is
broadcast and probed locally, so no text is shuffled. A larger index stays distributed: line hashes are shuffled to the
shards as probes, and only the numbers of the lines to drop are joined back to the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    find_run_starts,
    split_batches,
)
from tickbars.llm.frames import stored, unpack_row, pack_row
from tickbars.llm.perfect_hash import PACKED_SCHEMA, CountTable
from tickbars.llm.shipping import broadcast_with_code

MIN_DOCUMENTS = 10

SHARD_LINES = 1 << 18
MAX_BROADCAST_BYTES = 64 << 20

# Shards are replicated so each replica handles about this many probes, which avoids skew from very common lines.
PROBES_PER_REPLICA = 1 << 20

# Join key for matching probe results to documents: hashes of the document's id and of its text.
DOCUMENT_KEY = ["name", "content"]
COMMON_LINES_SCHEMA = "name long, content long, line long"

TRIMMED_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of all lines that appear in at least `min_documents` documents.

    `shards` has one row per non-empty `shard`, with its total `occurrences` and its packed arrays.
    """

    shards: DataFrame
    shard_count: int
    min_documents: int


def build_line_index(
    docs: DataFrame, min_documents: int = 2, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Compute each line's document frequency across all texts and materialize the counts as sharded arrays.

    Most lines occur once. They are omitted by default, since a corpus line missing from the index must have a count
    of one. Pass `min_documents=1` to include them, which is required to probe another corpus for any shared line.
    """
    line_counts = stored(
        docs.select("text")
        .mapInArrow(_extract_distinct_lines, "high long, low long")
        .groupBy("high", "low")
        .count()
        .where(F.col("count") >= min_documents)
    )
    shard_count = max(1, math.ceil(line_counts.count() / shard_lines))
    by_shard = line_counts.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    shards = by_shard.applyInArrow(
        _build_shard, f"shard long, occurrences long, {PACKED_SCHEMA}"
    )
    return LineIndex(stored(shards), shard_count, min_documents)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    probes_per_copy: int = PROBES_PER_REPLICA,
) -> DataFrame:
    """Drop lines whose key appears in at least `min_documents` documents. The index is built from `docs` by default.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace stripped and A to Z lowercased;
    lines with an empty key are always kept. Every row is returned with its other columns, the remaining `text`, and
    `n_lines` and `n_dropped`, which replace any existing columns with those names.

    A null or empty text counts as one empty line and is left unchanged. Every row counts as a document regardless of
    its id, so duplicate rows count separately; a line repeated within one text counts once. A very long text is read
    in full, in its own batch. Empty input returns no rows.
    """
    index = index or build_line_index(docs, min(min_documents, 2))
    if min_documents < max(index.min_documents, 1):
        raise ValueError(
            f"The index cannot tell which lines are in {min_documents} documents."
        )
    texts = docs.select(pack_row(docs.drop("text")), "text")
    schema = StructType([texts.schema["row"], *StructType.fromDDL(TRIMMED_SCHEMA)])
    index_bytes = (
        index.shards.selectExpr(
            "sum(length(bits) + length(fingerprints) + length(counts))"
        ).first()[0]
        or 0
    )
    if index_bytes <= broadcast_bytes:
        tables = {
            row.shard: CountTable.unpacked(row.asDict())
            for row in index.shards.collect()
        }
        lookup_kwargs = {
            "shard_count": index.shard_count,
            "min_documents": min_documents,
        }
        trimmed = texts.mapInArrow(
            partial(
                _drop_lines_by_lookup,
                tables=broadcast_with_code(docs.sparkSession, tables),
                **lookup_kwargs,
            ),
            schema,
        )
    else:
        keyed_texts = texts.withColumns(
            {"name": F.xxhash64("row.doc_id"), "content": F.xxhash64("text")}
        )
        common_lines = _find_common_lines(
            keyed_texts, index, min_documents, probes_per_copy
        )
        trimmed = keyed_texts.join(common_lines, DOCUMENT_KEY, "left").mapInArrow(
            _drop_flagged_lines, schema
        )
    return unpack_row(trimmed, ["text", "n_lines", "n_dropped"])


class _LineBatch:
    """A batch of texts split into lines. `keys` holds 128-bit hashes of non-empty keys, `keyed` their line indices."""

    def __init__(self, batch: pa.RecordBatch):
        self.texts = batch["text"].cast(pa.binary()).to_pylist()
        self.by_text = [(text or b"").split(b"\n") for text in self.texts]
        self.counts = np.array([len(lines) for lines in self.by_text], np.int64)
        self.bounds = counts_to_offsets(self.counts)
        keys = [line.strip().lower() for lines in self.by_text for line in lines]
        self.keyed = np.flatnonzero([bool(key) for key in keys])
        hashes = b"".join(map(xxhash.xxh3_128_digest, filter(None, keys)))
        self.keys = np.frombuffer(hashes, "<u8").reshape(-1, 2)
        self.owners = np.searchsorted(self.bounds, self.keyed, "right") - 1

    def without(self, drop_indices: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the `TRIMMED_SCHEMA` columns after removing the lines at the given indices."""
        keep_mask = np.ones(self.bounds[-1], bool)
        keep_mask[drop_indices] = False
        drop_counts = np.diff(counts_to_offsets(~keep_mask)[self.bounds])
        trimmed = list(self.texts)
        for i in np.flatnonzero(drop_counts):
            trimmed[i] = b"\n".join(
                compress(
                    self.by_text[i], keep_mask[self.bounds[i] : self.bounds[i + 1]]
                )
            )
        return {
            "text": pa.array(trimmed, pa.binary()).view(pa.string()),
            "n_lines": self.counts,
            "n_dropped": drop_counts,
        }


def _shard_id(shard_count: int) -> Column:
    return F.pmod("high", F.lit(shard_count))


def _keys_to_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": keys[:, 0].astype(np.int64), "low": keys[:, 1].astype(np.int64)}


def _keys_from_columns(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _extract_distinct_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _LineBatch(batch)
        doc_lines = pa.table({"owner": lines.owners, **_keys_to_columns(lines.keys)})
        distinct = doc_lines.group_by(
            doc_lines.column_names, use_threads=False
        ).aggregate([])
        yield from distinct.select(["high", "low"]).to_batches()


def _build_shard(lines: pa.Table) -> pa.Table:
    counts = lines["count"].to_numpy()
    packed = CountTable.of(_keys_from_columns(lines), counts).packed()
    return pa.Table.from_pylist(
        [
            {
                "shard": lines["shard"][0].as_py(),
                "occurrences": int(counts.sum()),
                **packed,
            }
        ]
    )


def _drop_lines_by_lookup(
    batches: Iterator[pa.RecordBatch],
    tables: Broadcast,
    shard_count: int,
    min_documents: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _LineBatch(batch)
        shard_ids = lines.keys[:, 0].astype(np.int64) % shard_count
        order = np.argsort(shard_ids)
        counts = np.zeros(len(shard_ids), np.int64)
        for probe_indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            if table := tables.value.get(shard_ids[probe_indices[0]]):
                counts[probe_indices] = table.lookup(lines.keys[probe_indices])
        yield pa.record_batch(
            {"row": batch["row"], **lines.without(lines.keyed[counts >= min_documents])}
        )


def _find_common_lines(
    texts: DataFrame, index: LineIndex, min_documents: int, probes_per_copy: int
) -> DataFrame:
    """Return the line numbers to drop, as `dropped`, for each document that has common lines."""
    probes = stored(
        texts.select(*DOCUMENT_KEY, "text").mapInArrow(
            _build_probes, f"{COMMON_LINES_SCHEMA}, high long, low long"
        )
    )
    # Lines missing from the index are rare, so hashing distributes their probes evenly across shards.
    rare_per_shard = (
        max(probes.count() - index.shards.agg(F.sum("occurrences")).first()[0], 0)
        / index.shard_count
    )
    shards = index.shards.withColumn(
        "copies", F.ceil((F.col("occurrences") + rare_per_shard) / probes_per_copy)
    )
    salted_probes = (
        probes.withColumn("shard", _shard_id(index.shard_count))
        .join(stored(shards.select("shard", "copies")), "shard")
        .withColumn("copy", F.pmod(F.xxhash64(*DOCUMENT_KEY, "line"), "copies"))
    )
    replicas = shards.withColumn("copy", F.expr("explode(sequence(0L, copies - 1))"))
    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    hits = cogrouped.applyInArrow(
        lambda shard_probes, shard: _probe_shard(shard_probes, shard, min_documents),
        COMMON_LINES_SCHEMA,
    )
    return stored(
        hits.groupBy(DOCUMENT_KEY).agg(F.collect_set("line").alias("dropped"))
    )


def _build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _LineBatch(batch)
        doc_keys = {name: batch[name].take(lines.owners) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            doc_keys
            | {"line": lines.keyed - lines.bounds[lines.owners]}
            | _keys_to_columns(lines.keys)
        )


def _probe_shard(probes: pa.Table, shard: pa.Table, min_documents: int) -> pa.Table:
    counts = CountTable.unpacked(shard.to_pylist()[0]).lookup(
        _keys_from_columns(probes)
    )
    return probes.select([*DOCUMENT_KEY, "line"]).filter(counts >= min_documents)


def _drop_flagged_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _LineBatch(batch)
        line_numbers = batch["dropped"]
        doc_indices = expand_counts(
            pc.list_value_length(line_numbers).fill_null(0).to_numpy()
        )[0]
        drop_indices = lines.bounds[doc_indices] + line_numbers.flatten().to_numpy()
        yield pa.record_batch({"row": batch["row"], **lines.without(drop_indices)})
