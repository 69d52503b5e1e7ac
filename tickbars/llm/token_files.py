"""Store token ids in seekable Zstandard files, so readers decompress only the documents they request.

Documents are range-partitioned and sorted by id, and each task tokenizes its partition into files in the format
defined in `seekable`. A manifest lists the files in order, with their document id ranges and starting token offsets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.arrays import BATCH_BYTES, split_batches
from tickbars.llm.encoding import Encoder
from tickbars.llm.files import (
    MANIFEST,
    create_file,
    unique_file_name,
    open_file,
    qualify_path,
)
from tickbars.llm.frames import stored
from tickbars.llm.seekable import FrameReader, FrameWriter
from tickbars.llm.shipping import broadcast_with_code

FILE_BYTES = 256 << 20

MANIFEST_SCHEMA = "name string, task int, serial int, first_id long, last_id long, n_tokens long, id_bytes int"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, id_bytes int, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    Token ids use two bytes, or four if the vocabulary requires it. The writer rolls over to a new file after
    `file_bytes` of token ids. Null and empty texts produce only `end_id`, and long texts are never truncated.
    Null document ids sort first. Rows with the same `doc_id` are all written, ordered by text. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, path)
    encoder = broadcast_with_code(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = stored(
        sorted_texts.mapInArrow(
            partial(
                _write_range, encoder=encoder, folder=folder, file_bytes=file_bytes
            ),
            MANIFEST_SCHEMA,
        )
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("task", "serial")) - F.col(
        "n_tokens"
    )
    manifest.withColumn("start", token_offset).drop("task", "serial").write.parquet(
        f"{folder}/{MANIFEST}"
    )


def _write_range(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    id_bytes = encoder.value.dtype.itemsize
    documents = (
        document
        for batch in split_batches(batches)
        for document in zip(
            batch["doc_id"].to_pylist(),
            encoder.value.encode(batch["text"]),
            strict=True,
        )
    )
    for file_index, first_document in enumerate(documents):
        file_name = unique_file_name(".zst")
        first_id = None
        last_id = None
        writer = FrameWriter(create_file(folder, file_name))
        for doc_id, token_ids in chain([first_document], documents):
            writer.add(doc_id, token_ids)
            first_id = doc_id if first_id is None else first_id
            last_id = doc_id
            if writer.content_bytes >= file_bytes:
                break
        writer.finish()
        yield pa.record_batch(
            {
                "name": [file_name],
                "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "serial": pa.array([file_index], pa.int32()),
                "first_id": pa.array([first_id], pa.int64()),
                "last_id": pa.array([last_id], pa.int64()),
                "n_tokens": [writer.content_bytes // id_bytes],
                "id_bytes": pa.array([id_bytes], pa.int32()),
            }
        )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Iterable[int] | None = None,
    id_bytes: int | None = None,
) -> DataFrame:
    """Read tokenized documents as rows of `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Token ids are little-endian integers of `id_bytes` bytes, using the stored width unless a larger one is
    requested. If `doc_ids` is given, only the matching files and frames are read; unknown ids return no
    rows. A corrupt frame fails the job.
    """
    folder = qualify_path(spark, path)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    wanted = None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return manifest.repartition(num_partitions).mapInArrow(
        partial(_read_files, folder=folder, wanted=wanted, id_bytes=id_bytes),
        DOCUMENTS_SCHEMA,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    wanted: np.ndarray | None,
    id_bytes: int | None,
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        ids_in_range = None if wanted is None else _ids_in_file_range(entry, wanted)
        if ids_in_range is not None and not ids_in_range:
            continue
        with open_file(f"{folder}/{entry['name']}") as file:
            reader = FrameReader(file)
            frames = np.array(
                [
                    frame
                    for frame, doc_id in enumerate(reader.doc_ids)
                    if ids_in_range is None or doc_id in ids_in_range
                ],
                int,
            )
            split_points = (
                np.flatnonzero(np.diff(reader.content_offsets[frames] // BATCH_BYTES))
                + 1
            )
            for frame_batch in np.split(frames, split_points):
                yield _read_frames(
                    reader, frame_batch, entry, max(entry["id_bytes"], id_bytes or 0)
                )


def _ids_in_file_range(entry: dict, wanted: np.ndarray) -> set[int]:
    """Return the ids in `wanted` that fall within a file's document id range. `wanted` must be sorted."""
    if entry["first_id"] is None:
        return set()
    return set(
        wanted[
            wanted.searchsorted(entry["first_id"]) : wanted.searchsorted(
                entry["last_id"], "right"
            )
        ].tolist()
    )


def _read_frames(
    reader: FrameReader, frames: np.ndarray, entry: dict, id_bytes: int
) -> pa.RecordBatch:
    token_ids = [
        np.frombuffer(reader.read(frame), f"<u{entry['id_bytes']}") for frame in frames
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array([reader.doc_ids[frame] for frame in frames], pa.int64()),
            "start": entry["start"]
            + reader.content_offsets[frames] // entry["id_bytes"],
            "n_tokens": pa.array(map(len, token_ids), pa.int64()),
            "id_bytes": np.full(len(frames), id_bytes, np.int32),
            "ids": pa.array(
                [values.astype(f"<u{id_bytes}").tobytes() for values in token_ids],
                pa.binary(),
            ),
        }
    )
