"""Classify provider responses, and count and extract their records, in a single pass."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.functions import json_values
from tickbars.functions.text import trim_whitespace
from tickbars.operators.frames import evaluate_once, repartition_if_small
from tickbars.operators.series import register_pickle_by_value
from tickbars.schemas import RAW_PRICE_COLUMNS, TICK_FIELDS
from tickbars.sources.envelopes import (
    CHUNK_BYTES,
    FieldReader,
    LineReader,
    parse_envelopes,
)
from tickbars.sources.layouts import STANDARD_LAYOUT, Layout
from tickbars.storage.scratch import materialize

register_pickle_by_value(__name__)

# What a scan retains: record counts only, JSON lines for the landing zone, or tick fields.
ScanMode = Literal["counts", "lines", "ticks"]

_CHUNK_COLUMNS = ("chunk", "layout", "first", "lines", "fields")
_SCAN_COLUMNS_DDL = (
    "sound boolean, record_count bigint, chunk int, layout string, first int, lines array<string>, "
    f"fields array<struct<{', '.join(f'{name}: string' for name in TICK_FIELDS)}>>"
)
_TICK_FIELDS_TYPE = pa.struct(dict.fromkeys(TICK_FIELDS, pa.string()))

_RESPONSE_CLASSIFICATION_SQL = """
    CASE
        WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
        WHEN sound THEN 'good' ELSE 'bad_body'
    END"""

_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class Scan:
    """Scanned responses, with each body replaced by one or more `chunks` of records."""

    chunks: DataFrame
    layouts: Sequence[Layout]

    def stored(self) -> "Scan":
        """Materialize the scan to shared storage, so later actions do not parse the bodies again."""
        return replace(self, chunks=materialize(self.chunks))

    def where(self, condition: Column) -> "Scan":
        """Filter the scan to responses that match `condition`."""
        return replace(self, chunks=self.chunks.where(condition))

    def verdicts(self) -> DataFrame:
        """Return one row per response, with its `verdict` and, for 'good' responses, its `record_count`.

        The other verdicts are 'no_answer', 'http_error' and 'bad_body'. An envelope without a layout's key is
        valid and has no records. Any non-array value under that key, including null, makes the body invalid.
        """
        return self.chunks.where("chunk = 0").drop(*_CHUNK_COLUMNS)

    def lines(self) -> DataFrame:
        """Return one JSON `line` per record of the 'good' responses. Requires scan mode "lines".

        Records with the common fields keep the provider's original text. For other layouts, each object is parsed
        as in `ticks` and reserialized with the common field names, and non-object elements are dropped.
        """
        valid_chunks = self.chunks.where("verdict = 'good'")
        mapped_layouts = [
            layout for layout in self.layouts if not layout.has_common_fields
        ]
        if not mapped_layouts:
            return _explode_chunks(valid_chunks, F.col("lines"), "line")
        exploded = _explode_chunks(
            valid_chunks, F.arrays_zip("lines", "fields"), "element"
        )
        records = exploded.selectExpr(
            "*", "element.lines AS line", "element.fields AS picked"
        )
        typed_records = _with_tick_fields(
            records.where("line IS NOT NULL OR picked IS NOT NULL"), mapped_layouts
        )
        line = F.coalesce(
            "line", F.to_json(F.struct(*TICK_FIELDS), _JSON_WRITE_OPTIONS)
        )
        return typed_records.select(
            *exploded.drop("element").columns, line.alias("line")
        )

    def ticks(self, extra_columns: Sequence[str]) -> DataFrame:
        """Return `extra_columns` followed by the typed tick fields for each object in a layout's array.

        Requires scan mode "ticks". Parsing is lenient: invalid values become null, and an invalid array does not
        affect the others.
        """
        objects = _explode_chunks(self.chunks, F.col("fields"), "picked").where(
            "picked IS NOT NULL"
        )
        return _with_tick_fields(objects, self.layouts).select(
            *extra_columns, *TICK_FIELDS
        )


def scan_responses(
    responses: DataFrame,
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,),
    mode: ScanMode = "lines",
) -> Scan:
    """Validate each `body`, then count and chunk its records. A malformed body affects only its own response."""
    readers = {
        layout.envelope_key: (
            LineReader()
            if layout.has_common_fields and mode != "ticks"
            else FieldReader(layout.keys)
        )
        for layout in layouts
    }
    schema = StructType(
        [*responses.drop("body").schema, *StructType.fromDDL(_SCAN_COLUMNS_DDL)]
    )
    scan_input = repartition_if_small(responses).withColumn(
        "body", F.expr("if(status < 400, binary(body), NULL)")
    )
    scanned = scan_input.mapInArrow(
        partial(_scan_batches, readers=readers, with_records=mode != "counts"), schema
    )
    return Scan(
        scanned.withColumn("verdict", F.expr(_RESPONSE_CLASSIFICATION_SQL)).drop(
            "sound"
        ),
        layouts,
    )


class _Chunk(NamedTuple):
    response: int
    sound: bool
    record_count: int | None
    number: int = 0
    layout: str | None = None
    first: int = 0
    elements: pa.Array | None = None


def _iter_chunks(
    bodies: pa.Array, readers: dict[str, LineReader], with_records: bool
) -> Iterator[_Chunk]:
    for response_index, arrays in enumerate(parse_envelopes(bodies, readers)):
        is_valid = arrays is not None and None not in arrays.values()
        keyed_chunks = [
            (key, elements)
            for key, chunks in (arrays or {}).items()
            for elements in chunks or ()
        ]
        count = (
            sum(readers[key].count(elements) for key, elements in keyed_chunks)
            if is_valid and arrays
            else None
        )
        if not (keyed_chunks and with_records):
            yield _Chunk(response_index, is_valid, count)
            continue
        offsets = dict.fromkeys(readers, 0)
        for chunk_index, (key, elements) in enumerate(keyed_chunks):
            yield _Chunk(
                response_index,
                is_valid,
                count,
                chunk_index,
                key,
                offsets[key],
                elements,
            )
            offsets[key] += len(elements)


def _batch_chunks(chunks: Iterable[_Chunk]) -> Iterator[list[_Chunk]]:
    """Batch chunks by layout to amortize Arrow call overhead across many small bodies."""
    buffers, buffered_bytes = {}, 0
    for chunk in chunks:
        buffers.setdefault(chunk.layout, []).append(chunk)
        buffered_bytes += (
            0 if chunk.elements is None else chunk.elements.get_total_buffer_size()
        )
        if buffered_bytes >= CHUNK_BYTES:
            yield from buffers.values()
            buffers, buffered_bytes = {}, 0
    yield from buffers.values()


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    readers: dict[str, LineReader],
    with_records: bool,
) -> Iterator[pa.RecordBatch]:
    metadata_types = pa.bool_(), pa.int64(), pa.int32(), pa.string(), pa.int32()
    for batch in batches:
        for chunks in _batch_chunks(_iter_chunks(batch["body"], readers, with_records)):
            response_indices, *metadata, elements = zip(*chunks, strict=True)
            lists = {
                dtype: pa.array([[]] * len(chunks), pa.list_(dtype))
                for dtype in (pa.string(), _TICK_FIELDS_TYPE)
            }
            if reader := readers.get(chunks[0].layout):
                records = reader.finish(pa.concat_arrays(elements))
                lists[records.type] = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, elements)]), records
                )
            responses = batch.drop_columns("body").take(list(response_indices))
            names = [*responses.schema.names, "sound", "record_count", *_CHUNK_COLUMNS]
            yield pa.record_batch(
                [
                    *responses.columns,
                    *map(pa.array, metadata, metadata_types),
                    *lists.values(),
                ],
                names,
            )


def _explode_chunks(chunks: DataFrame, array: Column, output_column: str) -> DataFrame:
    """Explode `array` and add `record_index`, rebalancing first to spread a large body's chunks across tasks."""
    exploded = chunks.hint("rebalance").select(
        "*", F.posexplode(array).alias("place", output_column)
    )
    return exploded.withColumn("record_index", F.expr("first + place")).drop(
        "chunk", "first", "lines", "fields", "place"
    )


def _parse_timestamp(layout: Layout) -> Column:
    parse_time = json_values.as_time if layout.iso_times else json_values.as_epoch_time
    return parse_time("texts.timestamp", layout.epoch_units_per_second)


def _parse_symbol(layout: Layout) -> Column:
    return (
        json_values.decode_json_string("picked.symbol")
        if layout.symbol
        else trim_whitespace("request_symbol")
    )


def _with_tick_fields(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add typed tick fields parsed from the raw JSON values in `picked`."""

    def parse_by_layout(parse: Callable[[Layout], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("layout") == layout.envelope_key, parse(layout))
                for layout in layouts
            )
        )

    unquoted_fields = (
        json_values.unquote_json_scalar(f"picked.{name}").alias(name)
        for name in TICK_FIELDS[1:]
    )
    return records.withColumn(
        "texts", evaluate_once(F.struct(*unquoted_fields))
    ).withColumns(
        {
            "symbol": parse_by_layout(_parse_symbol),
            "timestamp": parse_by_layout(_parse_timestamp),
            **{
                name: json_values.parse_number(f"texts.{name}")
                for name in RAW_PRICE_COLUMNS
            },
            "volume": json_values.parse_integer("texts.volume"),
        }
    )
