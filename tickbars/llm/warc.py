"""Build, write and read WARC 1.1 records.

A record is a row with two binary columns. `head` holds the exact bytes preceding the payload: the WARC
header and the HTTP header, if present. A serialized record is `head`, then `payload`, then two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.arrays import BATCH_BYTES
from tickbars.llm.files import (
    MANIFEST,
    create_file,
    unique_file_name,
    open_file,
    qualify_path,
)
from tickbars.llm.frames import salted_join, stored

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

# Below this size, storing the payload is cheaper than the revisit header that would reference it.
MIN_REVISIT_BYTES = 1000

# Placeholder for an unknown crawl time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_page_records(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one record (`head`, `payload`) per page (`page_id`, `url`, `html`), with UTF-8 HTML as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    `response`, and the rest become `revisit` records that reference it and have no payload. Smaller payloads are
    always responses.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Whitespace and control characters
    in URLs are percent-encoded. A null id is omitted from the header and ranks lowest. Rows tied for the largest id
    are all responses, and identical rows produce identical records. Other columns are ignored, and empty input
    returns no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id",
        _escape_url(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumns(
        {"digest": F.sha2("payload", 256), "length": F.octet_length("payload")}
    )
    page = F.struct(
        "page_id", "url", _record_id(F.col("page_id"), F.col("url")).alias("record_id")
    )
    large_payloads = rows.where(F.col("length") >= min_revisit_bytes).groupBy("digest")
    originals = stored(
        large_payloads.agg(
            F.max(page).alias("original"), F.count("*").alias("count")
        ).where("count > 1")
    )

    is_revisit = F.col("original.page_id").isNotNull() & ~F.col(
        "original.page_id"
    ).eqNullSafe(F.col("page_id"))
    http_header = F.concat(
        F.lit("HTTP/1.1 200 OK" + CRLF),
        _format_header(
            {
                "Content-Type": F.lit("text/html; charset=utf-8"),
                "Content-Length": F.col("length"),
            }
        ),
    )
    warc_header = _format_header(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("length")),
        }
    )
    return salted_join(
        rows, originals, ["digest"], "page_id", "left", counts=originals
    ).select(
        F.concat(F.lit("WARC/1.1" + CRLF), warc_header, http_header)
        .cast("binary")
        .alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _escape_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    escaped_chars = F.transform(
        F.split(url, ""),
        lambda char: F.when(
            char.rlike(unsafe_pattern), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char),
    )
    return F.when(url.rlike(unsafe_pattern), F.array_join(escaped_chars, "")).otherwise(
        url
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Derive a deterministic UUID from the page, so that task retries write identical records."""
    hex_digest = F.sha2(F.concat_ws(" ", page_id, url, "digest"), 256)
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _format_header(fields: dict[str, Column]) -> Column:
    """Format the non-null fields as a header terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines, F.lit(CRLF))


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, or null if it is missing or empty."""
    header = F.substring_index(F.decode("head", "ISO-8859-1"), CRLF * 2, 1)
    value = F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1)
    return F.nullif(F.encode(value, "ISO-8859-1").cast("string"), F.lit(""))


def record_bytes() -> Column:
    """Serialize the full record in WARC file format."""
    return F.concat("head", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write one `.warc.gz` per task to a new directory, with one gzip member per record and a manifest of file paths.

    A null payload is treated as empty. Rows with a null or empty `head` are skipped, and empty input produces
    an empty manifest.
    """
    folder = qualify_path(records.sparkSession, path)
    serialized = records.where("length(head) > 0").select(
        record_bytes().alias("record")
    )
    serialized.mapInArrow(
        partial(_write_file, folder=folder), "path string"
    ).write.parquet(f"{folder}/{MANIFEST}")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch["record"].to_pylist())
    for first_record in records:
        file_name = unique_file_name(".warc.gz")
        with create_file(folder, file_name) as file:
            for record in chain([first_record], records):
                file.write(gzip.compress(record, compresslevel=6, mtime=0))
        yield pa.record_batch({"path": [f"{folder}/{file_name}"]})


def list_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of each file that `write_warc_files` committed to a directory."""
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_warc_files(files: DataFrame) -> DataFrame:
    """The records of the files at each `path`, plain or `.gz`, read as a stream. A broken record fails the job."""
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        files.select("path")
        .repartition(num_partitions)
        .mapInArrow(_read_files, "head binary, payload binary")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    records = chain.from_iterable(map(_parse_file, paths))
    for first_record in records:
        heads, payloads, buffered_bytes = [], [], 0
        for head, payload in chain([first_record], records):
            heads.append(head)
            payloads.append(payload)
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= BATCH_BYTES:
                break
        yield pa.record_batch(
            [pa.array(heads, pa.binary()), pa.array(payloads, pa.binary())],
            ["head", "payload"],
        )


def _parse_file(path: str) -> Iterator[tuple[bytes, bytes]]:
    with open_file(path) as file:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 20
        )
        while header := stream.readline():
            while not header.endswith(RECORD_END) and (line := stream.readline()):
                header += line
            length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
            block = (
                stream.read(int(length_match[1]))
                if length_match and header.startswith(b"WARC/")
                else None
            )
            if block is None or stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(f"{path} has a broken record: {header[:80]!r}")
            is_http = (
                re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
                and RECORD_END in block
            )
            payload_start = block.index(RECORD_END) + len(RECORD_END) if is_http else 0
            yield header + block[:payload_start], block[payload_start:]
