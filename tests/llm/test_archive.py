import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, sorted_rows, with_conflicting_columns
from tickbars.llm import frames
from tickbars.llm.archive import describe_archived_pages, read_archive, write_archive
from tickbars.llm.frames import literal_table
from tickbars.llm.warc import (
    build_page_records,
    read_warc_files,
    record_bytes,
    write_warc_files,
    list_warc_files,
)

# Synthetic pages, including a payload with embedded WARC headers and a URL that attempts header injection.
LARGE, EDGE = "é" * 500, "x" * 999
NESTED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 40
)
PAGES = [
    *(
        (page_id, LARGE, f"https://example.test/{page_id}")
        for page_id in (1, 30, 4, None)
    ),
    *((page_id, EDGE, "https://example.test/ü") for page_id in (5, 6)),
    (7, None, None),
    (8, "", "https://example.test/a b\r\nWARC-Type: revisit"),
    (9, NESTED_WARC_HEADERS, ""),
    (10, NESTED_WARC_HEADERS, "https://example.test/10"),
    (10, NESTED_WARC_HEADERS, "https://example.test/10"),
    (None, "y" * 3_000_000, None),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_documents_df(spark, rows).toDF("page_id", "html", "url")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "pages")
    write_archive(build_page_records(make_pages_df(spark, PAGES)), folder)
    return folder


def reference_archived_pages(rows):
    for page_id, html, _ in rows:
        payload = (html or "").encode()
        max_id = max(
            (
                other_id
                for other_id, other_html, _ in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        original_id = max_id if len(payload) >= 1000 and max_id != page_id else None
        record_type = "response" if original_id is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, original_id


def collect_archived_pages(spark, folder):
    return sorted_rows(
        describe_archived_pages(read_archive(spark, folder))
        .drop("url", "record_id")
        .collect()
    )


def test_archived_pages_match_reference(spark, archive):
    actual = collect_archived_pages(spark, archive)
    assert actual == sorted_rows(reference_archived_pages(PAGES))
    assert {(page[0], page[4]) for page in actual if page[4]} == {
        (1, 30),
        (4, 30),
        (None, 30),
        (9, 10),
    }


def test_skewed_payloads_are_split_and_match_reference(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(frames, "KEY_ROWS", 20)
    rng = random.Random(0)
    payloads = (
        [LARGE] * 9 + [EDGE] * 5 + [None, "", *(LARGE + str(i) for i in range(12))]
    )
    rows = [(rng.randrange(-50, 300), rng.choice(payloads), None) for _ in range(400)]
    write_archive(
        build_page_records(make_pages_df(spark, rows)), str(tmp_path / "common")
    )
    assert collect_archived_pages(spark, str(tmp_path / "common")) == sorted_rows(
        reference_archived_pages(rows)
    )


def test_revisit_records_do_not_require_stored_payload(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/records").write.parquet(f"{tmp_path}/records")
    spark.read.parquet(f"{archive}/payloads").where(
        "length(payload) > 0"
    ).write.parquet(f"{tmp_path}/payloads")
    assert collect_archived_pages(spark, str(tmp_path)) == sorted_rows(
        reference_archived_pages(PAGES)
    )


def test_warc_writer_accepts_null_payloads_and_skips_rows_without_header(
    spark, tmp_path
):
    header = b"WARC/1.1\r\nContent-Length: 0\r\n\r\n"
    records_df = literal_table(
        spark,
        [(header, None), (None, b"x"), (b"", None)],
        "head binary, payload binary",
    )
    for name, df, expected in (
        ("some", records_df, [(header, b"")]),
        ("none", records_df.limit(0), []),
    ):
        write_warc_files(df, str(tmp_path / name))
        assert (
            sorted_rows(
                read_warc_files(list_warc_files(spark, str(tmp_path / name))).collect()
            )
            == expected
        )


def test_archive_deduplicates_payloads_and_round_trips_records(spark, archive):
    assert spark.read.parquet(f"{archive}/payloads").count() == len(
        {html or "" for _, html, _ in PAGES}
    )
    assert sorted_rows(read_archive(spark, archive).collect()) == sorted_rows(
        build_page_records(make_pages_df(spark, PAGES)).collect()
    )
    for (record,) in read_archive(spark, archive).select(record_bytes()).collect():
        header, body = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert int(re.search(rb"\nContent-Length: (\d+)", header)[1]) == len(body) - 4


def test_warc_files_round_trip_and_truncated_file_raises(spark, archive, tmp_path):
    records_df = read_archive(spark, archive)
    write_warc_files(records_df, str(tmp_path / "warc"))
    parsed_df = read_warc_files(list_warc_files(spark, str(tmp_path / "warc")))
    assert sorted_rows(parsed_df.collect()) == sorted_rows(records_df.collect())

    # Write a deliberately truncated, uncompressed file.
    (tmp_path / "cut.warc").write_bytes(
        gzip.decompress(next(tmp_path.glob("warc/*.gz")).read_bytes())[:-9]
    )
    with pytest.raises(Exception, match="broken record"):
        read_warc_files(
            literal_table(spark, [(f"file:{tmp_path}/cut.warc",)], "path string")
        ).collect()


def test_corrupt_payload_raises_on_read(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/records").write.parquet(f"{tmp_path}/records")
    corrupt_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", F.substring("payload", 2, 10**7)
    )
    corrupt_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="lost the payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(build_page_records(make_pages_df(spark, [])), str(tmp_path / "empty"))
    assert (
        describe_archived_pages(read_archive(spark, str(tmp_path / "empty"))).collect()
        == []
    )
