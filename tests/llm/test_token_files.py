import io
import os
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.encoding import Encoder
from tickbars.llm.seekable import FrameReader
from tickbars.llm.token_files import read_token_files, write_token_files

END_ID = 1


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    return Encoder(
        Path(tokenizer_path()).read_text(encoding="utf-8"), END_ID
    ), Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "files"
    rows = [(doc_id, text_of(random_words(doc_id, 30))) for doc_id in range(200)]
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        tokenizer_path(),
        END_ID,
        file_bytes=4000,
    )
    return output_dir


TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x00\x01\x1c\x85\xa0 ́̈ΣςİẞeA9'.é漢😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "word",
    " Word",
    " J",
    ",",
    "\u030c",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.wordwise
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert encoded == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", END_ID), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = edge_case_rows()
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        str(tmp_path / "t"),
        tokenizer_path(name),
        end_id,
        500,
    )
    expected, start = [], 0
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    result = read_token_files(spark, str(tmp_path / "t"), id_bytes=4).collect()
    actual = [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_file_is_readable_by_standard_zstd_decoder(written):
    data = next(written.glob("*.zst")).read_bytes()
    reader = FrameReader(pa.BufferReader(data))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(map(reader.read, range(len(reader.doc_ids))))


def test_corrupt_frame_does_not_affect_other_frames(written):
    # Intentionally corrupt a byte in the first frame.
    data = bytearray(max(written.glob("*.zst"), key=os.path.getsize).read_bytes())
    data[30] ^= 0xFF
    reader = FrameReader(pa.BufferReader(bytes(data)))
    assert reader.read(1)
    with pytest.raises(ValueError, match="Frame 0"):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(bytes(data[:-3])))


def test_reads_requested_documents_and_ignores_files_from_failed_attempts(
    spark, written
):
    (written / "left-by-a-lost-task.partial").write_bytes(b"made up")
    all_rows = read_token_files(spark, str(written)).collect()
    assert len(all_rows) == 200
    requested_rows = read_token_files(spark, str(written), [0, 77, 199, 5000]).collect()
    assert sorted_rows(requested_rows) == sorted_rows(
        row for row in all_rows if row.doc_id in (0, 77, 199)
    )


def test_empty_input_returns_no_documents(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path / "t"), tokenizer_path(), END_ID
    )
    assert read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_token_file_index_query_matches_reference(spark, data_dir, encoders):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        queries.read_corpus_table(spark, data_dir, "documents").collect()
    ):
        ids = [*encoders[1].encode(text or "", add_special_tokens=False).ids, END_ID]
        expected.append(
            (doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sorted(queries.token_file_index(spark, data_dir).collect()) == expected
