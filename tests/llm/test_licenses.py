"""Tests for license scanning. Copyright holders, program names and surrounding text are fictional."""

import re

import pytest

from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tickbars.llm import frames, queries
from tickbars.llm.frames import literal_table
from tickbars.llm.license_templates import (
    iter_notices,
    standard_templates,
    load_templates,
    get_license_texts,
)
from tickbars.llm.licenses import hashes_per_band, required_band_count, scan_licenses

COPYRIGHT_NOTICE = "Copyright (c) 2024 Example Ltd.\nAll rights reserved.\n\n"
GNU_HEADER = """ * Frob is free software: you can redistribute it and/or modify it under the
 * terms of the GNU {}General Public License as published by the Free
 * Software Foundation, either version {} of the License, or (at your option)
 * any later version."""


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def make_templates_df(spark, rows):
    return literal_table(spark, rows, "license string, text string")


def test_band_count_bounds_false_negative_rate():
    for template_size, stride in [(1, 2), (7, 16), (5000, 8192)]:
        band_miss_prob = 1 - (
            0.8 * template_size / (2 * stride + 0.2 * template_size)
        ) ** hashes_per_band(stride)
        num_bands = required_band_count(template_size, stride, 0.8, 1e-4)
        assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_notices_at_every_offset_match_reference(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "KEY_ROWS", broadcast_rows or 2)
    full_license = random_words("whole license", 300)
    notices = [
        (f"L{length}", text_of(random_words(f"notice {length}", length)))
        for length in (3, 4, 6, 7, 12, 13, 25, 26, 51)
    ]
    templates = [
        *notices,
        ("Long", text_of(full_license)),
        ("Short", "two words"),
        (None, "no name at all"),
        ("Null", None),
    ]
    rows = [
        (
            offset,
            f"{text_of(random_words(offset, offset))}\n{notices[offset % len(notices)][1].upper()}.\nEnd",
        )
        for offset in range(130)
    ]
    rows += [
        (
            200,
            text_of(
                random_words(1, 500),
                full_license[:130],
                ["changed"] * 9,
                full_license[140:],
            ),
        ),
        (201, text_of(full_license[:200])),
    ]
    rows += [
        (202, text_of(random_words("long", 60_000), [notices[0][1], notices[5][1]]))
    ]
    rows += [row for row in edge_case_rows() if row[0] != 904]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    results = scan_licenses(
        docs, make_templates_df(spark, templates), broadcast_rows=broadcast_rows
    ).collect()

    expected = {}
    for doc_id, text, *_ in rows:
        doc_shingles = shingles(text, 3) | shingles(text, 5)
        for name, template in templates:
            template_shingles = shingles(template, 5 if name == "Long" else 3)
            if (
                name
                and template_shingles
                and (
                    containment := len(template_shingles & doc_shingles)
                    / len(template_shingles)
                )
                >= 0.8
            ):
                expected[doc_id, name] = containment
    assert len(results) == len(rows)
    assert {
        (row.doc_id, match.license): match.containment
        for row in results
        for match in row.matches
    } == expected
    for row in results:
        if row.doc_id in range(130):
            assert (row.license, row.matches[0].first_word) == (
                notices[row.doc_id % len(notices)][0],
                row.doc_id,
            )


def test_identifies_standard_texts_and_headers_and_ignores_quoted_licenses(spark):
    license_texts = get_license_texts()
    cases = [
        (COPYRIGHT_NOTICE + text, [name])
        for name, text in [*license_texts.items(), *iter_notices()]
    ]
    cases += [
        (COPYRIGHT_NOTICE, ["Proprietary"]),
        (
            COPYRIGHT_NOTICE
            + re.sub(
                "(?i)the copyright holders?",
                "Example Ltd",
                license_texts["BSD-3-Clause"],
            ),
            ["BSD-3-Clause"],
        ),
        (GNU_HEADER.format("", 2), ["GPL-2.0"]),
        (GNU_HEADER.format("Lesser ", 3), ["LGPL-3.0"]),
        (GNU_HEADER.format("Affero ", 3), ["AGPL-3.0"]),
        ("GNU Affero General Public License, version 3", ["AGPL-3.0"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        (license_texts["Apache-2.0"].partition("APPENDIX")[0], ["Apache-2.0"]),
        (
            license_texts["GPL-3.0"].partition("How to Apply These Terms")[0],
            ["GPL-3.0"],
        ),
        (
            license_texts["MIT"] + license_texts["GPL-2.0"] + license_texts["LGPL-2.1"],
            ["LGPL-2.1", "GPL-2.0", "MIT"],
        ),
        (
            "The general public has a license to use the terms of the software, in version 3.",
            [],
        ),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    results = sorted(scan_licenses(docs, standard_templates(spark)).collect())
    assert [[match.license for match in row.matches] for row in results] == [
        names for _, names in cases
    ]
    assert all(
        row.license == (row.matches[0].license if row.matches else None)
        for row in results
    )


def test_ignores_scattered_shingles_and_scans_duplicate_ids_independently(
    spark, tmp_path
):
    (tmp_path / "Own-1.0.txt").write_text("Released under\nthe Own License")
    scattered_text = text_of(
        ["released under the"],
        random_words(1, 99),
        ["under the own"],
        random_words(2, 99),
        ["the own license"],
    )
    docs = make_documents_df(
        spark,
        [(1, scattered_text), (None, "Released under the Own License"), (None, None)],
    )
    result_df = scan_licenses(docs, load_templates(spark, str(tmp_path))).select(
        "doc_id", "license"
    )
    assert sorted_rows(result_df.collect()) == [
        (1, None),
        (None, "Own-1.0"),
        (None, None),
    ]


def test_detects_dataset_licenses_without_false_positives(spark, data_dir):
    license_lines = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    expected = {
        doc_id: {name for name, line in license_lines.items() if line in text}
        or ({"Proprietary"} if rights_reserved else set())
        for doc_id, text, *_ in queries.read_corpus_table(spark, data_dir, "documents")
        .fillna("")
        .collect()
        for rights_reserved in ["All rights reserved" in text]
    }
    results = queries.license_notices(spark, data_dir).collect()
    assert any(expected.values())
    assert {
        row.doc_id: {match.license for match in row.matches} for row in results
    } == expected


def test_handles_empty_inputs(spark):
    assert (
        scan_licenses(
            make_documents_df(spark, []), make_templates_df(spark, [("A", "a b c")])
        ).collect()
        == []
    )
    assert [
        row.matches
        for row in scan_licenses(
            make_documents_df(spark, [(1, "a b c")]), make_templates_df(spark, [])
        ).collect()
    ] == [[]]
