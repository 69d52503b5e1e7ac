"""Compare the envelope scanner with Python's JSON parser. All bodies are synthetic; most are deliberately malformed."""

import json
import sys
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbars.sources import envelopes
from tickbars.sources.envelopes import FieldReader, LineReader, parse_envelopes

KEYS = {"one": "x", "same": "x", "other": "ä", "absent": None}
LINES, FIELDS = LineReader(), FieldReader(KEYS)

TOKENS = [
    '"data"',
    '"x"',
    '"\\u0078"',
    '"\\x"',
    *"{{}}[[]],,::10 \n",
    "null",
    "-0.5e3",
    '"]"',
    '{"x":1}',
    '"},":2',
]
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('ä"\\,}\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["x", "ä", "xx", ""]), children),
)


def parse_single_envelope(body: bytes, readers):
    return next(parse_envelopes(pa.array([body]), readers))


def read(body: str, reader: LineReader):
    envelope = parse_single_envelope(body.encode(), {"data": reader})
    if envelope and envelope["data"]:
        return {"data": reader.finish(pa.concat_arrays(envelope["data"])).to_pylist()}
    return envelope


def assert_matches_full_parse(body: str) -> None:
    try:
        expected = json.loads(body)
    except ValueError:
        expected = None
    lines = read(body, LINES)
    fields = read(body, FIELDS)
    if not isinstance(expected, dict):
        assert lines is fields is None
    elif not isinstance(expected.get("data"), list):
        assert lines == fields == ({"data": None} if "data" in expected else {})
    else:
        assert [json.loads(line) for line in lines["data"]] == expected["data"]
        for element, extracted in zip(expected["data"], fields["data"], strict=True):
            assert (extracted is None) == (not isinstance(element, dict))
            for name, text in (extracted or {}).items():
                value = element.get(KEYS[name], [])
                assert (
                    text == ""
                    if isinstance(value, list | dict)
                    else json.loads(text) == value
                )


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TOKENS), max_size=9), st.integers(0, 5))
def test_random_token_sequences_match_json_parser(tokens, template_index):
    templates = [
        "%s",
        '{"data":%s}',
        '{"data":[%s]}',
        '{"x":1,%s}',
        '{"data":[{%s}]}',
        '{"data":[[{"x":[[[[%s]]]]}]]}',
    ]
    assert_matches_full_parse(templates[template_index] % "".join(tokens))


@settings(max_examples=600, deadline=None)
@given(
    st.lists(VALUES, max_size=6),
    st.booleans(),
    st.sampled_from([1, 20, 1000]),
    st.data(),
)
def test_valid_truncated_and_mutated_bodies_match_json_parser_at_any_chunk_size(
    elements, escaped, chunk_bytes, data
):
    body = json.dumps(
        {"data": elements, "x": elements},
        ensure_ascii=escaped,
        indent=1 if escaped else None,
    )
    position = data.draw(st.integers(0, len(body)))
    replacement = data.draw(st.sampled_from(["", *TOKENS]))
    with patch.object(envelopes, "CHUNK_BYTES", chunk_bytes):
        for text in (
            body,
            body[:position],
            body[:position] + replacement + body[position + 1 :],
        ):
            assert_matches_full_parse(text)


def test_braces_in_strings_do_not_split_records():
    assert_matches_full_parse('{"data": [{"x": "},{"}, {"x": "{", "}]": "\\"}"}]}')


def test_rejects_invalid_utf8():
    assert parse_single_envelope(b'{"data": ["\xff"]}', {"data": LINES}) is None


def test_nesting_depth_is_unlimited_and_brackets_must_match():
    nested_json = '[{"x":' * 100_000 + "1" + "}]" * 100_000
    assert read(f'{{"data": [{nested_json}, 2]}}', LINES) == {
        "data": [nested_json, "2"]
    }
    assert (
        read(f'{{"data": [{nested_json[:-9000]}]}}{nested_json[-8998:]}]}}', LINES)
        is None
    )


@pytest.mark.parametrize("reader", [LINES, FIELDS])
@pytest.mark.parametrize("more", ["plain", {"a": ["},{"]}])
def test_parsing_avoids_per_record_python_calls(reader, more):
    body = json.dumps(
        {"data": [{"x": index, "more": more} for index in range(50_000)]}
    ).encode()
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        envelope = parse_single_envelope(body, {"data": reader})
    finally:
        sys.setprofile(None)
    assert sum(map(reader.count, envelope["data"])) == 50_000 and len(calls) < 500
