"""Tests for parsing landing-zone lines. All lines are synthetic, and most are intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from tests.support import utc_timestamp, day, collect_sorted_rows
from tickbars import schemas
from tickbars.operators.frames import create_small_df
from tickbars.quality.loads import detect_schema_drift
from tickbars.sources.dataset import read_table
from tickbars.sources.records import parse_lines

VALID_CASES = [
    ("{}", "symbol", None),
    (' {"symbol": null}\t', "symbol", None),
    ('{"symbol": " a\\u00c4\\n"}', "symbol", " aÄ\n"),
    ('{"symbol": "12"}', "symbol", "12"),
    ('{"symbol": 1, "symbol": "B"}', "symbol", "B"),
    ('{"sym\\u0062ol": "C"}', "symbol", "C"),
    ('{"_ingested_at": 1, "_source_file": "x"}', "symbol", None),
    ('{"open": "1.5"}', "open", 1.5),
    ('{"open": -2}', "open", -2.0),
    ('{"open": 1e-3}', "open", 0.001),
    ('{"open": 35.81000000000001}', "open", 35.81000000000001),
    ('{"open": "n/a", "open": null}', "open", None),
    ('{"volume": "10"}', "volume", 10),
    ('{"volume": 100.0}', "volume", 100),
    ('{"volume": 1e3}', "volume", 1000),
    ('{"volume": -9223372036854775808}', "volume", -(2**63)),
    (
        '{"timestamp": "2025-01-02T14:30:00Z"}',
        "timestamp",
        utc_timestamp("01-02 14:30"),
    ),
    (
        '{"timestamp": "2025-01-02T19:30:00-05:00"}',
        "timestamp",
        utc_timestamp("01-03 00:30"),
    ),
    (
        '{"timestamp": "2025-01-02T19:30+0530"}',
        "timestamp",
        utc_timestamp("01-02 14:00"),
    ),
    (
        '{"timestamp": "2025-03-09 02:30:00.000123"}',
        "timestamp",
        utc_timestamp("03-09 02:30:00.000123"),
    ),
    ('{"timestamp": 1735828200}', "timestamp", utc_timestamp("01-02 14:30")),
    ('{"timestamp": "1735828200.25"}', "timestamp", utc_timestamp("01-02 14:30:00.25")),
    ('{"open": 1,"open":2.5}', "open", 2.5),
    ('{"volume": 7, "volume": null}', "volume", None),
    (
        '{"timestamp": "soon", "timestamp": -60}',
        "timestamp",
        utc_timestamp("01-02 14:30").replace(1969, 12, 31, 23, 59),
    ),
]

INVALID_CASES = [
    ('{"symbol": "A"', "not_object", None),
    ('{"symbol": "A"} x', "not_object", None),
    ('{"symbol": "A"}{"symbol": "B"}', "not_object", None),
    ('{"symbol": "A"},1]', "not_object", None),
    ('{"symbol": "A",}', "not_object", None),
    ("{'symbol': 'A'}", "not_object", None),
    ('{"open": NaN}', "not_object", None),
    ('{"open": 01.5}', "not_object", None),
    ('{"symbol": "A\tB"}', "not_object", None),
    ('[{"symbol": "A"}]', "not_object", None),
    ('"{}"', "not_object", None),
    ("null", "not_object", None),
    ('{"Symbol": "A"}', "unknown_field", "Symbol"),
    ('{"z": null, "b": {"x": 1}, "open": "n/a"}', "unknown_field", "b"),
    ('{"": 1}', "unknown_field", ""),
    ('{"symbol": 12}', "bad_value", "symbol"),
    ('{"symbol": ["A"]}', "bad_value", "symbol"),
    ('{"volume": 1.5, "open": true}', "bad_value", "open"),
    ('{"close": "NaN"}', "bad_value", "close"),
    ('{"close": "1.5d"}', "bad_value", "close"),
    ('{"close": ""}', "bad_value", "close"),
    ('{"high": 1e999}', "bad_value", "high"),
    ('{"low": {"value": 3}}', "bad_value", "low"),
    ('{"volume": 9223372036854775808}', "bad_value", "volume"),
    ('{"timestamp": "2025-02-30T00:00:00Z"}', "bad_value", "timestamp"),
    ('{"timestamp": "2025-01-02"}', "bad_value", "timestamp"),
    ('{"timestamp": "2025-01-02T10:00:00Z\\n"}', "bad_value", "timestamp"),
    ('{"timestamp": 1735828200000}', "bad_value", "timestamp"),
]

BLANK_LINES = ["", " \t", "\xa0"]


def make_lines_df(spark, lines):
    return create_small_df(
        spark,
        [(line_id, day("01-02"), line) for line_id, line in enumerate(lines)],
        schemas.LANDING_LINES,
    )


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [line for line, *_ in VALID_CASES + INVALID_CASES] + BLANK_LINES
    return {
        row["line"]: row
        for row in parse_lines(make_lines_df(spark, lines)).toArrow().to_pylist()
    }


@pytest.mark.parametrize(("line", "column", "value"), VALID_CASES)
def test_valid_line(parsed, line, column, value):
    assert (parsed[line]["reason"], parsed[line]["field"], parsed[line][column]) == (
        None,
        None,
        value,
    )


@pytest.mark.parametrize(("line", "reason", "field"), INVALID_CASES)
def test_invalid_line(parsed, line, reason, field):
    assert (parsed[line]["reason"], parsed[line]["field"]) == (reason, field)


def test_fast_path_matches_strict_parser(spark, data_dir):
    lines = read_table(spark, data_dir, "landing_lines")
    # A leading space doesn't change the JSON content, but forces the strict parsing path.
    padded = lines.withColumn("line", F.concat(F.lit(" "), "line"))
    assert collect_sorted_rows(parse_lines(lines).drop("line")) == collect_sorted_rows(
        parse_lines(padded).drop("line")
    )


def test_blank_lines_are_skipped(parsed):
    assert not set(BLANK_LINES) & set(parsed)


def test_schema_drift_counts_duplicate_keys_once_using_last_type(spark):
    lines = [
        '{"a": 1, "a": "1", "open": null}',
        "{}",
        "[1]",
        '{"a": 1e999, "b": [], "c": {}, "d": false}',
        '{"a": "x"}',
    ]
    assert collect_sorted_rows(
        detect_schema_drift(make_lines_df(spark, lines)),
        "field",
        "json_type",
        "line_count",
        "share",
        "known",
    ) == [
        ("a", "number", 1, 0.25, False),
        ("a", "string", 2, 0.5, False),
        ("b", "array", 1, 0.25, False),
        ("c", "object", 1, 0.25, False),
        ("d", "boolean", 1, 0.25, False),
        ("open", "null", 1, 0.25, True),
    ]
