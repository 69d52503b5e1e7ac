"""Tests for response parsing and landing zone writes. All bodies are synthetic; some are deliberately malformed."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    make_response,
    utc_timestamp,
    day,
    expected_rows,
    write_landing_lines,
    make_record,
    make_responses_df,
    collect_sorted_rows,
    run_sql,
)
from tickbars.functions.times import utc_today
from tickbars.plans.daily import run_daily
from tickbars.plans.extract import ExtractFailed, extract_dates, extract_day
from tickbars.plans.queries import extract_to_landing
from tickbars.plans.warehouse import Warehouse
from tickbars.sources.layouts import COMPACT_LAYOUT, STANDARD_LAYOUT, Layout
from tickbars.sources.queries import response_records
from tickbars.sources.records import describe_records
from tickbars.sources.responses import (
    count_by_symbol,
    classify_responses,
    parse_ticks_by_layout,
)

TICK = make_record("A", "01-02 10:00")
BOTH_LAYOUTS = [STANDARD_LAYOUT, COMPACT_LAYOUT]

# Valid JSON members that exceed the limits of common parsers.
OVERSIZED_JSON_MEMBERS = [
    '"x": ' + "7" * 1200,
    '"x": ' + "[" * 20_000 + "]" * 20_000,
    '"' + "k" * 60_000 + '": 1',
]
TRUNCATED_NESTED_JSON = '{"data": [' + "[" * 20_000

RESPONSE_CLASSIFICATION_CASES = [
    (200, '{"data": [1, 2], "meta": 1}', "good", 2),
    (399, '{"data": []}', "good", 0),
    (200, "{}", "good", None),
    (200, '{"Data": 5, "results": [1]}', "good", None),
    (200, '{"data": null, "data": [1]}', "good", 1),
    (200, '{"data": null}', "bad_body", None),
    (200, '{"data": "[1]"}', "bad_body", None),
    (200, '{"data": {}}', "bad_body", None),
    (200, '{"data": [1]} trailing', "bad_body", None),
    (200, '{"data": [1', "bad_body", None),
    (200, '{"data": [1,]}', "bad_body", None),
    (200, '{"data": [NaN]}', "bad_body", None),
    (200, '{"data": [1], }', "bad_body", None),
    (200, "{1: 2}", "bad_body", None),
    (200, ' {\n"d\\u0061ta" : [ [] , {} ] } ', "good", 2),
    (
        200,
        '{"' + "k" * 60_000 + '": ' + "[" * 1500 + "]" * 1500 + ', "data": [1]}',
        "good",
        1,
    ),
    (200, TRUNCATED_NESTED_JSON, "bad_body", None),
    (200, TRUNCATED_NESTED_JSON + "]" * 20_001 + "}", "good", 1),
    (200, "[]", "bad_body", None),
    (200, "<html></html>", "bad_body", None),
    (200, None, "bad_body", None),
    (400, '{"data": [1]}', "http_error", None),
    (None, '{"data": [1]}', "no_answer", None),
]


def test_classifies_responses(spark):
    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", status=status, body=body)
            for status, body, *_ in RESPONSE_CLASSIFICATION_CASES
        ],
    )
    classified_df = classify_responses(responses_df).select(
        "response_id", "verdict", "record_count"
    )
    assert collect_sorted_rows(classified_df) == [
        (response_id, *case[2:])
        for response_id, case in enumerate(RESPONSE_CLASSIFICATION_CASES)
    ]


def test_records_land_intact_one_per_line(spark, warehouse):
    records = [
        {"symbol": "a\n", "x": {"y": [1, None]}, "z": None},
        {"symbol": 5},
        {},
        "text",
        '{"a": 1}',
        [1],
        None,
        1.5,
    ]
    body = json.dumps({"data": records}, indent=2)
    extract_dates(
        warehouse.landing,
        make_responses_df(spark, [make_response("01-02", body=body)] * 2),
    )
    landed = Counter(
        (symbol, field_count, json.dumps(json.loads(line), sort_keys=True))
        for symbol, field_count, line in collect_sorted_rows(
            describe_records(warehouse.landing.read()),
            "symbol",
            "field_count",
            "record",
        )
    )
    expected_metadata = [("a\n", 3), (None, 1), (None, 0)] + [(None, None)] * 5
    assert landed == {
        (*metadata, json.dumps(value, sort_keys=True)): 2
        for metadata, value in zip(expected_metadata, records)
    }


def test_extreme_values_land_verbatim(spark, warehouse):
    records = [
        '{"close": 1e400}',
        '{"volume": ' + "7" * 42 + "}",
        '{"symbol": "\\ud800"}',
        "1.10",
    ]
    extract_dates(
        warehouse.landing,
        make_responses_df(
            spark, [make_response("01-02", body=f'{{"data": [{",".join(records)}]}}')]
        ),
    )
    assert collect_sorted_rows(warehouse.landing.read(), "line") == sorted(
        (line,) for line in records
    )


def test_oversized_unknown_fields_are_ignored_and_unparseable_values_become_null(spark):
    records = [
        f'{{"close": 2, {member}, "\\u0073ymbol": "\\u00c4"}}'
        for member in OVERSIZED_JSON_MEMBERS
    ]
    records += [
        '{"close": 2.'
        + "0" * 1200
        + ', "open": '
        + "7" * 1200
        + ', "volume": 1e-999999999, "symbol": "Ä"}'
    ]
    records += [
        '{"close": "2", "timestamp": "1e-99999999", "low": [[[[1]]]], "symbol": 1, "symbol": "Ä"}'
    ]
    records += ['{"close": 2, "symbol": "Ä", "volume": 0.' + "7" * 30_000_000 + "}"]
    ticks_df = parse_ticks_by_layout(
        make_responses_df(
            spark, [make_response("01-02", body=f'{{"data": [{",".join(records)}]}}')]
        )
    )
    assert collect_sorted_rows(ticks_df) == [
        (0, "data", index, "Ä", None, None, None, None, 2.0, None) for index in range(6)
    ]


@pytest.mark.parametrize(
    "layouts", [[STANDARD_LAYOUT], BOTH_LAYOUTS], ids=["one layout", "two layouts"]
)
def test_bad_body_fails_only_its_own_attempt(spark, warehouse, layouts):
    compact_records = ",".join(
        f'{{"t": 1735828200000, "c": 1, "h": 1, {member}}}'
        for member in OVERSIZED_JSON_MEMBERS
    )
    standard_records = ",".join(
        f'{{"symbol": "B", {member}}}' for member in OVERSIZED_JSON_MEMBERS
    )
    responses = [
        make_response("01-02", TICK),
        make_response("01-03", body=TRUNCATED_NESTED_JSON),
        make_response("01-03", TICK, attempt=2),
        make_response("01-04", body=TRUNCATED_NESTED_JSON),
        make_response(
            "01-05",
            body=f'{{"data": [{json.dumps(TICK)}], "results": [{compact_records}]}}',
        ),
        make_response("01-06", body=f'{{"data": [{standard_records}]}}'),
    ]
    report = run_daily(warehouse, make_responses_df(spark, responses), layouts=layouts)
    assert [(result.failed_task, result.rows) for result in report.dates] == [
        (None, 1),
        (None, 1),
        ("extract", 0),
        (None, 1 + 3 * (layouts == BOTH_LAYOUTS)),
        ("load", 0),
    ]
    metadata_df = describe_records(warehouse.landing.read([day("01-02"), day("01-06")]))
    assert collect_sorted_rows(metadata_df, "symbol", "field_count") == [
        ("A", 7),
        *[("B", 2)] * 3,
    ]


def test_truncated_nested_body_counts_as_one_failed_request(spark):
    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", body=TRUNCATED_NESTED_JSON),
            make_response("01-02", TICK, TICK),
        ],
    )
    counts_df = count_by_symbol(classify_responses(responses_df))
    assert collect_sorted_rows(counts_df, "requests", "failed_requests", "records") == [
        (2, 1, 2)
    ]


def test_extract_reads_each_body_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    responses_df = make_responses_df(
        spark, [make_response("01-02", TICK), make_response("01-03", body="<html>")]
    )
    report = extract_dates(
        warehouse.landing,
        responses_df.withColumn("body", count_reads("body")),
        layouts=BOTH_LAYOUTS,
    )
    assert (
        collect_sorted_rows(report.symbol_counts, "records") == [(1,)]
        and warehouse.landing.read().count() == 1
    )
    assert read_count.value == 2


def test_300_mb_body_lands_intact_across_multiple_tasks(spark, warehouse):
    line = json.dumps(TICK | {"note": "x" * 2900})
    body = F.concat(
        F.lit('{"data": ['),
        F.expr(f"repeat('{line},', int(id) + 99999)"),
        F.lit(f"{line}]}}"),
    )
    responses_df = spark.range(0, 1, 1, 1).select(
        *map(
            F.expr,
            [
                "id AS response_id",
                "DATE'2025-01-02' AS run_date",
                "1 AS attempt",
                "'A' AS request_symbol",
            ],
        ),
        F.lit(200).alias("status"),
        body.alias("body"),
    )
    assert [
        result.records
        for result in extract_dates(warehouse.landing, responses_df).dates
    ] == [100_000]
    assert collect_sorted_rows(warehouse.landing.read().groupBy("line").count()) == [
        (line, 100_000)
    ]
    assert len(warehouse.landing.read().inputFiles()) > 1
    assert parse_ticks_by_layout(responses_df).where("symbol = 'A'").count() == 100_000


def test_compact_layout_is_normalized_to_standard_field_names(spark, warehouse):
    body = '{"data": [5], "results": [{"t": 1735828200500, "c": "4.5", "v": 1.5, "extra": 1}, 7]}'
    responses = [
        make_response("01-02", symbol=" q", body=body),
        make_response("01-03", body='{"results": [7]}'),
    ]
    responses += [make_response("01-04", body='{"data": [5], "results": null}')]
    report = extract_dates(
        warehouse.landing,
        make_responses_df(spark, responses),
        layouts=[STANDARD_LAYOUT, COMPACT_LAYOUT],
    )
    assert [result.records for result in report.dates] == [2, 0, 0]
    null_fields = dict.fromkeys(["open", "high", "low", "volume"])
    assert [
        json.loads(line)
        for (line,) in collect_sorted_rows(warehouse.landing.read(), "line")
    ] == [
        5,
        {
            "symbol": "q",
            "timestamp": "2025-01-02T14:30:00.500000Z",
            "close": 4.5,
            **null_fields,
        },
    ]


def test_landing_ignores_uncommitted_writes_and_reads_external_partitions(
    spark, warehouse, monkeypatch
):
    write_landing_lines(warehouse, "01-02", "1")
    monkeypatch.setattr(warehouse.landing.versions, "commit", lambda parts: None)
    write_landing_lines(warehouse, "01-02", "half")
    write_landing_lines(warehouse, "01-03", "half")
    external_partition = Path(warehouse.landing.root, "dt=2025-01-04")
    external_partition.mkdir()
    (external_partition / "ticks_2025-01-04.jsonl").write_text("2\n")
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).landing.read()) == [
        (day("01-02"), "1"),
        (day("01-04"), "2"),
    ]


def test_lands_first_fully_successful_attempt(spark, warehouse):
    responses = [
        make_response("01-02", TICK, attempt=1),
        make_response("01-02", attempt=1, symbol="B", status=503),
        make_response("01-02", TICK, TICK, attempt=2, symbol=" A"),
        make_response("01-02", attempt=2, symbol="B"),
        make_response("01-02", TICK, TICK, TICK, attempt=3),
        make_response("01-03", attempt=1),
        make_response("01-03", TICK, attempt=4),
    ]
    report = extract_dates(warehouse.landing, make_responses_df(spark, responses))
    assert [(result.attempt, result.records) for result in report.dates] == [
        (2, 2),
        (None, 0),
    ]
    assert "attempt 1 had no records" in report.dates[1].problem
    assert collect_sorted_rows(report.symbol_counts, "symbol", "records") == [
        ("A", 2),
        ("B", 0),
    ]
    assert collect_sorted_rows(warehouse.landing.read(), "dt") == [(day("01-02"),)] * 2


def test_rerun_overwrites_only_requested_dates_that_succeed(spark, warehouse):
    for run_date in ("01-02", "01-03", "01-04"):
        write_landing_lines(warehouse, run_date, "1", "2")
    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", 7),
            make_response("01-03", 8, status=500),
            make_response("01-04", 9),
        ],
    )
    extract_dates(warehouse.landing, responses_df, [day("01-02"), day("01-03")])
    landed = [
        (date.day, line) for date, line in collect_sorted_rows(warehouse.landing.read())
    ]
    assert landed == [(2, "7"), (3, "1"), (3, "2"), (4, "1"), (4, "2")]


def test_failed_write_leaves_landing_unchanged(spark, warehouse):
    write_landing_lines(warehouse, "01-02", "1")
    failing_df = spark.range(4).selectExpr(
        "DATE'2025-01-02' AS dt", "if(id < 3, 'new', raise_error('lost')) AS line"
    )
    with pytest.raises(PySparkException):
        warehouse.landing.write(failing_df)
    assert collect_sorted_rows(warehouse.landing.read(), "line") == [("1",)]


def test_extract_day_defaults_to_today_and_raises_on_failure(spark, warehouse):
    with pytest.raises(ExtractFailed, match=f"{utc_today()}: no responses"):
        extract_day(
            warehouse.landing, make_responses_df(spark, [make_response("01-02", TICK)])
        )
    assert warehouse.landing.dates() == []


def test_parses_custom_layouts(spark):
    body = json.dumps(
        {
            "bars": [
                {"id": "x", "at": 1735828200000000, "O": "1.5", "H": "?", "V": 2.5},
                7,
                {"id": 1, "V": "3"},
            ],
            "results": [{"t": 1735828200500, "c": 4}],
        }
    )
    layouts = [
        Layout(
            "bars", "id", "at", ("O", "H", "L", "C"), "V", epoch_units_per_second=10**6
        ),
        Layout(
            "results", None, "t", ("o", "h", "l", "c"), "v", epoch_units_per_second=1000
        ),
    ]
    ticks_df = parse_ticks_by_layout(
        make_responses_df(spark, [make_response("01-02", symbol=" q\t", body=body)]),
        layouts,
    )
    assert collect_sorted_rows(ticks_df) == [
        (0, "bars", 0, "x", utc_timestamp("01-02 14:30"), 1.5, None, None, None, None),
        (0, "bars", 2, None, None, None, None, None, None, 3),
        (
            0,
            "results",
            0,
            "q",
            utc_timestamp("01-02 14:30:00.5"),
            None,
            None,
            None,
            4.0,
            None,
        ),
    ]


def count_parsed_rows(rows) -> Counter:
    """Count occurrences of each row, normalizing the JSON in its last column so that it compares by value."""
    return Counter(
        (*keys, json.dumps(json.loads(text, parse_int=float), sort_keys=True))
        for *keys, text in rows
    )


def test_landed_dataset_matches_expected_json_values(spark, data_dir):
    landed = collect_sorted_rows(extract_to_landing(spark, data_dir), "dt", "record")
    assert count_parsed_rows(landed) == count_parsed_rows(
        expected_rows(data_dir, "extracted_lines", "dt", "line")
    )


def test_explodes_every_valid_dataset_response_into_records(spark, data_dir):
    expected = []
    for response in run_sql(
        data_dir, "FROM api_responses WHERE status < 400 AND json_valid(body)"
    ).to_pylist():
        envelope = json.loads(response["body"])
        records = envelope.get("data") if isinstance(envelope, dict) else None
        expected += [
            (response["response_id"], index, json.dumps(record))
            for index, record in enumerate(records or [])
        ]
    assert count_parsed_rows(
        collect_sorted_rows(response_records(spark, data_dir))
    ) == count_parsed_rows(expected)
