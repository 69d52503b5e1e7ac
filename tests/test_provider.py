"""Tests for the REST source, using stub transports and files instead of a server. Tokens and hosts are fake."""

import io
import json
from collections import Counter
from datetime import timedelta
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests.support import utc_timestamp, day, collect_sorted_rows
from tickbars.functions.times import date_range
from tickbars.operators.frames import create_small_df
from tickbars.plans.daily import backfill, run_live
from tickbars.plans.extract import ExtractFailed
from tickbars.plans.fetch import fetch_runs, fetch_ticks
from tickbars.sources import provider as provider_module
from tickbars.sources.layouts import COMPACT_LAYOUT
from tickbars.sources.provider import TOKEN_ENV_VAR, Provider, fetch_responses, http_get

BASE_URL = "https://provider.invalid/v1/"
NO_DELAY = timedelta(0)


def make_symbols_df(spark, *symbols):
    return create_small_df(spark, [(symbol,) for symbol in symbols], "symbol string")


def make_flaky_provider(folder, failures: int) -> Provider:
    """Build a provider that returns 503 for symbol B's first `failures` requests and logs calls to a file per symbol."""

    def transport(request, timeout):
        symbol = request.full_url.split("/")[-2]
        with open(f"{folder}/{symbol}", "a") as log:
            log.write("x")
            call_count = log.tell()
        if symbol == "B" and call_count <= failures:
            return 503, None
        return 200, json.dumps(
            {
                "data": [
                    {"symbol": symbol, "timestamp": 1735828200, "volume": call_count}
                ]
            }
        )

    return Provider(BASE_URL, token=lambda: "made-up", transport=transport)


def test_request_uses_bearer_token_from_environment(monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up")
    request = Provider(BASE_URL).request("Ä/B")
    assert (
        request.full_url
        == "https://provider.invalid/v1/stocks/%C3%84%2FB/ticks?interval=1min"
    )
    assert request.get_header("Authorization") == "Bearer made-up"


def test_token_can_be_sent_as_query_parameter():
    request = Provider(
        BASE_URL, token_parameter="apikey", token=lambda: "made-up"
    ).request("A")
    assert request.full_url.endswith("?interval=1min&apikey=made-up")
    assert not request.has_header("Authorization")


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError(BASE_URL, 429, "", {}, io.BytesIO()), 429),
        (TimeoutError(), None),
        (URLError("no route"), None),
    ],
)
def test_http_get_converts_transport_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(provider_module, "urlopen", failing_urlopen)
    assert http_get(Provider(BASE_URL, token=str).request("A"), 30) == (expected, None)


@pytest.mark.parametrize(
    ("sent", "body"), [('{"name": "Ä"}'.encode(), '{"name": "Ä"}'), (b'"\xff"', None)]
)
def test_http_get_decodes_body_as_utf8_or_returns_none(monkeypatch, sent, body):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), timeout) == ("GET", 30)
        return addinfourl(io.BytesIO(sent), {}, request.full_url, 200)

    monkeypatch.setattr(provider_module, "urlopen", fake_urlopen)
    assert http_get(Provider(BASE_URL, token=str).request("A"), 30) == (200, body)


def test_each_connection_stops_after_first_failure(spark):
    provider = Provider(
        BASE_URL,
        max_connections=2,
        token=str,
        transport=lambda request, timeout: (None, None),
    )
    assert (
        fetch_responses(
            make_symbols_df(spark, *map(str, range(50))), provider, [day("01-02")]
        ).count()
        == 2
    )


def test_ask_all_logs_every_failing_symbol_on_every_attempt(spark):
    def transport(request, timeout):
        return (404, None) if "7/ticks" in request.full_url else (200, "{}")

    provider = Provider(
        BASE_URL, max_connections=2, ask_all=True, token=str, transport=transport
    )
    log = fetch_runs(
        make_symbols_df(spark, *map(str, range(50))), provider, [day("01-02")], NO_DELAY
    ).request_log()
    assert log.where("problem IS NOT NULL").count() == 3 * 50
    assert collect_sorted_rows(
        log.where("status = 404"), "attempt", "request_symbol"
    ) == [
        (attempt, symbol)
        for attempt in (1, 2, 3)
        for symbol in ("17", "27", "37", "47", "7")
    ]


def test_live_run_uses_provider_settings(spark, warehouse):
    def transport(request, timeout):
        assert (
            request.full_url == f"{BASE_URL}bars/A?interval=1min&key=made-up"
            and request.get_header("Venue") == "X"
        )
        return 200, '{"results": [{"t": 1735828200000, "c": 4, "h": 4}]}'

    provider_kwargs = {
        "token_parameter": "key",
        "token": lambda: "made-up",
        "transport": transport,
    }
    provider = Provider(
        BASE_URL, "/bars/{symbol}", layouts=[COMPACT_LAYOUT], **provider_kwargs
    )
    report = run_live(
        warehouse,
        make_symbols_df(spark, "A").selectExpr("*", "map('Venue', 'X') AS headers"),
        provider,
    )
    assert report.succeeded and report.raw_rows == 1
    assert collect_sorted_rows(report.symbol_counts, "symbol", "records") == [("A", 1)]
    assert collect_sorted_rows(
        warehouse.daily_prices.read(), "symbol", "close_price"
    ) == [("A", 4)]


def test_fetch_trims_symbols_limits_connections_and_sets_timeout(spark):
    provider = Provider(
        BASE_URL,
        max_connections=3,
        token=str,
        transport=lambda request, timeout: (200, str(timeout)),
    )
    responses = fetch_responses(
        make_symbols_df(spark, " A\t", "A", "B", " ", None), provider, [day("01-02")]
    )
    assert responses.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(responses, "request_symbol", "body") == [
        ("A", "30"),
        ("A", "30"),
        ("B", "30"),
    ]


def test_retry_refetches_all_symbols_but_repeated_actions_do_not(spark, tmp_path):
    ticks = fetch_ticks(
        make_symbols_df(spark, "A", "B"),
        make_flaky_provider(tmp_path, failures=1),
        retry_delay=NO_DELAY,
    )
    for _ in range(2):
        assert collect_sorted_rows(ticks, "symbol", "timestamp", "volume") == [
            ("A", utc_timestamp("01-02 14:30"), 2),
            ("B", utc_timestamp("01-02 14:30"), 2),
        ]
    assert (tmp_path / "A").read_text() == "xx"


def test_one_failing_symbol_fails_the_batch_after_two_retries(spark, tmp_path):
    with pytest.raises(ExtractFailed, match="attempt 3 had 0 timeouts, 1 HTTP errors"):
        fetch_ticks(
            make_symbols_df(spark, "A", "B"),
            make_flaky_provider(tmp_path, failures=3),
            retry_delay=NO_DELAY,
        )
    assert (tmp_path / "B").read_text() == "xxx"


def test_request_log_records_every_attempt(spark, tmp_path):
    fetched = fetch_runs(
        make_symbols_df(spark, "B"),
        make_flaky_provider(tmp_path, failures=2),
        [day("01-02")],
        NO_DELAY,
    )
    responses = fetched.responses
    assert collect_sorted_rows(
        fetched.request_log(), "attempt", "verdict", "good_attempt", "problem"
    ) == [(1, "http_error", 3, None), (2, "http_error", 3, None), (3, "good", 3, None)]
    assert collect_sorted_rows(responses, "attempt", "status") == [
        (1, 503),
        (2, 503),
        (3, 200),
    ]
    assert responses.select("response_id").distinct().count() == 3


def test_backfill_fetches_each_date_and_retries_only_failed_dates(spark, warehouse):
    def transport(request, timeout):
        requested_date = request.full_url.rpartition("day=")[2]
        attempt = request.get_header("Attempt")
        if requested_date == "2025-01-05" or (requested_date, attempt) == (
            "2025-01-03",
            "1",
        ):
            return None, None
        return 200, json.dumps(
            {
                "data": (
                    []
                    if requested_date == "2025-01-04"
                    else [{"timestamp": f"{requested_date} 10:00"}]
                )
            }
        )

    provider = Provider(
        BASE_URL,
        parameters={"day": "{date}"},
        max_connections=1,
        token=str,
        transport=transport,
    )
    start_date, end_date = day("01-02"), day("01-06")
    fetched = fetch_runs(
        make_symbols_df(spark, "A", "B"),
        provider,
        date_range(start_date, end_date),
        NO_DELAY,
    )
    request_counts = Counter(
        run_date.day
        for (run_date,) in collect_sorted_rows(fetched.responses, "run_date")
    )
    assert request_counts == {2: 2, 3: 1 + 2, 4: 3 * 2, 5: 3 * 1, 6: 2}
    outcomes = backfill(warehouse, fetched.scan, start_date, end_date)
    assert [outcome.failed_task for outcome in outcomes] == [
        None,
        None,
        "extract",
        "extract",
        None,
    ]
    assert (
        "attempt 3 had no records" in outcomes[2].problem
        and "attempt 3 had 1 timeouts" in outcomes[3].problem
    )
    assert set(collect_sorted_rows(warehouse.raw.read(), "timestamp")) == {
        (utc_timestamp(f"01-0{day_of_month} 10:00"),) for day_of_month in (2, 3, 6)
    }


def test_empty_run_dates_make_no_requests(spark, tmp_path):
    fetched = fetch_runs(
        make_symbols_df(spark, "A"), make_flaky_provider(tmp_path, 0), [], keep="ticks"
    )
    assert (
        fetched.dates
        == collect_sorted_rows(fetched.ticks_and_problems())
        == list(tmp_path.iterdir())
        == []
    )
