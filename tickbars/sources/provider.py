"""Fetch ticks from the provider's REST API on the executors."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.text import trim_whitespace
from tickbars.operators.series import register_pickle_by_value
from tickbars.sources.layouts import STANDARD_LAYOUT, Layout

register_pickle_by_value(__name__)

TOKEN_ENV_VAR = "TICK_API_TOKEN"

# Distinguishes retries from first requests in the provider's logs and at any proxy.
ATTEMPT_HEADER = "Attempt"

HttpResult = tuple[int | None, str | None]


def token_from_environment() -> str:
    """Read the API token on the executor, which keeps it out of query plans, logs and serialized code."""
    if TOKEN_ENV_VAR not in os.environ:
        raise RuntimeError(f"Set {TOKEN_ENV_VAR} in the environment of the executors.")
    return os.environ[TOKEN_ENV_VAR]


def http_get(request: Request, timeout: float) -> HttpResult:
    """Send the request and return the response status and body.

    Both are None if no response arrives. The body is None on an HTTP error or if it is not valid UTF-8.
    """
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except UnicodeDecodeError:
        return response.status, None
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Provider:
    """Request settings for one provider.

    The token is sent as a bearer header unless `token_parameter` names a query parameter for it.
    `{date}` in the path or a parameter is replaced by the run date. Without it, the provider sends its latest ticks.
    With `ask_all`, an attempt continues after a failed request, so it reports every failing symbol.
    """

    base_url: str
    path: str = "/stocks/{symbol}/ticks"
    parameters: dict[str, str] = field(default_factory=lambda: {"interval": "1min"})
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,)
    token_parameter: str | None = None
    timeout_seconds: float = 30
    max_connections: int = 8
    ask_all: bool = False
    token: Callable[[], str] = token_from_environment
    transport: Callable[[Request, float], HttpResult] = http_get

    @property
    def takes_dates(self) -> bool:
        """Whether requests include the run date, which backfills require."""
        return any(
            "{date}" in template for template in (self.path, *self.parameters.values())
        )

    def request(
        self,
        symbol: str,
        run_date: date | None = None,
        headers: Iterable[tuple[str, str]] = (),
    ) -> Request:
        """Build the request for one symbol's ticks, with any extra headers."""
        query = {
            name: value.replace("{date}", str(run_date))
            for name, value in self.parameters.items()
        }
        auth_query = (
            {self.token_parameter: self.token()} if self.token_parameter else {}
        )
        path = self.path.format(symbol=quote(symbol, safe=""), date=run_date)
        request = Request(
            f"{self.base_url.rstrip('/')}{path}?{urlencode(query | auth_query)}",
            headers=dict(headers),
        )
        if not auth_query:
            # Avoid leaking the token on a redirect to another host.
            request.add_unredirected_header("Authorization", f"Bearer {self.token()}")
        return request


def _fetch_partition(
    provider: Provider, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each response as it arrives, so a task never buffers more than one body.

    One failed request fails the whole attempt for its date, so by default the task skips that date's remaining
    requests to avoid further timeouts.
    """
    schema = pa.schema(
        {
            "run_date": pa.date32(),
            "request_symbol": pa.string(),
            "status": pa.int32(),
            "body": pa.string(),
        }
    )
    failed_dates = set()
    for batch in batches:
        for run_date, symbol, headers in zip(*batch.to_pydict().values(), strict=True):
            if run_date in failed_dates:
                continue
            request = provider.request(
                symbol, run_date, [*(headers or ()), (ATTEMPT_HEADER, str(attempt))]
            )
            status, body = provider.transport(request, provider.timeout_seconds)
            yield pa.record_batch(
                [[run_date], [symbol], [status], [body]], schema=schema
            )
            if (status is None or status >= 400) and not provider.ask_all:
                failed_dates.add(run_date)


def fetch_responses(
    symbols: DataFrame, provider: Provider, run_dates: Sequence[date], attempt: int = 1
) -> DataFrame:
    """Request every `symbol` once per run date, using at most `provider.max_connections` connections.

    An optional `run_date` column restricts each symbol to one date, and an optional `headers` map column adds
    request headers. Failures are returned as rows instead of raised, so the attempt can be diagnosed. After a
    failure, a task skips its remaining requests for that date unless `provider.ask_all` is set. Every action on
    the result calls the provider again, so materialize it before use.
    """
    if "run_date" not in symbols.columns:
        symbols = symbols.withColumn(
            "run_date", F.explode(F.lit(list(run_dates)).cast("array<date>"))
        )
    headers = (
        F.col("headers")
        if "headers" in symbols.columns
        else F.lit(None).cast("map<string, string>")
    )
    return (
        symbols.select(
            "run_date",
            trim_whitespace("symbol").alias("request_symbol"),
            headers.alias("headers"),
        )
        .where(
            F.col("run_date").isin(list(run_dates)) & (F.col("request_symbol") != "")
        )
        .repartition(provider.max_connections, "run_date", "request_symbol")
        .sortWithinPartitions("run_date", "request_symbol")
        .mapInArrow(
            partial(_fetch_partition, provider, attempt),
            "run_date date, request_symbol string, status int, body string",
        )
        .select(
            F.xxhash64(F.lit(attempt), F.monotonically_increasing_id()).alias(
                "response_id"
            ),
            "run_date",
            F.lit(attempt).alias("attempt"),
            "request_symbol",
            "status",
            "body",
        )
    )
