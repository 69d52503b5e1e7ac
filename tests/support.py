"""Test data builders and assertion helpers."""

import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbars import schemas
from tickbars.crosscheck import expected_sql
from tickbars.operators.frames import create_small_df
from tickbars.sources.dataset import TABLE_SCHEMAS, table_path


def utc_timestamp(text: str) -> datetime:
    """Parse a string such as '01-02 14:30' as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def day(text: str) -> date:
    """Parse a string such as '01-02' as a date in 2025."""
    return date.fromisoformat(f"2025-{text}")


def make_tick(
    symbol, time, close=1.0, *, volume=1, loaded=None, file=None, **prices
) -> tuple:
    """Build a raw tick row. Open, high and low default to the close price."""
    open_, high, low = (prices.get(name, close) for name in ("open", "high", "low"))
    time, loaded = (
        utc_timestamp(value) if isinstance(value, str) else value
        for value in (time, loaded)
    )
    ohlc = (
        None if value is None else float(value) for value in (open_, high, low, close)
    )
    return symbol, time, *ohlc, volume, loaded, file


def make_raw_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, schemas.RAW_TICKS)


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table.column(name).to_pylist() for name in columns or table.column_names)
    return sorted((tuple(map(_plain, row)) for row in zip(*values)), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert rows are equal ignoring order. Doubles must match to nine significant digits, other values exactly."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, statement: str, *columns: str) -> list[tuple]:
    """Run one of the library's cross-check SQL statements and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, expected_sql(statement)), *columns)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so floating-point error cannot misalign the compared rows."""
    fields = sorted(
        (field for field in table.schema if not pa.types.is_list(field.type)),
        key=_is_double,
    )
    return table.sort_by([(field.name, "ascending") for field in fields])


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Like `assert_same_rows`, but also checks column names and is fast enough for full tables."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field, left, right in zip(actual.schema, actual.columns, expected.columns):
        if _is_double(field):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif pa.types.is_list(field.type) or not left.equals(right.cast(left.type)):
            assert left.to_pylist() == right.to_pylist(), field.name


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, expected_sql(statement)))


def make_record(symbol: str, time: str, close: float = 1.0, **fields) -> dict:
    """Build a provider API record. Open, high and low default to the close price."""
    prices = dict.fromkeys(schemas.RAW_PRICE_COLUMNS, close)
    return {
        "symbol": symbol,
        "timestamp": utc_timestamp(time).isoformat(),
        **prices,
        "volume": 1,
        **fields,
    }


def make_response(
    run_date: str,
    *records,
    attempt: int = 1,
    symbol: str = "A",
    status: int | None = 200,
    body=...,
) -> tuple:
    """Build an API response row with the records as its JSON body, unless `body` is given."""
    return (
        day(run_date),
        attempt,
        symbol,
        status,
        json.dumps({"data": records}) if body is ... else body,
    )


def make_responses_df(spark, responses) -> DataFrame:
    return create_small_df(
        spark,
        [(response_id, *row) for response_id, row in enumerate(responses)],
        schemas.API_RESPONSES,
    )


def write_landing_lines(warehouse, run_date: str, *lines: dict | str) -> None:
    """Write lines to the run date's landing partition. Dicts are serialized as JSON and strings are written as is."""
    rows = [
        (day(run_date), line if isinstance(line, str) else json.dumps(line))
        for line in lines
    ]
    warehouse.landing.write(
        create_small_df(warehouse.spark, rows, "dt date, line string")
    )
