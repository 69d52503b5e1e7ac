"""Staging: clean and deduplicate raw rows to one row per symbol and timestamp.

The functions return prices as rounded doubles, except `staged_ticks`, which returns decimals.
All downstream models accept either type.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import as_decimal, checked_price
from tickbars.functions.text import normalize_symbol
from tickbars.functions.times import utc_date
from tickbars.operators.latest import max_row_per_key
from tickbars.schemas import (
    BAR_KEY,
    LINEAGE_COLUMNS,
    PRICE_COLUMNS,
    RAW_PRICE_COLUMNS,
    STAGED_COLUMNS,
    TICK_KEY,
)

# Deduplication keeps the maximum by these columns: the latest load, then deterministic tie-breakers.
VERSION_ORDER = (
    *LINEAGE_COLUMNS,
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
)

# This prefix determines the close, so close-only queries can prune the remaining columns.
CLOSE_ORDER = VERSION_ORDER[:3]

STAGING_COLUMN_MAP = {
    "timestamp": "tick_at",
    **dict(zip(RAW_PRICE_COLUMNS, PRICE_COLUMNS)),
}


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop raw rows with a null symbol or timestamp."""
    return raw.where("symbol IS NOT NULL AND timestamp IS NOT NULL")


def rename_to_staging(raw: DataFrame) -> DataFrame:
    """Rename raw columns to their staging names."""
    return raw.withColumnsRenamed(STAGING_COLUMN_MAP)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Return all tick versions with normalized symbols and rounded prices.

    Zero, negative and null prices are kept for the data quality tests to detect. A non-finite
    price fails the job.
    """
    prices = {name: checked_price(name) for name in PRICE_COLUMNS}
    return rename_to_staging(drop_null_keys(raw)).withColumns(
        {"symbol": normalize_symbol(), **prices}
    )


def latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each tick as a whole row. Nulls are not filled from older versions."""
    return max_row_per_key(df, TICK_KEY, VERSION_ORDER).select(*STAGED_COLUMNS)


def latest_versions_by_day(df: DataFrame) -> DataFrame:
    """Deduplicate like `latest_versions`, keeping the input's `trade_date`. Each symbol-day runs in one task."""
    window = Window.partitionBy(*BAR_KEY).orderBy(
        "tick_at", *map(F.desc, VERSION_ORDER)
    )
    is_latest = ~F.lag("tick_at").over(window).eqNullSafe(F.col("tick_at"))
    return (
        df.withColumn("wins", is_latest)
        .where("wins")
        .select(*STAGED_COLUMNS, "trade_date")
    )


def current_ticks(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate raw rows to one row per symbol and timestamp."""
    return latest_versions(clean_rows(raw))


def current_closes(raw: DataFrame) -> DataFrame:
    """Return the `close_price` of `current_ticks` at half the scan and shuffle cost."""
    return max_row_per_key(clean_rows(raw), TICK_KEY, CLOSE_ORDER).select(
        *TICK_KEY, "close_price"
    )


def with_decimal_prices(df: DataFrame) -> DataFrame:
    """Cast any OHLC price columns present to decimal."""
    return df.withColumns(
        {name: as_decimal(name) for name in PRICE_COLUMNS if name in df.columns}
    )


def with_double_prices(df: DataFrame) -> DataFrame:
    """Cast stored prices back to the original rounded doubles."""
    return df.withColumns({name: F.col(name).cast("double") for name in PRICE_COLUMNS})


def resolve_staged(versions: DataFrame) -> DataFrame:
    """Deduplicate staged rows, keeping the latest version of each tick."""
    return with_decimal_prices(latest_versions(with_double_prices(versions)))


def staged_ticks(raw: DataFrame) -> DataFrame:
    """Return the staging model as exposed to consumers, with decimal prices."""
    return with_decimal_prices(current_ticks(raw))


def with_trade_date(ticks: DataFrame) -> DataFrame:
    """Add each tick's UTC `trade_date`, derived from event time rather than the ingestion run date."""
    return ticks.withColumn("trade_date", utc_date("tick_at"))
