"""SQL view definitions for the staging and daily models.

A view defined in SQL is re-analysed for every query and can be stored in a catalog. The statements
are built from the same expressions as the DataFrame models.
"""

from tickbars.functions.prices import (
    as_decimal_sql,
    checked_price_sql,
    rounded_return_sql,
)
from tickbars.functions.text import normalize_symbol_sql
from tickbars.functions.times import prunable_utc_date_sql
from tickbars.models.bars import BAR_MEASURES
from tickbars.models.ticks import VERSION_ORDER
from tickbars.schemas import LINEAGE_COLUMNS, PRICE_COLUMNS, RAW_PRICE_COLUMNS


def staged_ticks_sql(raw_view: str) -> str:
    """Build the SQL equivalent of `staged_ticks` over `raw_view`."""
    renamed = ", ".join(
        f"{raw} AS {staged}"
        for raw, staged in zip(RAW_PRICE_COLUMNS, PRICE_COLUMNS, strict=True)
    )
    checked = (
        f"{checked_price_sql(name)} AS {name}" if name in PRICE_COLUMNS else name
        for name in VERSION_ORDER
    )
    prices = ", ".join(
        f"{as_decimal_sql(f'winner.{name}')} AS {name}" for name in PRICE_COLUMNS
    )
    return f"""
        SELECT symbol, tick_at, {prices}, {", ".join(f"winner.{name}" for name in ("volume", *LINEAGE_COLUMNS))}
        FROM (
            SELECT symbol, tick_at, max(struct({", ".join(checked)})) AS winner
            FROM (
                SELECT {normalize_symbol_sql()} AS symbol, timestamp AS tick_at, {renamed}, volume, {", ".join(LINEAGE_COLUMNS)}
                FROM {raw_view}
                WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
            )
            GROUP BY symbol, tick_at
        )"""


def daily_ohlc_sql(staging_view: str) -> str:
    """Build the SQL equivalent of `daily_ohlc` over `staging_view`. If defined in UTC, date filters prune the scan."""
    return f"""
        SELECT *, {rounded_return_sql("close_price", "open_price")} AS intraday_return_pct
        FROM (
            SELECT symbol, {prunable_utc_date_sql("tick_at")} AS trade_date, {", ".join(BAR_MEASURES)}
            FROM {staging_view}
            GROUP BY 1, 2
        )"""
