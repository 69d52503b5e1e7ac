"""Open, high, low, close and volume (OHLCV) bars at daily and other time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import rounded_return
from tickbars.functions.times import MINUTE, interval_start
from tickbars.models.calendar import with_phase
from tickbars.models.ticks import with_decimal_prices, with_trade_date
from tickbars.operators.frames import unpivot_structs
from tickbars.operators.latest import collect_first_values
from tickbars.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_TYPE


def price_measures_sql(time_col: str) -> list[str]:
    """Return the OHLC aggregates as SQL. The first open and last close are kept even if null; high and low skip nulls."""
    return [
        f"min_by(open_price, {time_col}) AS open_price",
        "max(high_price) AS high_price",
        "min(low_price) AS low_price",
        f"max_by(close_price, {time_col}) AS close_price",
    ]


BAR_MEASURES = (
    *price_measures_sql("tick_at"),
    "sum(volume) AS total_volume",
    "count(*) AS tick_count",
)


def aggregate_bars(
    ticks: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ticks into one bar per key, including any `extra_aggs`. Prices keep their input type."""
    return ticks.groupBy(*key_cols).agg(*map(F.expr, BAR_MEASURES), *extra_aggs)


def aggregate_daily_bars(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ticks into one bar per symbol and UTC day. An existing `trade_date` and its partitioning are reused."""
    return aggregate_bars(
        ticks if "trade_date" in ticks.columns else with_trade_date(ticks),
        BAR_KEY,
        *extra_aggs,
    )


def with_return(bars: DataFrame, output_col: str = "intraday_return_pct") -> DataFrame:
    """Add the open-to-close return. Despite the default column name, it is a fraction rather than a percentage."""
    return bars.withColumn(output_col, rounded_return("close_price", "open_price"))


def daily_ohlc(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the consumer-facing daily model: bars with decimal prices and their intraday return."""
    return with_decimal_prices(with_return(aggregate_daily_bars(ticks, *extra_aggs)))


def intraday_bars(ticks: DataFrame, minutes: Sequence[int] = (5, 60)) -> DataFrame:
    """Build clock-aligned bars for each interval length in `minutes`. Intervals without ticks produce no bar."""
    intervals = [
        F.struct(
            F.lit(length).alias("bar_minutes"),
            interval_start("tick_at", length * MINUTE).alias("bar_start"),
        )
        for length in minutes
    ]
    bucketed_ticks = unpivot_structs(ticks, ticks.columns, intervals)
    return with_decimal_prices(
        aggregate_bars(bucketed_ticks, ["symbol", "bar_minutes", "bar_start"])
    )


def period_bars(
    daily_bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily bars into calendar periods and add each period's return. Weeks start on Monday."""
    period_starts = [
        F.expr(
            f"struct('{name}' AS period, trunc(trade_date, '{name}') AS period_start)"
        )
        for name in periods
    ]
    aggregated = (
        unpivot_structs(daily_bars, [*BAR_KEY, *BAR_VALUE_COLUMNS], period_starts)
        .groupBy("symbol", "period", "period_start")
        .agg(
            *map(F.expr, price_measures_sql("trade_date")),
            F.sum("total_volume").alias("total_volume"),
            F.sum("tick_count").alias("tick_count"),
            F.count("*").alias("trading_days"),
        )
    )
    return with_decimal_prices(with_return(aggregated, "period_return"))


def session_bars(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one bar per symbol, day and market `phase`: 'pre', 'regular', 'post' or 'closed'."""
    return with_decimal_prices(
        aggregate_bars(with_phase(ticks, calendar), [*BAR_KEY, "phase"])
    )


def first_last_prices(ticks: DataFrame, count: int = 3) -> DataFrame:
    """Return `first_opens` (earliest first) and `last_closes` (latest first) for each symbol and day."""
    open_close_structs = [
        F.expr(
            "struct(true AS opening, unix_micros(tick_at) AS distance, open_price AS price)"
        ),
        F.expr(
            "struct(false AS opening, -unix_micros(tick_at) AS distance, close_price AS price)"
        ),
    ]
    unpivoted = unpivot_structs(with_trade_date(ticks), BAR_KEY, open_close_structs)
    return (
        collect_first_values(
            unpivoted, [*BAR_KEY, "opening"], ["distance"], "price", count
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.expr(
                f"cast(first(values) FILTER (WHERE opening) AS array<{PRICE_TYPE}>) AS first_opens"
            ),
            F.expr(
                f"cast(first(values) FILTER (WHERE NOT opening) AS array<{PRICE_TYPE}>) AS last_closes"
            ),
        )
        .selectExpr(
            "*", "first_opens[0] AS open_price", "last_closes[0] AS close_price"
        )
    )
