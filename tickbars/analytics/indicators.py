"""Trend indicators over each symbol's daily closes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import (
    as_decimal,
    as_decimal_sql,
    fraction_part,
    sign_of_parts_sql,
    sign_of_sum_sql,
    whole_part,
)
from tickbars.models.closes import symbol_date_window
from tickbars.models.daily_prices import trailing_days_window
from tickbars.operators.series import (
    SeriesBatch,
    collect_series,
    map_series,
    register_pickle_by_value,
)
from tickbars.schemas import BAR_KEY, PRICE_TYPE

register_pickle_by_value(__name__)


def find_moving_average_crossovers(
    closes: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Return the days on which the short moving average crosses the long one.

    Days on which the averages are equal are skipped. Sums and counts are cross-multiplied in
    decimal arithmetic so that rounding cannot create or hide a crossover.
    """
    part_types = {"whole": "decimal(33,0)", "fraction": "bigint"}
    price_parts = closes.selectExpr(
        "*",
        f"{whole_part('close_price')} AS whole",
        f"{fraction_part('close_price')} AS fraction",
    )
    window_aggs, avg_exprs = {}, []
    for name, days in (("short", short_days), ("long", long_days)):
        window_aggs |= {
            f"{name}_{part}": F.sum(part).over(trailing_days_window(days)).cast(dtype)
            for part, dtype in part_types.items()
        }
        window_aggs[f"{name}_count"] = F.count("*").over(trailing_days_window(days))
        avg_exprs.append(
            f"(double({name}_whole) + {name}_fraction / 1e9) / {name}_count AS {name}_avg"
        )
    diff_sign_sql = sign_of_parts_sql(
        *(
            f"short_{part} * long_count - long_{part} * short_count"
            for part in part_types
        )
    )
    return (
        price_parts.withColumns(window_aggs)
        .withColumn("side", F.expr(diff_sign_sql))
        .where("side <> 0")
        .withColumn("signal", F.expr("if(side > 0, 'up', 'down')"))
        .withColumn("previous_signal", F.lag("signal").over(symbol_date_window()))
        .where("signal <> previous_signal")
        .selectExpr(*BAR_KEY, "signal", *avg_exprs)
    )


def compute_price_bands(
    closes: DataFrame, window_size: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands, the price channel and channel breakouts over the last `window_size` closes."""
    rolling_window = symbol_date_window().rowsBetween(1 - window_size, 0)
    prior_window = symbol_date_window().rowsBetween(1 - window_size, -1)
    breakout = F.expr(
        "CASE WHEN close_price > earlier_high THEN 'high' WHEN close_price < earlier_low THEN 'low' ELSE 'none' END"
    )
    return (
        closes.withColumns(
            {
                "position": F.row_number().over(symbol_date_window()),
                "mean_close": F.avg("close_price").over(rolling_window),
                "deviation": F.stddev_pop("close_price").over(rolling_window),
                "earlier_high": F.max("close_price").over(prior_window),
                "earlier_low": F.min("close_price").over(prior_window),
            }
        )
        .where(f"position >= {window_size}")
        .select(
            *BAR_KEY,
            as_decimal("close_price").alias("close_price"),
            F.expr("double(mean_close) AS mean_close"),
            F.expr(f"mean_close + {num_stddevs} * deviation AS upper_band"),
            F.expr(f"mean_close - {num_stddevs} * deviation AS lower_band"),
            as_decimal("greatest(close_price, earlier_high)").alias("highest_close"),
            as_decimal("least(close_price, earlier_low)").alias("lowest_close"),
            breakout.alias("breakout"),
        )
    )


def _exponential_smoothing(
    batch: SeriesBatch, values: np.ndarray, alpha: float
) -> np.ndarray:
    """Apply exponential smoothing to all series in the batch, seeding each with its first non-NaN value."""
    smoothed = np.empty_like(values)
    state = np.full(len(batch.lengths), np.nan)
    for series_idx, idx in batch.steps():
        prev = state[series_idx]
        smoothed[idx] = state[series_idx] = np.where(
            np.isnan(prev), values[idx], prev + alpha * (values[idx] - prev)
        )
    return smoothed


def _compute_recursive_indicators(batch: SeriesBatch) -> dict:
    change = np.diff(batch.values, prepend=np.nan)
    change[batch.starts] = np.nan
    avg_gain = _exponential_smoothing(batch, np.maximum(change, 0), 1 / 14)
    avg_abs_change = avg_gain + _exponential_smoothing(
        batch, np.maximum(-change, 0), 1 / 14
    )
    has_change = avg_abs_change > 0
    return {
        "symbol": batch.symbols.take(batch.owners),
        "trade_date": pa.array(batch.days).cast(pa.date32()),
        "ema_12": _exponential_smoothing(batch, batch.values, 2 / 13),
        "ema_26": _exponential_smoothing(batch, batch.values, 2 / 27),
        "rsi_14": pa.array(
            100 * avg_gain / np.where(has_change, avg_abs_change, 1), mask=~has_change
        ),
    }


def compute_exponential_averages(closes: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages and the 14-period relative strength index."""
    schema = (
        "symbol string, trade_date date, ema_12 double, ema_26 double, rsi_14 double"
    )
    return map_series(
        collect_series(closes, "close_price"), _compute_recursive_indicators, schema
    )


def find_trend_swings(closes: DataFrame, min_reversal_pct: int = 10) -> DataFrame:
    """Return the peaks and troughs from which a symbol's close reversed by at least `min_reversal_pct` percent.

    Folds over each symbol's closes, tracking the extreme of the current trend. The first close
    starts an uptrend, and the final extreme is omitted because no reversal confirms it.
    """
    swing_type = f"struct<turn_date date, kind string, close_price {PRICE_TYPE}, confirmed_on date>"
    drop_sign_sql, rise_sign_sql = (
        sign_of_sum_sql((100, "day.price"), (-pct, "trend.extreme.price"))
        for pct in (100 - min_reversal_pct, 100 + min_reversal_pct)
    )
    swings_sql = f"""
        aggregate(
            days,
            struct(true AS rising, days[0] AS extreme, cast(array() AS array<{swing_type}>) AS turns),
            (trend, day) -> CASE
                WHEN if(trend.rising, day.price > trend.extreme.price, day.price < trend.extreme.price)
                    THEN struct(trend.rising AS rising, day AS extreme, trend.turns AS turns)
                WHEN if(trend.rising, {drop_sign_sql} <= 0, {rise_sign_sql} >= 0)
                    THEN struct(
                        NOT trend.rising AS rising,
                        day AS extreme,
                        array_append(trend.turns, cast(struct(
                            trend.extreme.trade_date, if(trend.rising, 'peak', 'trough'),
                            trend.extreme.price, day.trade_date
                        ) AS {swing_type})) AS turns)
                ELSE trend
            END,
            trend -> trend.turns)"""
    sorted_closes = F.expr(
        f"sort_array(collect_list(struct(trade_date, {as_decimal_sql('close_price')} AS price))) AS days"
    )
    return (
        closes.groupBy("symbol")
        .agg(sorted_closes)
        .selectExpr("symbol", f"inline({swings_sql})")
    )
