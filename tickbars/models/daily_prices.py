"""The daily price fact table: one bar per symbol and day, with its return and seven-day moving average close."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.prices import fraction_part, rounded_mean, whole_part
from tickbars.models.bars import daily_ohlc
from tickbars.models.ticks import current_ticks

MOVING_AVERAGE_DAYS = 7


def trailing_days_window(days: int = MOVING_AVERAGE_DAYS) -> WindowSpec:
    """Return a per-symbol range window over the trailing `days` calendar days, which may hold fewer than `days` rows."""
    return (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1 - days, 0)
    )


def with_average_close(bars: DataFrame) -> DataFrame:
    """Set `close_price_7d_avg`, the mean of the non-null closes of the trailing week, on rows of the daily model.

    Spark's own mean of decimals ends at 10^25. Sums of the closes' parts are exact for all prices.
    """
    aggs = {
        "_whole": F.sum(F.expr(whole_part("close_price"))),
        "_fraction": F.sum(F.expr(fraction_part("close_price"))),
        "_closes": F.count("close_price"),
    }
    with_totals = bars.withColumns(
        {name: agg.over(trailing_days_window()) for name, agg in aggs.items()}
    )
    return with_totals.withColumn(
        "close_price_7d_avg", F.when(F.col("_closes") > 0, rounded_mean(*aggs))
    ).drop(*aggs)


def daily_prices(raw: DataFrame) -> DataFrame:
    """Build the fact table from raw rows, chaining the tick, bar and daily price models in a single query plan."""
    return with_average_close(daily_ohlc(current_ticks(raw)))
