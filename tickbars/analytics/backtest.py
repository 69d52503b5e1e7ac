"""Backtest a trading strategy on the price history of all symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.models.calendar import trading_days
from tickbars.models.closes import symbol_date_window
from tickbars.models.daily_prices import MOVING_AVERAGE_DAYS, trailing_days_window
from tickbars.storage.scratch import materialize

# A price must exceed its moving average by this factor, so that floating-point error
# in the mean of identical prices does not open a position.
TOLERANCE_FACTOR = 1.000000001


def compute_trend_positions(
    prices: DataFrame, calendar: DataFrame, window_days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Return `mark` and `held` per symbol and session, from the symbol's first `price` to the last date in `prices`.

    `mark` is the forward-filled price. `held` is true if it exceeds the mean price of the last `window_days` calendar days.
    """
    prices = materialize(prices.select("symbol", "trade_date", "price"))
    max_trade_date = prices.select(F.max("trade_date")).scalar()
    # The array holds one date per session, so its size is bounded by the calendar.
    sessions = (
        trading_days(calendar)
        .where(F.col("trade_date") <= max_trade_date)
        .select(F.collect_list("trade_date"))
        .scalar()
    )
    date_spine = (
        prices.groupBy("symbol")
        .agg(F.min("trade_date").alias("first_day"))
        .withColumn("sessions", sessions)
        .select("symbol", "first_day", F.explode("sessions").alias("trade_date"))
        .where("trade_date >= first_day")
    )
    forward_fill_window = Window.partitionBy("symbol").orderBy(
        "trade_date", F.desc("price")
    )
    prices_with_spine = prices.unionByName(
        date_spine.drop("first_day"), allowMissingColumns=True
    )
    return (
        prices_with_spine.withColumn(
            "mark", F.last("price", ignorenulls=True).over(forward_fill_window)
        )
        .withColumn("mean", F.avg("price").over(trailing_days_window(window_days)))
        .where("price IS NULL")
        .select(
            "symbol",
            "trade_date",
            "mark",
            F.expr(f"coalesce(mark > {TOLERANCE_FACTOR}d * mean, false) AS held"),
        )
    )


def backtest_equal_weight_portfolio(
    positions: DataFrame, transaction_cost: float = 0.001
) -> DataFrame:
    """Return each session's `holdings`, `gross_return`, `turnover` and `equity` net of transaction costs.

    `transaction_cost` is charged per unit of turnover. Because weights are equal, turnover is derived from the counts
    of current, previous and retained holdings, without materializing per-symbol weights.
    """
    returns = positions.withColumns(
        {
            "was_held": F.lag("held", 1, False).over(symbol_date_window()),
            "move": F.col("mark") / F.lag("mark").over(symbol_date_window()) - 1,
        }
    )
    session_stats = returns.groupBy("trade_date").agg(
        F.expr("count_if(held) AS holdings"),
        F.expr("count_if(was_held) AS before"),
        F.expr("count_if(held AND was_held) AS kept"),
        F.expr("coalesce(avg(move) FILTER (WHERE was_held), 0) AS gross_return"),
    )
    new_weight, old_weight = (
        f"coalesce(try_divide(1d, {count_col}), 0)"
        for count_col in ("holdings", "before")
    )
    turnover_expr = f"kept * abs({new_weight} - {old_weight}) + (holdings - kept) * {new_weight} + (before - kept) * {old_weight} AS turnover"
    growth_factor = 1 + F.col("gross_return") - transaction_cost * F.col("turnover")
    daily_metrics = session_stats.selectExpr(
        "trade_date", "holdings", "gross_return", turnover_expr
    )
    return daily_metrics.withColumn(
        "equity", F.product(growth_factor).over(Window.orderBy("trade_date"))
    )
