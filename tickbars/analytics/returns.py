"""Per-symbol return and risk metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import to_billionths_sql, growth_rate
from tickbars.functions.times import interval_start, utc_date
from tickbars.models.calendar import trading_days
from tickbars.models.closes import symbol_date_window, with_daily_return
from tickbars.models.splits import with_split_factor
from tickbars.models.ticks import with_decimal_prices
from tickbars.schemas import BAR_KEY, RAW_PRICE_COLUMNS


def compute_trailing_returns(closes: DataFrame) -> DataFrame:
    """Compute returns against the previous close, the latest close at least 30 days earlier, and the first close."""
    epoch_day_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    month_ago_window = epoch_day_window.rangeBetween(Window.unboundedPreceding, -30)
    with_base_prices = with_daily_return(closes).withColumns(
        {
            "previous_date": F.lag("trade_date").over(symbol_date_window()),
            "month_ago_close": F.last("close_price").over(month_ago_window),
            "first_close": F.first("close_price").over(symbol_date_window()),
        }
    )
    return with_decimal_prices(
        with_base_prices.select(
            *BAR_KEY,
            "close_price",
            "previous_date",
            "daily_return",
            growth_rate("close_price", "month_ago_close").alias("return_30d"),
            growth_rate("close_price", "first_close").alias("cumulative_return"),
        )
    )


def forward_fill_closes(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a close for every session between a symbol's first and last close, forward-filling gaps."""
    sessions = trading_days(calendar)
    # Clamp to the calendar's date range so that a badly misdated tick cannot explode into thousands of years of rows.
    first_day = F.greatest("price_date", sessions.select(F.min("trade_date")).scalar())
    last_day = F.least("valid_until", sessions.select(F.max("trade_date")).scalar())
    valid_until = F.coalesce(
        F.date_sub(F.lead("trade_date").over(symbol_date_window()), 1), "trade_date"
    )
    offsets = F.expr(
        "if(first_day <= last_day, sequence(0, datediff(last_day, first_day)), NULL)"
    )
    return (
        with_decimal_prices(closes)
        .withColumn("valid_until", valid_until)
        .withColumnRenamed("trade_date", "price_date")
        .withColumns({"first_day": first_day, "last_day": last_day})
        .withColumn("offset", F.explode(offsets))
        .withColumn("trade_date", F.date_add("first_day", "offset"))
        .join(F.broadcast(sessions), "trade_date", "semi")
        .selectExpr(
            *BAR_KEY,
            "close_price",
            "price_date",
            "price_date < trade_date AS is_filled",
        )
    )


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust daily bars, dividing prices and multiplying volumes by the cumulative factor of all later splits."""
    return with_split_factor(bars, actions).selectExpr(
        *BAR_KEY,
        "factor",
        *(f"double({name}_price) / factor AS adj_{name}" for name in RAW_PRICE_COLUMNS),
        "total_volume * factor AS adj_volume",
    )


def compute_realized_volatility(
    closes: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute daily realized volatility from log returns, sampling the last positive close in each `interval`."""
    interval_closes = (
        closes.where("close_price > 0")
        .groupBy("symbol", interval_start("tick_at", interval).alias("start"))
        .agg(F.max_by("close_price", "tick_at").alias("close_price"))
        .withColumn("trade_date", utc_date("start"))
        .withColumn(
            "previous_close",
            F.lag("close_price").over(Window.partitionBy(*BAR_KEY).orderBy("start")),
        )
    )
    return (
        interval_closes.where("previous_close IS NOT NULL")
        .withColumn("move", F.expr("ln(double(close_price) / double(previous_close))"))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("sqrt(sum(move * move)) AS realized_vol"),
            F.expr("max(abs(move)) AS largest_move"),
        )
    )


def _ratio_sort_key_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a sort key of `numerator / denominator`: the ratio's exponent and its first 36 digits.

    Two different drawdowns can be equal at double precision. Staged prices have at most 17 significant digits,
    so 36 digits are enough to distinguish any two unequal price ratios.
    """
    num_mantissa, den_mantissa = (
        f"cast(rpad({to_billionths_sql(price)}, 18, '0') AS decimal(19,0))"
        for price in (numerator, denominator)
    )
    exponent_shift = f"int({num_mantissa} < {den_mantissa})"
    scaled_numerator = f"({num_mantissa} * if({num_mantissa} < {den_mantissa}, 10, 1) * 100000000000000000)"
    return f"""struct(
        length({to_billionths_sql(numerator)}) - length({to_billionths_sql(denominator)}) - {exponent_shift} AS exponent,
        {scaled_numerator} div {den_mantissa} AS first_digits,
        {scaled_numerator} % {den_mantissa} * 1000000000000000000 div {den_mantissa} AS next_digits)"""


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window_sql = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    sort_key_sql = _ratio_sort_key_sql("close_price", "peak")
    running_peak_sql = f"max(struct(close_price AS peak, -unix_date(trade_date) AS earliness)) {cumulative_window_sql}"
    trough_candidate_sql = f"if(contends, struct({sort_key_sql} AS level, trade_date, peak, peak_date, fall), NULL)"
    is_recovered_sql = "trade_date > trough.trade_date AND close_price >= trough.peak"
    return (
        closes.selectExpr("*", f"{running_peak_sql} AS best")
        .selectExpr(
            "*", "best.peak", "date_from_unix_date(-best.earliness) AS peak_date"
        )
        .withColumn("fall", -growth_rate("close_price", "peak"))
        .selectExpr(
            "*",
            "fall > 0 AND fall >= max(fall) OVER (PARTITION BY symbol) - 1e-12 AS contends",
        )
        .selectExpr("*", f"{trough_candidate_sql} AS candidate")
        .selectExpr("*", "min(candidate) OVER (PARTITION BY symbol) AS trough")
        .groupBy("symbol")
        .agg(
            F.expr("coalesce(max(trough.fall), 0) AS max_drawdown"),
            F.expr("max(trough.peak_date) AS peak_date"),
            F.expr("max(trough.trade_date) AS trough_date"),
            F.expr(
                f"min(trade_date) FILTER (WHERE {is_recovered_sql}) AS recovery_date"
            ),
        )
    )
