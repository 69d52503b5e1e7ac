"""Market-wide analytics: quotes, rankings, breadth and benchmark comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import as_decimal, growth_rate
from tickbars.functions.times import to_micros
from tickbars.models.closes import symbol_date_window
from tickbars.models.ticks import with_trade_date
from tickbars.operators.asof import with_prevailing_quote
from tickbars.operators.frames import unpivot_structs
from tickbars.operators.latest import max_row_per_key, top_n_per_key
from tickbars.operators.medians import group_medians
from tickbars.schemas import BAR_KEY, PRICE_TYPE, TICK_KEY
from tickbars.storage.scratch import materialize

BENCHMARK_SYMBOL = "IDX0"


def build_quote_board(
    closes: DataFrame,
    listings: DataFrame,
    stale_after: timedelta = timedelta(hours=120),
) -> DataFrame:
    """Return each symbol's latest positive price and its return since the previous daily close.

    A quote is stale if it lags the latest quote across all symbols by more than `stale_after`.
    """
    daily_quotes = (
        with_trade_date(closes.where("close_price > 0"))
        .groupBy(*BAR_KEY)
        .agg(
            F.max("tick_at").alias("last_tick_at"),
            F.max_by("close_price", "tick_at").alias("last_price"),
        )
        .withColumn("previous_close", F.lag("last_price").over(symbol_date_window()))
    )
    quotes = materialize(
        max_row_per_key(
            daily_quotes, ["symbol"], ["last_tick_at", "last_price", "previous_close"]
        )
    )
    latest_tick_micros = quotes.select(F.max(F.unix_micros("last_tick_at"))).scalar()
    return quotes.join(listings.select("symbol", "issuer"), "symbol", "left").select(
        "symbol",
        "issuer",
        "last_tick_at",
        as_decimal("last_price").alias("last_price"),
        as_decimal("previous_close").alias("previous_close"),
        growth_rate("last_price", "previous_close").alias("day_return"),
        (
            latest_tick_micros - F.unix_micros("last_tick_at") > to_micros(stale_after)
        ).alias("is_stale"),
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top 'gainers', 'losers' and most 'active' symbols from daily OHLC bars."""
    score_exprs = {
        "gainers": "intraday_return_pct",
        "losers": "-intraday_return_pct",
        "active": "total_volume",
    }
    board_structs = [
        F.expr(f"struct('{board}' AS board, cast({score} AS {PRICE_TYPE}) AS score)")
        for board, score in score_exprs.items()
    ]
    output_cols = ["symbol", "intraday_return_pct", "total_volume"]
    scored = unpivot_structs(
        bars.where("open_price > 0 AND close_price > 0"),
        ["trade_date", *output_cols],
        board_structs,
    )
    ranked = top_n_per_key(
        scored.where("score > 0"),
        ["trade_date", "board"],
        [F.desc("score"), "symbol"],
        top_n,
    )
    return ranked.select("trade_date", "board", "place", *output_cols)


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts, the exact median return and an equal-weight index."""
    returns = materialize(returns.select("trade_date", "daily_return"))
    daily_stats = returns.groupBy("trade_date").agg(
        F.expr("count_if(daily_return > 0) AS advancers"),
        F.expr("count_if(daily_return < 0) AS decliners"),
        F.expr("count_if(daily_return = 0) AS unchanged"),
        F.expr("avg(daily_return) AS mean_return"),
    )
    cumulative_window = Window.orderBy("trade_date")
    return daily_stats.join(
        group_medians(returns, ["trade_date"], "daily_return", "median_return"),
        "trade_date",
    ).select(
        "trade_date",
        "advancers",
        "decliners",
        "unchanged",
        F.sum(F.expr("advancers - decliners"))
        .over(cumulative_window)
        .alias("advance_decline_line"),
        "median_return",
        (100 * F.product(F.expr("1 + mean_return")).over(cumulative_window)).alias(
            "index_level"
        ),
    )


def compute_betas(
    returns: DataFrame, benchmark: str = BENCHMARK_SYMBOL, min_pairs: int = 20
) -> DataFrame:
    """Compute beta, alpha and correlation by regressing each symbol's daily returns on the benchmark's (OLS)."""
    returns = materialize(returns)
    is_benchmark = F.col("symbol") == benchmark
    # Safe to broadcast: the benchmark has at most one return per date.
    market_returns = F.broadcast(
        returns.where(is_benchmark).selectExpr(
            "trade_date", "daily_return AS market_return"
        )
    )
    stddev_product = F.stddev_pop("daily_return") * F.stddev_pop("market_return")
    return (
        returns.where(~is_benchmark)
        .join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("regr_slope(daily_return, market_return) AS beta"),
            F.expr("regr_intercept(daily_return, market_return) AS alpha"),
            F.try_divide(
                F.covar_pop("daily_return", "market_return"), stddev_product
            ).alias("correlation"),
        )
        .where(f"pair_count >= {min_pairs}")
    )


def with_benchmark_price(
    closes: DataFrame,
    benchmark: str = BENCHMARK_SYMBOL,
    max_age: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """As-of join each non-benchmark tick to the benchmark's latest positive close within `max_age`."""
    closes = materialize(closes)
    is_benchmark = F.col("symbol") == benchmark
    benchmark_closes = closes.where(is_benchmark).where("close_price > 0")
    quotes = benchmark_closes.selectExpr("tick_at AS quote_at", "close_price AS quote")
    return with_prevailing_quote(closes.where(~is_benchmark), quotes, max_age).select(
        *TICK_KEY,
        as_decimal("close_price").alias("close_price"),
        F.col("quote_at").alias("benchmark_at"),
        as_decimal("quote").alias("benchmark_close"),
    )
