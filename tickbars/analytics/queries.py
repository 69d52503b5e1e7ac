"""Entry points for the analytics queries. Each function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import (
    backtest,
    indicators,
    liquidity,
    market,
    peers,
    renames,
    returns,
    similarity,
    sketches,
)
from tickbars.models.bars import daily_ohlc, aggregate_daily_bars
from tickbars.models.closes import daily_volumes
from tickbars.models.queries import (
    read_daily_closes,
    read_daily_returns,
    read_tick_closes,
    read_ticks,
)
from tickbars.sources.dataset import read_raw, read_table
from tickbars.storage.scratch import create_scratch_path
from tickbars.storage.table import AppendTable


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 30-day and cumulative close-to-close returns for each symbol."""
    return returns.compute_trailing_returns(read_daily_closes(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every trading day, forward-filling gaps."""
    return returns.forward_fill_closes(
        read_daily_closes(spark, data_dir),
        read_table(spark, data_dir, "market_calendar"),
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for later stock splits, so that prices are comparable over time."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return returns.adjust_for_splits(
        aggregate_daily_bars(read_ticks(spark, data_dir)), actions
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return returns.compute_realized_volatility(read_tick_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return returns.compute_max_drawdown(read_daily_closes(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the seven-day moving average crosses the 30-day one."""
    return indicators.find_moving_average_crossovers(read_daily_closes(spark, data_dir))


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands and price channels over 20 closes, flagging new highs and lows."""
    return indicators.compute_price_bands(read_daily_closes(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages and the relative strength index."""
    return indicators.compute_exponential_averages(read_daily_closes(spark, data_dir))


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peaks and troughs at which a symbol's trend reversed by 10% or more."""
    return indicators.find_trend_swings(read_daily_closes(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume-weighted average price (VWAP) and turnover."""
    return liquidity.compute_daily_vwap(read_ticks(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol traded at least three times its trailing median volume."""
    return liquidity.find_volume_spikes(daily_volumes(read_ticks(spark, data_dir)))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution over the 30-minute slots of the regular session."""
    return liquidity.compute_volume_profile(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "market_calendar")
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by sector, venue and month, with all subtotals and the grand total."""
    return liquidity.aggregate_sector_activity(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, daily return and staleness flag."""
    return market.build_quote_board(
        read_tick_closes(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded symbols."""
    return market.top_movers(daily_ohlc(read_ticks(spark, data_dir)))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, the median return and an equal-weight index."""
    return market.compute_market_breadth(read_daily_returns(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the benchmark from daily returns."""
    return market.compute_betas(read_daily_returns(spark, data_dir))


def ticks_with_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the prevailing benchmark price."""
    return market.with_benchmark_price(read_tick_closes(spark, data_dir))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each peer group."""
    return peers.compute_peer_correlations(
        read_daily_returns(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols that are linked, directly or transitively, by correlated returns within a peer group."""
    return peers.find_comovement_clusters(
        read_daily_returns(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with similar daily returns across the market; the approximate search may miss a few."""
    return similarity.find_similar_symbols(read_daily_returns(spark, data_dir))


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbol to its current ticker by following its rename chain."""
    return renames.resolve_renames(
        read_raw(spark, data_dir), read_table(spark, data_dir, "corporate_actions")
    )


def continuous_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous series of closes per company, across renames and splits."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return renames.build_continuous_histories(
        read_daily_closes(spark, data_dir), actions
    )


def backtest_trend_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, net of costs, a portfolio of all listed companies priced above their seven-day moving average."""
    listed_histories = continuous_histories(spark, data_dir).join(
        read_table(spark, data_dir, "listings"), "symbol", "semi"
    )
    prices = listed_histories.withColumnRenamed("adj_close", "price")
    positions = backtest.compute_trend_positions(
        prices, read_table(spark, data_dir, "market_calendar")
    )
    return backtest.backtest_equal_weight_portfolio(positions)


def approx_tick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of tick volume, per symbol and for the whole market."""
    return sketches.estimate_volume_quantiles(read_ticks(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and tick counts per day, week and month by merging stored daily sketches."""
    sketch_table = AppendTable(
        spark, create_scratch_path(spark, "sketches"), sketches.DAILY_SKETCHES_SCHEMA
    )
    sketch_table.replace(sketches.build_daily_sketches(read_raw(spark, data_dir)))
    return sketches.estimate_distinct_counts(sketch_table.read())
