"""Ticker rename resolution and continuous price histories across renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.models.splits import with_split_factor
from tickbars.models.ticks import clean_rows, with_decimal_prices, with_trade_date
from tickbars.operators.frames import union_all
from tickbars.operators.graphs import resolve_chain_ends
from tickbars.operators.latest import max_row_per_key
from tickbars.schemas import BAR_KEY
from tickbars.storage.scratch import materialize


def _filter_renames(actions: DataFrame) -> DataFrame:
    return actions.where("kind = 'rename' AND new_symbol <> symbol")


def _resolve_current_tickers(actions: DataFrame) -> DataFrame:
    """Apply `resolve_chain_ends` to the renamed symbols, using the latest rename if a symbol has several."""
    latest_renames = max_row_per_key(
        _filter_renames(actions), ["symbol"], ["ex_date", "action_id", "new_symbol"]
    )
    return resolve_chain_ends(
        latest_renames.selectExpr("symbol AS node", "new_symbol AS successor")
    )


def resolve_renames(raw: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each symbol's `current_symbol`, the `hops` to reach it, and the company's combined `history_days`.

    All three columns are null for a symbol whose rename chain contains a cycle.
    """
    symbol_occurrences = union_all(
        [
            with_trade_date(clean_rows(raw)).select("symbol", "trade_date"),
            _filter_renames(actions).selectExpr(
                "explode(array(symbol, new_symbol)) AS symbol"
            ),
        ]
    )
    resolved = materialize(
        symbol_occurrences.groupBy("symbol")
        .agg(F.collect_set("trade_date").alias("days"))
        .join(_resolve_current_tickers(actions), F.expr("symbol = node"), "left")
        .selectExpr(
            "symbol",
            "if(node IS NULL, symbol, end) AS current_symbol",
            "if(node IS NULL, 0, hops) AS hops",
            "days",
        )
    )
    day_counts = (
        resolved.where("current_symbol IS NOT NULL")
        .select("current_symbol", F.explode_outer("days").alias("day"))
        .groupBy("current_symbol")
        .agg(F.count_distinct("day").alias("history_days"))
    )
    return resolved.join(day_counts, "current_symbol", "left").select(
        "symbol", "current_symbol", "hops", "history_days"
    )


def build_continuous_histories(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Build one split-adjusted series of daily closes per company, keyed by its current ticker.

    If several of a company's tickers have a close on the same day, keep the one fewest hops from the current ticker.
    A symbol whose rename chain contains a cycle keeps its own series.
    """
    ticker_mapping = _resolve_current_tickers(actions)

    def map_to_current_ticker(df: DataFrame) -> DataFrame:
        return df.join(ticker_mapping, F.expr("symbol = node"), "left").withColumns(
            {
                "traded_as": F.col("symbol"),
                "symbol": F.coalesce("end", "symbol"),
                "recency": F.expr("-coalesce(hops, 0)"),
            }
        )

    deduplicated = max_row_per_key(
        map_to_current_ticker(closes), BAR_KEY, ["recency", "traded_as", "close_price"]
    )
    adjusted = with_split_factor(deduplicated, map_to_current_ticker(actions))
    return with_decimal_prices(
        adjusted.selectExpr(
            *BAR_KEY,
            "traded_as",
            "close_price",
            "factor",
            "double(close_price) / factor AS adj_close"
        )
    )
