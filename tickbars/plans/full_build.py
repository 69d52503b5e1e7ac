"""Build bars from the entire raw table, shuffling its rows only once.

Deduplicating by symbol and timestamp spreads a bar's ticks across all partitions, so as the partition count grows,
the bar aggregation reshuffles nearly every tick. Partitioning by symbol and trade date avoids that second shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.models.bars import daily_ohlc
from tickbars.models.ticks import (
    clean_rows,
    latest_versions,
    latest_versions_by_day,
    with_trade_date,
)
from tickbars.schemas import BAR_KEY
from tickbars.storage.table import Transform

# Maximum rows per symbol and trade date sent to a single task. The driver collects at most one key per this many rows.
SKEW_THRESHOLD_ROWS = 1_000_000


def build_all_bars(
    raw_df: DataFrame,
    build_bars: Transform = daily_ohlc,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply `build_bars` to the latest version of each tick. Eagerly counts rows per symbol and date to detect skew.

    Skewed keys, those with more than `crowded_rows` rows, are spread across all tasks, with duplicates reduced
    before the shuffle. Both paths produce the same bars.
    """
    cleaned_df = with_trade_date(clean_rows(raw_df))
    key_columns = list(BAR_KEY)
    skewed_keys = (
        cleaned_df.groupBy(key_columns)
        .count()
        .where(f"count > {crowded_rows}")
        .select(key_columns)
        .toArrow()
    )
    if not skewed_keys.num_rows:
        return build_bars(latest_versions_by_day(cleaned_df))
    skewed_keys_df = F.broadcast(raw_df.sparkSession.createDataFrame(skewed_keys))
    non_skewed_bars_df = build_bars(
        latest_versions_by_day(cleaned_df.join(skewed_keys_df, key_columns, "anti"))
    )
    return non_skewed_bars_df.unionByName(
        build_bars(
            latest_versions(cleaned_df.join(skewed_keys_df, key_columns, "semi"))
        )
    )
