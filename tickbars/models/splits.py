"""Cumulative adjustment factors for stock splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_split_factor(daily: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Add `factor`, the product of the symbol's split ratios with an ex-date after `trade_date`.

    Valid splits are deduplicated by symbol and ex-date, keeping the highest `action_id`.
    """
    splits = (
        corporate_actions.where(
            "kind = 'split' AND ratio > 0 AND ratio < double('inf')"
        )
        .groupBy("symbol", "ex_date")
        .agg(F.max_by("ratio", "action_id").alias("ratio"))
        .groupBy("symbol")
        .agg(F.expr("sort_array(collect_list(struct(ex_date, ratio))) AS splits"))
    )
    factor_sql = "aggregate(splits, 1d, (product, split) -> if(split.ex_date > trade_date, product * split.ratio, product))"
    return (
        daily.join(splits, "symbol", "left")
        .withColumn("factor", F.expr(f"coalesce({factor_sql}, 1d)"))
        .drop("splits")
    )
