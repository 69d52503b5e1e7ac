"""Streaming jobs that monitor raw ticks for sharp price moves and data quality issues."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.prices import (
    as_decimal,
    growth_rate,
    sign_of_sum_sql,
    round_to_nine_decimals,
)
from tickbars.functions.text import normalize_symbol
from tickbars.functions.times import (
    interval_start,
    date_ranges_filter,
    shift_timestamp,
    utc_date,
)
from tickbars.models.ticks import drop_null_keys
from tickbars.storage.scratch import materialize
from tickbars.storage.table import DatePartitionedTable, AppendTable
from tickbars.streaming.job import StreamJob

_PRICE_RANGE_SCHEMA = (
    "symbol string, slice_start timestamp, low_close double, high_close double"
)
_ALERTS_SCHEMA = f"symbol string, window_start timestamp, low_close {schemas.PRICE_TYPE}, high_close {schemas.PRICE_TYPE}"
_METRICS_SCHEMA = (
    "_source_file string, row_count bigint, null_keys bigint, bad_closes bigint, "
    "inverted_ticks bigint, newest_tick_at timestamp"
)


def _aggregate_price_range(
    df: DataFrame, start_col: str, *extra_aggs: Column
) -> DataFrame:
    range_aggs = F.min("low_close").alias("low_close"), F.max("high_close").alias(
        "high_close"
    )
    return df.groupBy("symbol", start_col).agg(*range_aggs, *extra_aggs)


class PriceAlerts(StreamJob):
    """Alerts when a symbol's max close in a sliding window exceeds its min by at least `threshold_pct` percent.

    Windows advance by `slide` and span `num_slices` slices of that duration. Each batch stores its
    min and max close per slice and re-evaluates the affected windows. An alert's range can widen,
    but alerts are never retracted, so superseded tick versions also count.
    """

    input_schema = schemas.RAW_TICKS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold_pct: int = 5,
        slide: timedelta = timedelta(minutes=5),
        num_slices: int = 3,
    ):
        super().__init__(spark, root)
        self.percent = threshold_pct
        self.step = slide
        self.slices = num_slices
        self.extremes = AppendTable(spark, f"{self.root}/extremes", _PRICE_RANGE_SCHEMA)
        self.stored = DatePartitionedTable(
            spark,
            f"{self.root}/alerts",
            _ALERTS_SCHEMA,
            utc_date("window_start"),
            "month",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        closes_df = drop_null_keys(stream_df).select(
            normalize_symbol().alias("symbol"),
            interval_start("timestamp", self.step).alias("slice_start"),
            round_to_nine_decimals("close").alias("low_close"),
        )
        return closes_df.where(
            "low_close > 0 AND low_close < double('inf')"
        ).selectExpr("*", "low_close AS high_close")

    def growing_tables(self) -> list[AppendTable]:
        return [self.extremes]

    def _touched_windows(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the min and max close of every window that contains a slice from `new_df`."""
        days = [
            day
            for (day,) in new_df.select(utc_date("slice_start")).distinct().collect()
        ]
        nearby_df = existing_df.where(
            date_ranges_filter("slice_start", days, margin=self.step * self.slices)
        )
        slices_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            nearby_df.withColumn("is_new", F.lit(False))
        )
        window_starts = F.array(
            *(
                shift_timestamp("slice_start", -self.step * offset)
                for offset in range(self.slices)
            )
        )
        windowed_df = slices_df.withColumn("window_start", F.explode(window_starts))
        return _aggregate_price_range(
            windowed_df, "window_start", F.max("is_new").alias("is_new")
        ).where("is_new")

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df = self.extremes.append(
            _aggregate_price_range(batch_df, "slice_start"), batch_name
        )
        previous_parts = {
            name: path
            for name, path in self.extremes.version().parts.items()
            if name != batch_name
        }
        approx_predicate = f"high_close > low_close * {1 + self.percent / 101}d"
        exact_predicate = (
            sign_of_sum_sql((100, "high_close"), (-100 - self.percent, "low_close"))
            + " >= 0"
        )
        alerts_df = (
            self._touched_windows(new_df, self.extremes.read(previous_parts))
            .where(f"if({approx_predicate}, {exact_predicate}, false)")
            .select(
                "symbol",
                "window_start",
                *(
                    as_decimal(column).alias(column)
                    for column in ("low_close", "high_close")
                ),
            )
        )
        self.stored.merge(
            materialize(alerts_df),
            lambda old, new: _aggregate_price_range(
                old.unionByName(new), "window_start"
            ),
        )

    def alerts(self) -> DataFrame:
        """Return one row per symbol and triggered window, with the relative price change in `move`."""
        return self.stored.read().withColumn(
            "move", growth_rate("high_close", "low_close")
        )


class LoadMonitor(StreamJob):
    """Maintains running counts of invalid rows per source file in `metrics`.

    The state is one row per file, small enough for Spark's state store and complete output mode.
    """

    input_schema = schemas.RAW_TICKS
    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.metrics = AppendTable(spark, f"{self.root}/metrics", _METRICS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("_source_file").agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(symbol IS NULL OR timestamp IS NULL) AS null_keys"),
            F.expr(
                "count_if(close IS NULL OR isnan(close) OR close <= 0) AS bad_closes"
            ),
            F.count_if(
                round_to_nine_decimals("high") < round_to_nine_decimals("low")
            ).alias("inverted_ticks"),
            F.expr("max(timestamp) AS newest_tick_at"),
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self.metrics.replace(batch_df)
