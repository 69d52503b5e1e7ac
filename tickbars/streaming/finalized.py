"""Daily bars that are written once, after their day is finalized."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_from_date,
    timestamp_literal,
    utc_midnight,
    shift_timestamp,
    utc_date,
)
from tickbars.models.bars import aggregate_daily_bars
from tickbars.models.ticks import (
    clean_rows,
    current_ticks,
    with_decimal_prices,
    with_trade_date,
)
from tickbars.storage.table import AppendTable
from tickbars.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(hours=72)


def _is_before_day(day: date) -> Column:
    return F.col("timestamp") < timestamp_literal(utc_midnight(day))


class FinalizedBars(StreamJob):
    """Finalizes each day `allowed_lateness` after it ends and routes later arrivals to the `late` table.

    Progress is tracked by the latest ingestion time seen, so raw rows should arrive in ingestion order.
    Spark's watermark is unsuitable: it drops late rows silently and applies per batch rather than per row.
    Only rows for open days are retained, so the state does not grow with the age of the stream.
    """

    input_schema = schemas.RAW_TICKS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, root)
        self.lateness = allowed_lateness
        self.pending = AppendTable(spark, f"{self.root}/pending", schemas.RAW_TICKS)
        self.late = AppendTable(spark, f"{self.root}/late", schemas.RAW_TICKS)
        self.bars = AppendTable(spark, f"{self.root}/bars", schemas.DAILY_BARS)

    def growing_tables(self) -> list[AppendTable]:
        return [self.pending, self.late, self.bars]

    def first_open_day(self) -> date:
        """Return the earliest day that has not been finalized."""
        return date.fromisoformat(
            self.pending.version().notes.get("first_open_day", str(date.min))
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        # `pending` is committed last, so a batch retried before that commit sees the same state as before.
        if self.pending.version().notes.get("last_batch") == batch_name:
            return
        dated_df = batch_df.withColumn("day", utc_date("timestamp"))
        exceeds_lateness = F.col("_ingested_at") > timestamp_from_date(
            "day", DAY + self.lateness
        )
        is_late = F.coalesce(
            exceeds_lateness | _is_before_day(self.first_open_day()), F.lit(False)
        )
        self.late.append(dated_df.where(is_late).drop("day"), batch_name)

        on_time_df = dated_df.where(~is_late).drop("day")
        max_ingested_df = batch_df.select(F.max("_ingested_at").alias("now"))
        cutoff_df = max_ingested_df.select(
            shift_timestamp("now", -self.lateness - MICROSECOND).alias("horizon")
        )
        (cutoff,) = cutoff_df.select(utc_date("horizon")).first()
        if cutoff and cutoff > self.first_open_day():
            self._close(
                self.pending.read().unionByName(on_time_df),
                cutoff,
                last_batch=batch_name,
            )
        else:
            self.pending.append(on_time_df, last_batch=batch_name)

    def _close(self, df: DataFrame, cutoff: date, **metadata: str) -> None:
        """Write bars for the days before `cutoff` and keep only the remaining rows in `pending`."""
        self.bars.append(
            with_decimal_prices(
                aggregate_daily_bars(current_ticks(df.where(_is_before_day(cutoff))))
            ),
            f"before-{cutoff}",
        )
        self.pending.replace(
            df.where(~_is_before_day(cutoff)), first_open_day=str(cutoff), **metadata
        )

    def close_days_before(self, cutoff: date = date.max) -> None:
        """Finalize open days before `cutoff`. Defaults to all days, for use after the stream has ended."""
        if cutoff > self.first_open_day():
            self._close(self.pending.read(), cutoff)

    def bars_with_late_rows(self) -> DataFrame:
        """Return the finalized bars with a `late_rows` count of the rows that arrived too late for each."""
        late_df = with_trade_date(clean_rows(self.late.read()))
        late_counts_df = late_df.groupBy(*schemas.BAR_KEY).agg(
            F.count("*").alias("late_rows")
        )
        return (
            self.bars.read()
            .join(late_counts_df, list(schemas.BAR_KEY), "left")
            .fillna({"late_rows": 0})
        )
