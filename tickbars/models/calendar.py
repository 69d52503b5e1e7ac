"""Market calendar helpers. The calendar has one row per date, so it is safe to broadcast at any tick volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.models.ticks import with_trade_date


def trading_days(calendar: DataFrame) -> DataFrame:
    """Return the `trade_date` of every trading session."""
    return calendar.where("session_open IS NOT NULL").selectExpr(
        "cal_date AS trade_date"
    )


def with_phase(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each tick's `trade_date`, that day's session open and close, and the tick's market `phase`."""
    phase = F.expr("""
        CASE
            WHEN session_open IS NULL OR session_close IS NULL THEN 'closed'
            WHEN tick_at < session_open THEN 'pre'
            WHEN tick_at < session_close THEN 'regular'
            ELSE 'post'
        END""")
    sessions = F.broadcast(calendar.withColumnRenamed("cal_date", "trade_date"))
    return (
        with_trade_date(ticks)
        .join(sessions, "trade_date", "left")
        .withColumn("phase", phase)
    )


def filter_regular_session(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter ticks to regular trading hours, keeping the columns added by `with_phase`."""
    return with_phase(ticks, calendar).where("phase = 'regular'")
