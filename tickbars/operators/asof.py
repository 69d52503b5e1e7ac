"""As-of join of ticks to a single quote series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import MINUTE, interval_start, to_micros, micros_between
from tickbars.operators.frames import union_all
from tickbars.operators.latest import max_row_per_key
from tickbars.storage.scratch import materialize


def with_prevailing_quote(
    ticks: DataFrame, quotes: DataFrame, max_age: timedelta
) -> DataFrame:
    """Join each tick to the latest quote (`quote_at`, `quote`) at or before its `tick_at`.

    Both columns are null if that quote is older than `max_age`. The quote is looked up once per
    distinct timestamp, in one-minute window partitions, and joined back, so neither a hot timestamp
    nor a dense quote series ends up in a single task. Reads both inputs twice.
    """
    quotes = quotes.withColumn("_minute", interval_start("quote_at", MINUTE))
    minute_offsets = F.expr(f"explode(sequence(1L, {-(-max_age // MINUTE) + 1}L))")
    carried_quotes = (
        max_row_per_key(quotes, ["_minute"], ["quote_at", "quote"])
        .withColumn("_step", minute_offsets)
        .withColumn(
            "_minute",
            F.expr(
                f"timestamp_micros(unix_micros(_minute) + _step * {to_micros(MINUTE)})"
            ),
        )
        .drop("_step")
    )
    tick_times = (
        ticks.select("tick_at")
        .distinct()
        .withColumn("_minute", interval_start("tick_at", MINUTE))
    )

    # A quote sorts before a tick with the same timestamp because its tick_at is null.
    running_window = (
        Window.partitionBy("_minute")
        .orderBy(F.coalesce("quote_at", "tick_at"), "tick_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_quote = F.last(
        F.expr("if(quote_at IS NULL, NULL, struct(quote_at, quote))"), True
    ).over(running_window)
    matches = (
        union_all([quotes, carried_quotes, tick_times])
        .select("tick_at", latest_quote.alias("_match"))
        .select("tick_at", "_match.*")
        .where(micros_between("quote_at", "tick_at") <= to_micros(max_age))
    )
    return ticks.join(materialize(matches), "tick_at", "left").select(
        *ticks.columns, "quote_at", "quote"
    )
