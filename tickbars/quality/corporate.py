"""Validate ticks against corporate reference data: listings and stock splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.models.closes import symbol_date_window
from tickbars.models.splits import with_split_factor
from tickbars.models.ticks import clean_rows, with_trade_date
from tickbars.operators.medians import array_median
from tickbars.operators.totals import with_group_total
from tickbars.schemas import BAR_KEY
from tickbars.storage.scratch import materialize

# Minimum close price ratio that suggests a split, and the number of closes on each side used to confirm it.
MIN_JUMP, REACH = 1.4, 3


def find_listing_violations(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize violating raw rows by symbol and kind: 'unlisted', 'before_listing' or 'after_delisting'."""
    violation_kind = F.expr("""
        CASE
            WHEN listed IS NULL THEN 'unlisted'
            WHEN trade_date < listed_on THEN 'before_listing'
            WHEN trade_date >= delisted_on THEN 'after_delisting'
        END""")
    return (
        with_trade_date(clean_rows(raw))
        .groupBy(*BAR_KEY)
        .count()
        .join(
            listings.selectExpr("symbol", "listed_on", "delisted_on", "true AS listed"),
            "symbol",
            "left",
        )
        .withColumn("kind", violation_kind)
        .where("kind IS NOT NULL")
        .groupBy("symbol", "kind")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("count").alias("raw_rows"),
        )
    )


def _find_persistent_jumps(
    closes: DataFrame, price: Column, min_jump: float, radius: int
) -> DataFrame:
    """Find the days on which `price` persistently falls or rises by a factor of at least `min_jump`.

    To exclude bad ticks, the jump must also show in `lasting`, the before/after median ratio over `radius` closes.
    """
    lookback = symbol_date_window().rowsBetween(-radius, -1)
    lookahead = symbol_date_window().rowsBetween(0, radius - 1)
    return (
        closes.withColumns(
            {
                "jump": F.lag(price).over(symbol_date_window()) / price,
                "before": F.sort_array(F.collect_list(price).over(lookback)),
                "after": F.sort_array(F.collect_list(price).over(lookahead)),
            }
        )
        .where(f"size(before) = {radius} AND size(after) = {radius}")
        .withColumn("lasting", array_median("before") / array_median("after"))
        .where(
            f"least(jump, lasting) >= {min_jump}d OR greatest(jump, lasting) * {min_jump}d <= 1"
        )
    )


def find_split_discrepancies(
    closes: DataFrame,
    actions: DataFrame,
    listings: DataFrame,
    min_jump: float = MIN_JUMP,
    radius: int = REACH,
) -> DataFrame:
    """Find the days on which the split-adjusted close persistently rises or falls by a factor of at least `min_jump`.

    Each jump is classified as an 'unrecorded' split, or as 'misrecorded' if a split is recorded for that day.
    A symbol that is not `listed` is more likely a catch-all for other symbols' ticks than a real company.
    """
    recorded_ratio = F.lag("factor").over(symbol_date_window()) / F.col("factor")
    adjusted = with_split_factor(closes, actions).withColumn(
        "recorded_ratio", recorded_ratio
    )
    jumps = _find_persistent_jumps(
        adjusted,
        F.col("close_price").cast("double") / F.col("factor"),
        min_jump,
        radius,
    )
    return jumps.join(
        listings.selectExpr("symbol", "true AS listed"), "symbol", "left"
    ).selectExpr(
        *BAR_KEY,
        "if(recorded_ratio = 1, 'unrecorded', 'misrecorded') AS kind",
        "recorded_ratio",
        "recorded_ratio * lasting AS observed_ratio",
        "coalesce(listed, false) AS listed",
    )


def to_corporate_actions(register: DataFrame) -> DataFrame:
    """Convert a vendor's split register to the corporate actions schema."""
    return register.selectExpr(
        "entry_id AS action_id", "symbol", "'split' AS kind", "ex_date", "ratio"
    )


def audit_split_register(
    closes: DataFrame, register: DataFrame, tolerance: float = 1.2, max_days: int = 10
) -> DataFrame:
    """Validate each split register entry against the prices, adding a `verdict` and the observed date and ratio.

    An entry is 'superseded' if a later one has the same symbol and date, and 'no_ratio' if its ratio is invalid. Others
    are compared with the nearest persistent jump within `max_days` and marked 'confirmed', 'wrong_date', 'inverted' or
    'wrong_ratio'. Ratios match if within a factor of `tolerance`. Without such a jump, an entry is 'not_seen', or
    'unverifiable' if its ratio is too close to 1 to detect or there are too few closes on either side of its date.
    """
    daily_closes = closes.withColumn(
        "previous_date", F.lag("trade_date").over(symbol_date_window())
    )
    jump_struct = F.expr("struct(trade_date, previous_date, lasting)")
    daily_closes = materialize(daily_closes.join(register, "symbol", "semi"))
    # The collected arrays stay small because a symbol has at most one close and one jump per day.
    jumps = _find_persistent_jumps(
        daily_closes, F.col("close_price").cast("double"), MIN_JUMP, REACH
    )
    history = daily_closes.groupBy("symbol").agg(
        F.collect_list("trade_date").alias("dates")
    )
    history = history.join(
        jumps.groupBy("symbol").agg(F.collect_list(jump_struct).alias("jumps")),
        "symbol",
        "left",
    )

    nearest_jump = f"""array_min(transform(
        filter(jumps, each -> abs(datediff(each.trade_date, ex_date)) <= {max_days}),
        each -> struct(abs(datediff(each.trade_date, ex_date)) AS distance, each AS jump))).jump"""
    closes_before = "size(filter(dates, day -> day < ex_date))"
    is_detectable = f"{closes_before} BETWEEN {REACH} AND size(dates) - {REACH} AND abs(ln(ratio)) >= ln({MIN_JUMP}d)"
    verdict = f"""
        CASE
            WHEN entry_id < latest_id THEN 'superseded'
            WHEN NOT coalesce(ratio > 0 AND ratio < double('inf'), false) THEN 'no_ratio'
            WHEN seen IS NULL THEN if({is_detectable}, 'not_seen', 'unverifiable')
            WHEN abs(ln(ratio / seen.lasting)) <= ln({tolerance}d)
                THEN if(ex_date > seen.previous_date AND ex_date <= seen.trade_date, 'confirmed', 'wrong_date')
            WHEN abs(ln(ratio * seen.lasting)) <= ln({tolerance}d) THEN 'inverted'
            ELSE 'wrong_ratio'
        END"""
    return (
        with_group_total(
            register, ["symbol", "ex_date"], F.max("entry_id").alias("latest_id")
        )
        .join(history, "symbol", "left")
        .withColumn("seen", F.expr(nearest_jump))
        .selectExpr(
            *register.columns,
            f"{verdict} AS verdict",
            "seen.trade_date AS observed_date",
            "seen.lasting AS observed_ratio",
        )
    )
