"""Landing-to-raw load audits: freshness, row counts, reconciliation, schema drift and late arrivals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.json_values import json_type, with_json_values
from tickbars.functions.text import has_text
from tickbars.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    timestamp_from_date,
    interval_start,
    to_micros,
    micros_between,
    utc_midnight,
    shift_timestamp,
    utc_date,
)
from tickbars.models.ticks import clean_rows, with_trade_date
from tickbars.operators.frames import (
    evaluate_once,
    create_small_df,
    repartition_if_small,
    union_all,
)
from tickbars.operators.totals import with_running_total
from tickbars.schemas import LINEAGE_COLUMNS, RAW_COLUMNS, TICK_KEY
from tickbars.sources.landing import source_file
from tickbars.storage.scratch import materialize

# The daily check runs at 06:00 UTC. A late load is a warning; a missed day is an error.
CHECK_TIME = timedelta(hours=6)
WARN_AFTER = timedelta(hours=26)
ERROR_AFTER = timedelta(hours=48)


def check_daily_freshness(
    raw: DataFrame,
    days: DataFrame,
    check_time: timedelta = CHECK_TIME,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Report the latest load's age at `check_time` on each `cal_date`; the status is 'error' if none exists.

    Loads are first grouped by their next check date, so the window scans only one load row per day.
    """
    daily_loads = (
        raw.where("_ingested_at IS NOT NULL")
        .withColumn(
            "due", shift_timestamp("_ingested_at", DAY - check_time - MICROSECOND)
        )
        .groupBy(utc_date("due").alias("cal_date"))
        .agg(F.max("_ingested_at").alias("loaded_at"))
    )
    return (
        union_all([daily_loads, days.selectExpr("cal_date", "true AS checked")])
        .withColumn(
            "max_loaded_at", F.max("loaded_at").over(Window.orderBy("cal_date"))
        )
        .where("checked")
        .withColumn("as_of", timestamp_from_date("cal_date", check_time))
        .withColumn("age", micros_between("max_loaded_at", "as_of"))
        .selectExpr(
            "as_of",
            "max_loaded_at",
            "age div 1000000 AS age_seconds",
            f"""CASE
                    WHEN age IS NULL OR age > {to_micros(error_after)} THEN 'error'
                    WHEN age > {to_micros(warn_after)} THEN 'warn'
                    ELSE 'pass'
                END AS status""",
        )
    )


def check_freshness_at(
    raw: DataFrame, as_of: datetime, **thresholds: timedelta
) -> DataFrame:
    """Run `check_daily_freshness` for a single timestamp. `as_of` must be timezone-aware."""
    day = create_small_df(raw.sparkSession, [(as_of.date(),)], "cal_date date")
    return check_daily_freshness(
        raw, day, as_of - utc_midnight(as_of.date()), **thresholds
    )


def count_rows_by_load(raw: DataFrame) -> DataFrame:
    """Return each load's row count, cumulative table row count and sequence number within its source file."""
    loads = materialize(
        raw.groupBy(*LINEAGE_COLUMNS).agg(
            F.count("*").alias("rows_loaded"),
            F.min("timestamp").alias("first_tick_at"),
            F.max("timestamp").alias("last_tick_at"),
        )
    )
    hour = interval_start("_ingested_at", HOUR)
    load_totals = with_running_total(
        loads, "table_rows", "rows_loaded", LINEAGE_COLUMNS, hour
    )
    numbered_loads = with_running_total(
        load_totals, "load_number", "1", ["_ingested_at"], hour, key=["_source_file"]
    )
    return numbered_loads.selectExpr(
        *LINEAGE_COLUMNS,
        "rows_loaded",
        "table_rows",
        "int(load_number) AS load_number",
        "first_tick_at",
        "last_tick_at",
    )


def reconcile_loads(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile landed line counts with per-load row counts for every source file in landing or raw."""
    landing_counts = lines.groupBy("dt").agg(
        F.count_if(has_text("line")).alias("lines")
    )
    raw_counts = (
        raw.where("_source_file IS NOT NULL")
        .groupBy(*LINEAGE_COLUMNS)
        .count()
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("loads"),
            F.min("count").alias("smallest"),
            F.max("count").alias("largest"),
        )
    )
    return (
        landing_counts.withColumn("source_file", source_file())
        .join(raw_counts, "source_file", "full")
        .selectExpr(
            "source_file",
            "coalesce(lines, 0) AS landed_lines",
            "coalesce(rows, 0) AS raw_rows",
            "coalesce(loads, 0) AS loads",
            """CASE
                    WHEN lines IS NULL THEN 'not_landed'
                    WHEN rows IS NULL THEN 'not_loaded'
                    WHEN smallest <> lines OR largest <> lines THEN 'mismatch'
                    WHEN loads > 1 THEN 'reloaded'
                    ELSE 'ok'
                END AS status""",
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count each (field, JSON type) pair per run date and report when it was first seen."""
    parsed = with_json_values(
        repartition_if_small(lines), "line", fields=("", "map<string, variant>")
    )
    objects = parsed.select("dt", evaluate_once(F.col("fields")).alias("fields")).where(
        "fields IS NOT NULL"
    )
    # Count each line once, using its first field or the null row emitted for an empty object.
    field_counts = materialize(
        objects.select(
            "dt", F.posexplode_outer("fields").alias("position", "field", "value")
        )
        .groupBy("dt", "field", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(coalesce(position, 0) = 0) AS lines"),
        )
    )
    return (
        field_counts.where("field IS NOT NULL")
        .join(
            field_counts.groupBy("dt").agg(F.sum("lines").alias("object_lines")), "dt"
        )
        .select(
            "dt",
            "field",
            "json_type",
            "line_count",
            F.expr("line_count / object_lines AS share"),
            F.col("field").isin(*RAW_COLUMNS).alias("known"),
            F.min("dt")
            .over(Window.partitionBy("field", "json_type"))
            .alias("first_seen"),
        )
    )


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Compute the distribution of ticks' first-arrival delays, in days after the scheduled next-morning load."""
    first_arrivals = (
        clean_rows(raw)
        .where("_ingested_at IS NOT NULL")
        .groupBy(*TICK_KEY)
        .agg(F.min("_ingested_at").alias("arrived"))
    )
    delays_by_symbol = (
        with_trade_date(first_arrivals)
        .groupBy(
            "symbol",
            "trade_date",
            (F.date_diff(utc_date("arrived"), "trade_date") - 1).alias("days_late"),
        )
        .count()
        .groupBy("days_late", "symbol")
        .agg(F.sum("count").alias("ticks"), F.count("*").alias("bars"))
    )
    return (
        delays_by_symbol.groupBy("days_late")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("symbols"),
            F.sum("bars").alias("bars"),
        )
        .selectExpr(
            "*",
            "sum(ticks) OVER (ORDER BY days_late) / sum(ticks) OVER () AS cumulative_share",
        )
    )
