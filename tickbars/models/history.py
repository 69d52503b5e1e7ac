"""History models over the append-only raw table: tick versions, point-in-time snapshots and bar lineage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import as_decimal
from tickbars.functions.times import timestamp_from_date
from tickbars.models.ticks import (
    VERSION_ORDER,
    clean_rows,
    with_decimal_prices,
    with_trade_date,
)
from tickbars.operators.latest import max_struct
from tickbars.operators.ranking import rank_descending
from tickbars.schemas import BAR_KEY, STAGED_COLUMNS, TICK_KEY, TICK_VALUE_COLUMNS

# A trade date is first reported at noon the next day, after the morning load.
FIRST_REPORT_DELAY = timedelta(hours=36)


def is_loaded_by(cutoff: datetime | Column) -> Column:
    """Check whether a row was ingested by `cutoff`. Legacy rows with no ingestion time always count as loaded."""
    return F.coalesce(F.col("_ingested_at") <= cutoff, F.lit(True))


def snapshot_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the raw table. Models built on it reproduce their state at `as_of`."""
    return raw.where(F.col("_ingested_at").isNull() | (F.col("_ingested_at") <= as_of))


def tick_versions(raw: DataFrame) -> DataFrame:
    """Return every tick version with its `version_rank` (latest first) and type of change from the previous one."""
    values_unchanged = " AND ".join(
        f"{name} <=> below.{name}" for name in TICK_VALUE_COLUMNS
    )
    ranked = rank_descending(clean_rows(raw), TICK_KEY, VERSION_ORDER).selectExpr(
        *STAGED_COLUMNS,
        "rank AS version_rank",
        f"CASE WHEN below IS NULL THEN 'first' WHEN {values_unchanged} THEN 'repeat' ELSE 'revision' END AS change_kind",
        "above._ingested_at AS superseded_at",
    )
    return with_decimal_prices(ranked)


def _bar_measures(version_col: str) -> Column:
    """Aggregate an OHLCV struct over the ticks whose `version_col` struct is not null."""
    tick_time = f"if({version_col} IS NULL, NULL, tick_at)"
    return F.expr(f"""
        struct(
            min_by({version_col}.open_price, {tick_time}) AS open, max({version_col}.high_price) AS high,
            min({version_col}.low_price) AS low, max_by({version_col}.close_price, {tick_time}) AS close,
            sum({version_col}.volume) AS volume
        )""")


def bar_restatements(
    raw: DataFrame, report_delay: timedelta = FIRST_REPORT_DELAY
) -> DataFrame:
    """Return bars that arrived after their trade date's first report ('late') or changed since ('revised').

    The reported and latest versions of each tick come from one aggregation, so raw is read and shuffled once.
    """
    is_on_time = is_loaded_by(timestamp_from_date("trade_date", report_delay))
    versions = (
        with_trade_date(clean_rows(raw))
        .withColumn("version", F.struct(*VERSION_ORDER))
        .groupBy(*TICK_KEY)
        .agg(
            F.max(F.when(is_on_time, F.col("version"))).alias("reported"),
            F.max("version").alias("newest"),
        )
    )
    return (
        with_trade_date(versions)
        .groupBy(*BAR_KEY)
        .agg(
            _bar_measures("reported").alias("first"),
            _bar_measures("newest").alias("final"),
            F.count("reported").alias("on_time"),
        )
        .where("on_time = 0 OR first <> final")
        .select(
            *BAR_KEY,
            F.expr("if(on_time = 0, 'late', 'revised') AS kind"),
            as_decimal("first.close").alias("first_close"),
            as_decimal("final.close").alias("final_close"),
            F.col("first.volume").alias("first_volume"),
            F.col("final.volume").alias("final_volume"),
        )
    )


def latest_ticks_with_version_count(
    raw: DataFrame, order: tuple[str, ...] = VERSION_ORDER
) -> DataFrame:
    """Return the `order` columns of each tick's latest version, with the version count in `versions`."""
    ticks = (
        clean_rows(raw)
        .groupBy(*TICK_KEY)
        .agg(max_struct(order).alias("winner"), F.count("*").alias("versions"))
    )
    return ticks.select(*TICK_KEY, "winner.*", "versions")


def bar_lineage(raw: DataFrame) -> DataFrame:
    """Return each bar's source files and the number of rows dropped by deduplication."""
    return (
        with_trade_date(latest_ticks_with_version_count(raw, order=VERSION_ORDER[:2]))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("min_by(_source_file, tick_at) AS open_file"),
            F.expr("max_by(_source_file, tick_at) AS close_file"),
            F.expr("sort_array(collect_set(_source_file)) AS source_files"),
            F.expr("max(_ingested_at) AS last_loaded_at"),
            F.expr("count(*) AS tick_count"),
            F.expr("count_if(_source_file IS NULL) AS untraced_ticks"),
            F.expr("sum(versions - 1) AS discarded_rows"),
        )
    )
