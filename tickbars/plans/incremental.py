"""Incremental table updates whose cost scales with the new rows rather than the full history."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import date_ranges_filter, utc_date
from tickbars.models.bars import daily_ohlc
from tickbars.models.daily_prices import (
    MOVING_AVERAGE_DAYS,
    trailing_days_window,
    with_average_close,
)
from tickbars.models.ticks import (
    clean_rows,
    latest_versions,
    staged_ticks,
    with_trade_date,
)
from tickbars.operators.frames import union_all
from tickbars.operators.latest import deduplicate_prefer_new
from tickbars.schemas import BAR_KEY
from tickbars.storage.cells import CELL_COLUMN, compute_cell, in_cells
from tickbars.storage.scratch import materialize
from tickbars.storage.table import (
    FEW_PERIODS,
    DatePartitionedTable,
    MergeOnReadTable,
    Parts,
    Transform,
    Version,
    group_parts_by_period,
)


def merge_ticks(table: MergeOnReadTable, raw_df: DataFrame, **metadata) -> None:
    """Upsert raw rows into a table of staged ticks, at a cost proportional to the batch size.

    Existing and incoming versions of a tick are resolved by the standard deduplication order, so the merge is
    idempotent and batches may arrive out of order.
    """
    table.add(staged_ticks(raw_df), **metadata)


def merge_new_loads(
    table: MergeOnReadTable, raw: DataFrame, *, by_month: bool = True
) -> list[date | None]:
    """Merge unprocessed loads into the table, one commit per UTC month, and return the merged months.

    Each commit checkpoints the merged row count per ingestion date. Raw is append-only, so a higher count
    indicates new loads regardless of their timestamps, and an interrupted job resumes from the checkpoint.
    Rows with a null load timestamp are merged first, as month None. Without `by_month`, all rows go in that batch.
    """
    merged_counts = table.version().notes.get("merged_rows", {})
    ingestion_date = utc_date("_ingested_at")
    batches = defaultdict(dict)
    for day, row_count in raw.groupBy(ingestion_date).count().collect():
        if merged_counts.get(str(day)) != row_count:
            batches[day.replace(day=1) if day and by_month else None][day] = row_count
    months = sorted(batches, key=lambda month: (month is not None, month))
    for month in months:
        days = [day for day in batches[month] if day]
        batch_filter = date_ranges_filter("_ingested_at", days) & ingestion_date.isin(
            days
        )
        if None in batches[month]:
            batch_filter |= F.isnull("_ingested_at")
        merged_counts = merged_counts | {
            str(day): row_count for day, row_count in batches[month].items()
        }
        merge_ticks(table, raw.where(batch_filter), merged_rows=merged_counts)
    return months


def refresh_daily_prices(
    table: DatePartitionedTable,
    raw: DataFrame,
    changes_df: DataFrame,
    build_bars: Transform = daily_ohlc,
    **metadata,
) -> None:
    """Idempotently refresh the fact table for `changes_df`, the rows already added to or removed from `raw`.

    A revision can lower a bar's high, so affected bars are rebuilt from their raw rows. The scan is pruned by
    cell if raw has a cell column, and by date otherwise. Bars with no remaining rows are deleted.
    Moving averages are refreshed for those bars and the following six days, and only the monthly partitions
    containing those dates are rewritten. `build_bars` aggregates ticks into the table's bars.
    """
    changed_keys_df = materialize(
        with_trade_date(clean_rows(changes_df)).select(*BAR_KEY).distinct()
    )
    cells_df = changed_keys_df.groupBy("trade_date").agg(
        F.collect_set(compute_cell(*map(F.col, BAR_KEY)))
    )
    cells_by_date = dict(cells_df.collect())
    if not cells_by_date:
        return
    pruning_filter = (
        in_cells(chain(*cells_by_date.values()))
        if CELL_COLUMN in raw.columns
        else date_ranges_filter("timestamp", cells_by_date)
    )
    affected_ticks_df = with_trade_date(clean_rows(raw.where(pruning_filter))).join(
        changed_keys_df, list(BAR_KEY), "semi"
    )
    rebuilt_df = build_bars(latest_versions(affected_ticks_df))

    lookback_days = MOVING_AVERAGE_DAYS - 1
    periods_to_rewrite = table.periods_of(cells_by_date, ahead=lookback_days)
    existing_df = table.read_periods(
        periods_to_rewrite | table.periods_of(cells_by_date, behind=lookback_days)
    )
    # Changed keys act as tombstones: they override existing bars but not rebuilt ones. Averages skip their null close.
    updates_df = union_all([rebuilt_df, changed_keys_df]).withColumn(
        "is_new", F.lit(True)
    )
    bars_df = union_all([existing_df.withColumn("is_new", F.lit(False)), updates_df])
    is_affected = F.max("is_new").over(trailing_days_window())
    deduplicated_df = deduplicate_prefer_new(
        bars_df.repartition("symbol"), BAR_KEY
    ).withColumnRenamed("close_price_7d_avg", "stored_avg")
    refreshed_df = (
        with_average_close(deduplicated_df.withColumn("affected", is_affected))
        .withColumn(
            "close_price_7d_avg", F.expr("if(affected, close_price_7d_avg, stored_avg)")
        )
        .where(
            table.period_start.isin(list(periods_to_rewrite))
            & F.col("tick_count").isNotNull()
        )
        .select(*existing_df.columns)
    )
    replaced_part_names = set(map(str, periods_to_rewrite))
    unchanged_parts = {
        name: folder
        for name, folder in table.version().parts.items()
        if name not in replaced_part_names
    }
    table.commit(
        unchanged_parts
        | table.write(refreshed_df, few_periods=len(periods_to_rewrite) <= FEW_PERIODS),
        replace=True,
        **metadata,
    )


def get_changes_since(
    table: DatePartitionedTable,
    base_version: Version,
    key_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the table's rows with a `change_kind` of 'inserted', 'updated' (in `compare_columns`) or 'unchanged'.

    Only partitions rewritten since `base_version` need a row-level comparison.
    """
    current_periods = group_parts_by_period(table.version().parts)
    base_periods = group_parts_by_period(base_version.parts)
    unchanged = {
        start
        for start in current_periods
        if base_periods.get(start) == current_periods[start]
    }
    added = current_periods.keys() - base_periods.keys()
    rewritten = current_periods.keys() - unchanged - added

    def read_periods(
        parts_by_period: dict[str, Parts], period_starts: set[str]
    ) -> DataFrame:
        return table.read(
            {
                name: folder
                for start in sorted(period_starts)
                for name, folder in parts_by_period[start].items()
            }
        )

    values_sql = f"struct({', '.join(compare_columns)})"
    base_values_df = read_periods(base_periods, rewritten).selectExpr(
        *key_columns, f"{values_sql} AS old"
    )
    change_kind = F.expr(
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN old = {values_sql} THEN 'unchanged' ELSE 'updated' END"
    )
    return union_all(
        [
            read_periods(current_periods, unchanged).withColumn(
                "change_kind", F.lit("unchanged")
            ),
            read_periods(current_periods, added).withColumn(
                "change_kind", F.lit("inserted")
            ),
            read_periods(current_periods, rewritten)
            .join(base_values_df, list(key_columns), "left")
            .withColumn("change_kind", change_kind)
            .drop("old"),
        ]
    )
