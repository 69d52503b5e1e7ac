"""Raw table profiling: column statistics, symbol variants and sampling for test datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickbars.functions.text import normalize_symbol
from tickbars.operators.frames import create_small_df, unpivot_structs
from tickbars.operators.totals import with_group_total, with_running_total
from tickbars.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and, if numeric, finite min and max.

    Cells are unpivoted into rows with one value column (slot) per data type, then partially aggregated
    before the shuffle. The statistics are computed from the distinct values and their counts.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_cell_struct(position: int, name: str):
        values = (
            f"{f'`{name}`' if dtype == dtypes[name] else 'NULL'} AS {slot}"
            for dtype, slot in slots.items()
        )
        return F.expr(f"struct({position} AS position, {', '.join(values)})")

    cells = unpivot_structs(
        df,
        [],
        [build_cell_struct(position, name) for position, name in enumerate(dtypes)],
    )
    numeric_exprs = [
        f"double({slot})"
        for dtype, slot in slots.items()
        if isinstance(dtype, NumericType)
    ]
    statistics = (
        cells.groupBy(*cells.columns)
        .count()
        .selectExpr(
            "position",
            "count",
            f"{' AND '.join(f'{slot} IS NULL' for slot in slots.values())} AS missing",
            f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])}) AS number",
        )
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE missing) AS null_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            F.expr(
                "min(number) FILTER (WHERE abs(number) < double('inf')) AS min_value"
            ),
            F.expr(
                "max(number) FILTER (WHERE abs(number) < double('inf')) AS max_value"
            ),
            F.expr("sum(count) FILTER (WHERE number <= 0) AS non_positive_count"),
        )
    )
    column_metadata = create_small_df(
        df.sparkSession,
        [
            (position, name, isinstance(dtype, NumericType))
            for position, (name, dtype) in enumerate(dtypes.items())
        ],
        "position int, column_name string, is_number boolean",
    )
    return column_metadata.join(statistics, "position", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "min_value",
        "max_value",
        "if(is_number, coalesce(non_positive_count, 0), NULL) AS non_positive_count",
    )


def _count_rows_by_raw_symbol(raw: DataFrame) -> DataFrame:
    """Count rows per raw symbol. Aggregating first normalizes each variant once instead of once per row."""
    grouped = raw.where("symbol IS NOT NULL").groupBy(
        F.col("symbol").alias("raw_symbol")
    )
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "symbol", normalize_symbol("raw_symbol")
    )


def summarize_symbol_variants(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each raw symbol variant with its normalized symbol and listing status."""
    variants = with_group_total(
        materialize(_count_rows_by_raw_symbol(raw)),
        ["symbol"],
        F.count("*").alias("spellings"),
    )
    return variants.join(
        listings.selectExpr("symbol", "true AS listed"), "symbol", "left"
    ).selectExpr(
        "raw_symbol",
        "symbol",
        "row_count",
        "spellings",
        "CASE WHEN symbol = '' THEN 'blank' WHEN listed THEN 'listed' ELSE 'unlisted' END AS status",
    )


def sample_symbols(raw: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return each normalized symbol with its `raw_rows` count and a `chosen` flag marking the sample.

    Selects the given fraction of symbols, rounded up, with the lowest hashes. The sample is therefore
    deterministic, exact in size and largely stable when symbols are added or removed.
    """
    symbols = materialize(
        _count_rows_by_raw_symbol(raw)
        .groupBy("symbol")
        .agg(F.sum("row_count").alias("raw_rows"))
        .withColumn("lot", F.xxhash64("symbol"))
    )
    sample_size = symbols.selectExpr(f"ceil(count(*) * {fraction})").scalar()
    ranked = with_running_total(
        symbols, "place", "1", ["lot", "symbol"], section=F.shiftright("lot", 48)
    )
    return materialize(
        ranked.select(
            "symbol", "raw_rows", (F.col("place") <= sample_size).alias("chosen")
        )
    )


def filter_to_sampled_symbols(raw: DataFrame, selection: DataFrame) -> DataFrame:
    """Return all raw rows for the sampled symbols, unchanged, so their bars match the full dataset's."""
    sampled_symbols = selection.where("chosen").selectExpr("symbol AS chosen_symbol")
    return raw.join(
        sampled_symbols, normalize_symbol() == F.col("chosen_symbol"), "semi"
    )


def describe_sample(selection: DataFrame, sample: DataFrame) -> DataFrame:
    """Add `sample_rows`, each symbol's row count in the stored sample, to the symbol selection."""
    sample_counts = (
        _count_rows_by_raw_symbol(sample)
        .groupBy("symbol")
        .agg(F.sum("row_count").alias("sample_rows"))
    )
    return selection.join(sample_counts, "symbol", "left").fillna({"sample_rows": 0})
