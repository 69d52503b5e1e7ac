"""Dataset readers. A dataset is a directory with one Parquet file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas

TABLE_SCHEMAS = {
    "raw_ticks": schemas.RAW_TICKS,
    "landing_lines": schemas.LANDING_LINES,
    "api_responses": schemas.API_RESPONSES,
    "listings": schemas.LISTINGS,
    "market_calendar": schemas.MARKET_CALENDAR,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "vendor_splits": schemas.VENDOR_SPLITS,
    "tick_reviews": schemas.TICK_REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tick table: one row per tick received, before cleaning and deduplication."""
    return read_table(spark, data_dir, "raw_ticks")
