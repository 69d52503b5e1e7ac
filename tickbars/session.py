"""Spark session setup and the two settings that the jobs require."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session that may have been started elsewhere."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression costs more than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs run the same plans for every date and batch. With per-stream class loaders and the default
        # 100-entry codegen cache, Spark would recompile them each time.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("tickbars").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
