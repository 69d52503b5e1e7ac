"""A content-addressed archive of WARC records.

The `payloads` table stores deduplicated payloads keyed by SHA-256, and `records` stores each record's raw header
with its payload digest. Joining them restores the original records byte for byte. Digests are verified in both
directions: writes fail on a hash collision, and reads fail on a checksum mismatch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.frames import releasing_shuffles, salted_join, stored
from tickbars.llm.warc import header_field

PAYLOADS_SCHEMA = "digest string, payload binary"
RECORDS_SCHEMA = "head binary, digest string"


def write_archive(records: DataFrame, path: str) -> None:
    """Write records (`head`, `payload`) to a new directory. Evaluates `records` twice.

    Nulls are treated as empty bytes, and payloads are never truncated. Duplicate records are all kept and share one
    payload. Other columns are ignored, and empty input produces an empty archive. The `records` table is written last,
    so an archive that has it is complete.
    """
    spark = records.sparkSession
    head, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "payload")
    )
    hashed = records.select(head, payload).withColumn("digest", F.sha2("payload", 256))
    with releasing_shuffles(spark):
        # Deduplicate on the payload bytes, so that a hash collision shows up as a duplicate digest.
        hashed.select("digest", "payload").distinct().write.parquet(
            f"{path}/payloads", compression="zstd"
        )
        if (
            not _read_table(spark, path, "payloads")
            .groupBy("digest")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            raise ValueError("Two different payloads have the same SHA-256.")
        hashed.select("head", "digest").write.parquet(
            f"{path}/records", compression="zstd"
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records (`head`, `payload`) back as written. A missing or corrupt payload fails the job.

    To limit skew, records with an empty payload (including all revisits) bypass the join, and hot digests are salted.
    """
    digest_matches = F.sha2("payload", 256) == F.col("digest")
    integrity_error = F.raise_error(
        F.concat(F.lit("The archive has lost the payload "), "digest")
    )
    records = _read_table(spark, path, "records")
    is_empty = F.col("digest") == F.sha2(F.lit(b""), 256)
    joined = salted_join(
        records.where(~is_empty),
        _read_table(spark, path, "payloads"),
        ["digest"],
        "head",
        "left",
    )
    verified = joined.select(
        "head",
        F.when(digest_matches, F.col("payload"))
        .otherwise(integrity_error)
        .alias("payload"),
    )
    return verified.union(records.where(is_empty).select("head", F.lit(b"")))


def describe_archived_pages(records: DataFrame) -> DataFrame:
    """Return the header metadata, full payload size and payload SHA-1 of each response and revisit record.

    A revisit takes its size and digest from the payload of the response it refers to; both are null if that is missing.
    """
    metadata = stored(
        records.select(
            header_field("WARC-Page-ID").cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    payload_cols = ("payload_bytes", "payload_digest")
    responses = metadata.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_cols)
    resolved = salted_join(
        revisits, stored(originals.distinct()), ["original_id"], "record_id", "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", "record_id"
    )


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(
        {"payloads": PAYLOADS_SCHEMA, "records": RECORDS_SCHEMA}[name]
    ).parquet(f"{path}/{name}")
