"""Queries that run the corpus operators on a dataset's tables with production settings.

A dataset is a directory containing `documents`, `labels`, `benchmark` and `pages`, each a Parquet file or directory.
Output files and archives are written to the shared scratch directory and read back from there.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.additive_model import AdditiveModel
from tickbars.llm.archive import describe_archived_pages, read_archive, write_archive
from tickbars.llm.common_lines import drop_common_lines
from tickbars.llm.decontamination import find_contamination
from tickbars.llm.frames import stored, split_words
from tickbars.llm.license_templates import standard_templates
from tickbars.llm.licenses import scan_licenses
from tickbars.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from tickbars.llm.near_duplicates import cluster_near_duplicates
from tickbars.llm.quality_classifier import fit_quality_model, score_quality
from tickbars.llm.quality_rules import evaluate_quality
from tickbars.llm.repeated_spans import remove_repeated_spans
from tickbars.llm.sharding import assign_shards, text_size
from tickbars.llm.token_files import read_token_files, write_token_files
from tickbars.llm.warc import build_page_records
from tickbars.sources.dataset import table_path
from tickbars.storage.scratch import create_scratch_path

SHARDS = 16
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixConfig(budget=1.5, epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using the schema it was written with."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether `doc_id` is in the holdout set, the third of ids excluded from classifier training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def quality_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> AdditiveModel:
    """Fit the quality classifier on the dataset's labels, excluding the holdout set."""
    return fit_quality_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that also occur in an earlier document, and summarise the result per document."""
    deduped_df = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    text_sha256 = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        text_sha256.alias("kept_sha256"),
        "removed_spans",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    sharded_df = assign_shards(
        stored(sizes_df), SHARDS, size=F.col("size"), group=F.col("content")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = create_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        END_ID,
    )
    return read_token_files(spark, output_dir, id_bytes=4).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document and their positions."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), standard_templates(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a data mix of 1.5x the corpus size, capped at two epochs."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS), MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "starts"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, rule votes and label model prediction."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))[0]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, and whether it is in the holdout set."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(docs_df, quality_model(spark, docs_df, data_dir))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then read the archive back and summarise each page."""
    output_dir = create_scratch_path(spark, "archive")
    write_archive(
        build_page_records(read_corpus_table(spark, data_dir, "pages")), output_dir
    )
    return describe_archived_pages(read_archive(spark, output_dir))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and summarise the result per document."""
    cleaned_df = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
