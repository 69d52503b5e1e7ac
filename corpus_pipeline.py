"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage's output is materialized before the next stage reads it, so losing an executor recomputes at most
part of one stage. See each stage's operator for how it handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm.decontamination import drop_contaminated
from tickbars.llm.frames import stored
from tickbars.llm.mixing import assign_cyclic_weights, mix_documents
from tickbars.llm.near_duplicates import drop_near_duplicates
from tickbars.llm.quality_classifier import drop_low_quality
from tickbars.llm.queries import (
    MIX,
    SHARDS,
    SOURCE_WEIGHTS,
    quality_model,
    read_corpus_table,
)
from tickbars.llm.sharding import assign_shards, write_shards, written_order
from tickbars.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the dataset's labels. Keep all if there are no labels."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the dataset's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. Documents appear at most twice; those with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns. Slots follow the mix order."""
    return assign_shards(docs, SHARDS, order=written_order(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a dataset and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.dataset), args.output)


if __name__ == "__main__":
    main()
