"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the source's
cumulative word count up to and including it, divided by the source's weight. Scheduling documents by finish
time keeps every prefix of the mix at the target weights, and the mix stops when the budget is reached. Once a
source is exhausted, its share is redistributed to the remaining sources in proportion to their weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.frames import (
    with_global_position,
    row_fingerprint,
    stored,
    unpack_row,
    pack_row,
    with_running_sum,
    split_words,
)

# Rows sampled more often than this are split into chunks of about this many copies, to spread them across tasks.
COPIES_PER_CHUNK = 1000


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `budget` as a multiple of the corpus word count, max `epochs` per source, and shuffle `seed`."""

    budget: float = 1.0
    epochs: int = 1
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_global_position(
        stored(docs.select("source").distinct()), [F.col("source").asc_nulls_last()]
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return sources.select(
        "source",
        F.get(weight_array, (F.col("position") % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def plan_mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target`, `taken` and `starts`.

    `starts` holds the row's word offsets in the mix, one per epoch in which it is sampled, and `taken` is the total
    number of words it contributes. Targets split the budget by weight, capped at `epochs` times the source size.
    Documents are never split, so a source can miss its target by about one document. The result is deterministic.

    `weights` has `source` and `weight` columns, and duplicate entries are summed. Sources without a positive weight
    are not sampled, and null is treated as a regular source. Null and empty texts have no words and are never
    sampled. Rows with null or duplicate IDs are scheduled normally, and long texts are not truncated. Other
    columns do not affect the order, and empty input yields no rows.
    """
    entries, sources, schedule = _schedule_documents(docs, weights, config)
    start_offsets = schedule.groupBy("entry").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    return (
        entries.join(sources.drop("weight"), "queue")
        .join(start_offsets, "entry", "left")
        .withColumn("starts", F.coalesce("starts", F.array()))
        .select(
            "fingerprint.doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("starts")).alias("taken"),
            "starts",
        )
    )


def mix_documents(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by `plan_mix`, unchanged, repeated once per sample and sorted in schedule order.

    Identical rows are deduplicated before the join, then replicated in chunks that are spread across tasks.
    """
    entries, _, schedule = _schedule_documents(docs, weights, config)
    samples = stored(schedule.join(entries, "entry").select("fingerprint", "start"))
    chunk_counts = samples.groupBy("fingerprint").agg(
        F.ceil(F.count("*") / COPIES_PER_CHUNK).alias("runs")
    )
    hot_keys = stored(chunk_counts.where("runs > 1"))
    chunks = stored(
        samples.join(hot_keys, "fingerprint", "left")
        .groupBy("fingerprint", F.pmod(F.xxhash64("start"), "runs").alias("run"))
        .agg(F.collect_list("start").alias("starts"))
    )
    # Plain numeric keys let the deduplication and the join share a single shuffle of the texts.
    join_keys = {
        "name": F.xxhash64("fingerprint.doc_id"),
        "content": F.col("fingerprint.content"),
    }
    packed_docs = docs.select(
        pack_row(docs), row_fingerprint(docs).alias("fingerprint")
    ).withColumns(join_keys)
    sampled_docs = (
        packed_docs.select("row", *join_keys)
        .dropDuplicates([*join_keys])
        .join(chunks.withColumns(join_keys), [*join_keys])
    )
    # Pin the partition count, because the copies are small in the shuffle but large afterwards.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not hot_keys.isEmpty():
        sampled_docs = sampled_docs.repartition(num_partitions, *join_keys, "run")
    exploded = sampled_docs.select("row", F.explode("starts").alias("start"))
    return unpack_row(
        exploded.repartitionByRange(num_partitions, "start").sortWithinPartitions(
            "start"
        )
    )


def _schedule_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows keyed by `entry`, the sources keyed by `queue`, and each scheduled entry's `start` offset."""
    if config.epochs < 1 or config.budget < 0:
        raise ValueError(
            "A mix needs at least one epoch, and a budget that is not negative."
        )
    entries = stored(
        docs.select(
            F.monotonically_increasing_id().alias("entry"),
            row_fingerprint(docs).alias("fingerprint"),
            F.struct("source").alias("queue"),
            F.size(split_words(F.col("text"))).cast("long").alias("size"),
        )
    )
    source_weights = weights.groupBy(F.struct("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stored(
        source_sizes.join(
            source_weights.where("weight > 0 AND NOT isnan(weight)"), "queue", "left"
        ).fillna(0.0, "weight")
    )
    word_budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    shuffled = (
        entries.where("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(config.epochs))))
        .withColumn(
            "draw",
            F.xxhash64(F.lit(config.seed), "epoch", "fingerprint.doc_id", "size"),
        )
    )
    # `entry` breaks ties between identical rows, so any number of them can spread across the running sum's partitions.
    order_cols = ["epoch", "draw", "fingerprint", "entry"]
    queued = with_running_sum(
        shuffled, "queue_words", "size", order_cols, key="queue"
    ).join(sources.where("weight > 0"), "queue")
    finish_times = stored(
        queued.select(
            "entry",
            "queue",
            "size",
            (F.col("queue_words") / F.col("weight")).alias("finish"),
        )
    )
    schedule = with_running_sum(finish_times, "end", "size", ["finish", "queue"]).where(
        F.col("end") <= word_budget
    )
    return (
        entries,
        _with_targets(sources, word_budget, config.epochs),
        schedule.selectExpr("entry", "`end` - size AS start"),
    )


def _with_targets(sources: DataFrame, word_budget: float, epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until the budget is allocated."""
    weight = F.col("weight")
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * epochs).otherwise(0)
    level = 0.0
    while True:
        is_exhausted = capacity <= weight * level
        exhausted_words, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (word_budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * level)
            )
        level = next_level
