"""Detect structural faults in conversations and repair them into alternating turns.

Spark orders the turns, flags faults and encodes each conversation as a pattern with one character per turn. Only the
patterns are aggregated and aligned. The edits are then joined back to the texts, so no task has to hold the full text
of a conversation in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.alignment import find_cheapest_repair
from tickbars.llm.arrays import counts_to_offsets, get_string_buffers, expand_counts
from tickbars.llm.conversations import (
    EMPTY_SHA256,
    CHUNK_KEY,
    content_digest,
    chunk_turns,
    ordered_sha256,
    with_turn_position,
)
from tickbars.llm.frames import stored

FAULT_TYPES = ("blank", "duplicate", "truncated")

# Patterns are pre-aggregated in chunks of this many turns before the per-conversation aggregation.
TURNS_PER_CHUNK = 4096


class RepairResult(NamedTuple):
    """A `report` with one row per conversation, and the repaired `turns`.

    In the report, `gaps` counts missing turn numbers. Each faulty turn is counted under its first matching fault:
    `blank`, `duplicate` (same role and text as an earlier turn) or `truncated` (does not end in `.`, `!` or `?`).
    `illegal` counts role transitions other than system-user, user-assistant and assistant-user. `cost` and `audit`
    come from `find_cheapest_repair`. Each repaired turn has its `conv_id`, a new zero-based `turn`, `role`, `text`,
    the `edit` that produced it, and its `source_turn` in the input.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> RepairResult:
    """Repair each conversation to an optional system turn followed by user-assistant pairs, or to no turns at all.

    Roles are identified by their first letter. Turns are sorted by turn number, nulls first, with ties broken by role
    and text; repeated rows count as duplicates. A null role or text is treated as empty, and rows with a null `conv_id`
    are dropped. Conversations in `conv_ids` that have no turns are reported with zero counts and an empty audit. Long
    texts and conversations are processed in full. Other columns are ignored, and empty input returns no rows.
    """
    chunked_turns = chunk_turns(turns)
    flagged_turns = stored(_with_faults(chunked_turns))
    patterns = _build_role_patterns(flagged_turns)
    align_udf = F.arrow_udf(_align_patterns, "cost long, audit string")
    report = stored(
        patterns.withColumn("best", align_udf("pattern")).select(
            *patterns.drop("pattern").columns, "best.*"
        )
    )
    repaired_turns = _apply_edits(report, flagged_turns, chunked_turns)
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        report = report.join(distinct_ids, "conv_id", "full").fillna(0).fillna("")
    return RepairResult(report, repaired_turns)


def with_repaired_digests(result: RepairResult) -> DataFrame:
    """Return the report with `repaired_sha256`, the digest of the repaired turns as `role:text` lines."""
    digests = ordered_sha256(
        result.turns, "conv_id", "turn", F.expr("role || ':' || text"), "\n"
    )
    renamed = digests.withColumnRenamed("sha256", "repaired_sha256")
    return result.report.join(renamed, "conv_id", "left").fillna(
        {"repaired_sha256": EMPTY_SHA256}
    )


def _with_faults(chunked_turns: DataFrame) -> DataFrame:
    """Return each turn's position (`place`), role `initial`, `content` digest and first matching `fault`, if any."""
    positioned = with_turn_position(chunked_turns, ["turn", "role", "text"]).select(
        *CHUNK_KEY,
        "turn",
        "place",
        F.expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"),
        content_digest().alias("content"),
        # The last byte is enough to detect the three punctuation marks, and reading it avoids scanning the text.
        F.expr(
            r"substring(binary(trim(TRAILING ' \t\n\u000b\u000c\r' FROM text)), -1) AS ending"
        ),
    )
    # Only the first occurrence in each chunk is compared across chunks, so heavily repeated turns do not cause skew.
    is_chunk_duplicate = (
        F.row_number().over(Window.partitionBy(*CHUNK_KEY, "content").orderBy("place"))
        > 1
    )
    is_cross_chunk_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "content", "salt").orderBy("place")
        )
        > 1
    )
    fault = (
        F.when(F.length("ending") == 0, "blank")
        .when(F.isnotnull("salt") | is_cross_chunk_duplicate, "duplicate")
        .when(F.expr("string(ending) NOT IN ('.', '!', '?')"), "truncated")
    )
    previous_number = F.lag("turn").over(Window.partitionBy(CHUNK_KEY).orderBy("place"))
    is_new_number = ~previous_number.eqNullSafe(F.col("turn"))
    salted = positioned.withColumns(
        {
            "new_number": is_new_number,
            "salt": F.when(is_chunk_duplicate, F.col("place")),
        }
    )
    return salted.select(
        "conv_id",
        "turn",
        "place",
        "new_number",
        "initial",
        "content",
        fault.alias("fault"),
    )


def _concat_in_order(order_col: str, value_sql: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order_col}, {value_sql} AS letters))).letters, '')"
    )


def _build_role_patterns(flagged_turns: DataFrame) -> DataFrame:
    """Compute each conversation's fault counts and the role `pattern` used for alignment."""
    symbol_sql = "CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE 'x' END"
    chunk_stats = flagged_turns.groupBy(
        "conv_id", F.expr(f"place div {TURNS_PER_CHUNK} AS run")
    ).agg(
        _concat_in_order("place", symbol_sql).alias("pattern"),
        _concat_in_order("place", "initial").alias("initials"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.count_if("new_number").alias("numbers"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
    )
    # The difference between two 64-bit integers can overflow, so cap the count at the maximum bigint.
    gaps_sql = f"bigint(least(coalesce(cast(max(last) AS decimal(20)) - min(first) + 1 - sum(numbers), 0), {2**63 - 1}))"
    illegal_transition_regex = F.lit("s(?=[^u])|u(?=[^a])|a(?=[^u])|o(?=.)")
    return chunk_stats.groupBy("conv_id").agg(
        F.expr(gaps_sql).alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
        F.regexp_count(_concat_in_order("run", "initials"), illegal_transition_regex)
        .cast("long")
        .alias("illegal"),
        _concat_in_order("run", "pattern").alias("pattern"),
    )


def _align_patterns(patterns: pa.Array) -> pa.Array:
    """Align each distinct pattern only once, since most patterns are shared by many conversations."""
    encoded = patterns.dictionary_encode()
    repairs = [
        find_cheapest_repair(pattern) for pattern in encoded.dictionary.to_pylist()
    ]
    return pa.array(
        repairs, pa.struct({"cost": pa.int64(), "audit": pa.string()})
    ).take(encoded.indices)


def _expand_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per repaired turn with its `edit`, its source position and whether a user turn is expected."""
    for batch in batches:
        edits, offsets = get_string_buffers(batch["audit"])
        row_indices, keep_mask = expand_counts(np.diff(offsets))[0], edits != ord("D")
        input_offsets = counts_to_offsets(edits != ord("I"))
        output_offsets = counts_to_offsets(keep_mask)
        columns = {
            "conv_id": batch["conv_id"].to_numpy()[row_indices],
            "place": input_offsets[1:] - input_offsets[offsets[row_indices]],
            "turn": output_offsets[:-1] - output_offsets[offsets[row_indices]],
            "edit": edits.astype(np.int32),
            "user_due": (output_offsets[offsets[row_indices + 1]] - output_offsets[:-1])
            % 2
            == 0,
        }
        yield pa.record_batch(
            {name: values[keep_mask] for name, values in columns.items()}
        )


def _apply_edits(
    report: DataFrame, flagged_turns: DataFrame, chunked_turns: DataFrame
) -> DataFrame:
    schema = "conv_id long, place long, turn long, edit int, user_due boolean"
    edits = (
        report.select("conv_id", "audit")
        .mapInArrow(_expand_edits, schema)
        .withColumn("edit", F.char("edit"))
    )
    source_turns = flagged_turns.selectExpr(
        "conv_id", "place", "turn AS source_turn", "content"
    )
    # Retained turns are unique within a conversation, so the digest is a safe join key. Insertions join the prior turn.
    texts = chunked_turns.select(
        "conv_id", content_digest().alias("content"), "role", "text"
    )
    return (
        edits.join(source_turns, ["conv_id", "place"], "left")
        .join(
            texts.dropDuplicates(["conv_id", "content"]), ["conv_id", "content"], "left"
        )
        .selectExpr(
            "conv_id",
            "turn",
            "CASE WHEN edit = 'K' THEN role WHEN user_due THEN 'user' ELSE 'assistant' END AS role",
            "if(edit = 'I', '', text) AS text",
            "edit",
            "if(edit = 'I', NULL, source_turn) AS source_turn",
        )
    )
