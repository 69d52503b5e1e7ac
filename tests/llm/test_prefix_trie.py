"""Tests for the conversation prefix trie. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_rows, with_conflicting_columns
from tests.llm.dialogues import group_by_conversation, reference_trie, make_turns_df
from tickbars.llm import prefix_trie
from tickbars.llm.prefix_trie import build_prefix_trie, with_end_digests, with_texts

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def collect_trie_nodes(trie):
    return sorted_rows(with_end_digests(trie).select(*COLUMNS).collect())


def expected_trie_nodes(rows, turnless=()):
    conversations = {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    return sorted_rows(reference_trie(dict.fromkeys(turnless, ()) | conversations))


def make_branching_conversations(seed, count, max_turns):
    """Generate conversations that each branch from an earlier one, with sparse IDs and turn numbers."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.randrange(max_turns)]
        suffix_range = range(rng.randrange(max_turns - len(prefix) + 1))
        conversations.append(
            prefix + [(rng.choice("ua"), rng.choice(["ä", "bb"])) for _ in suffix_range]
        )
    return [
        (9001 * (i - 9), 1500 * position, *turn)
        for i, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(("height", "longest"), [(2, 9), (3, 27), (32, 33)])
def test_totals_match_reference_trie_at_any_band_height(spark, height, longest):
    rows = make_branching_conversations(height, 120, longest)
    assert collect_trie_nodes(
        build_prefix_trie(make_turns_df(spark, rows), band_height=height)
    ) == expected_trie_nodes(rows)


def test_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "x" * 300_000),
        (1, 0, "user", "x" * 300_000),
        (2, -5, "", ""),
    ]
    rows += [
        (2, 7, "user", "x" * 300_000),
        (3, 1, "us", "er"),
        (4, 1, "u", "ser"),
        (5, 1, "b", "t"),
        (5, 1, "a", "t"),
    ]
    rows += [(None, 0, "user", "of no conversation")]
    conversations_df = make_turns_df(spark, [(0,), (0,), (2,), (None,)])
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS depth", "2 AS piece", "3 AS node"
    )
    assert collect_trie_nodes(
        build_prefix_trie(turns_df, conversations_df)
    ) == expected_trie_nodes(rows, turnless=[0])


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rows = [
        *make_branching_conversations(5, 40, 12),
        (1, None, None, None),
        (1, 3, "b", "y"),
        (1, 3, "a", "z"),
        (1, 3, "a", "z"),
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows))
    trie = build_prefix_trie(turns_df)
    nodes = {bytes(row.node): row for row in with_texts(trie.nodes, turns_df).collect()}

    def get_path(node_id):
        node = nodes[bytes(node_id)]
        return [*get_path(node.parent), (node.role, node.text)] if node.depth else []

    reconstructed = {end.conv_id: get_path(end.node) for end in trie.ends.collect()}
    assert reconstructed == {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    (root,) = (node for node in nodes.values() if node.text is None)
    stored_bytes = sum(len(node.text.encode()) for node in nodes.values() if node.depth)
    assert stored_bytes + root.saved_tokens == sum(
        len((text or "").encode()) for *_, text in rows
    )


def test_handles_empty_input(spark):
    empty_df = make_turns_df(spark, [])
    assert collect_trie_nodes(build_prefix_trie(empty_df)) == []
    assert collect_trie_nodes(
        build_prefix_trie(empty_df, make_turns_df(spark, [(7,)]))
    ) == expected_trie_nodes([], turnless=[7])


def test_deep_conversation_has_bounded_iterations_and_lineage_size(spark, monkeypatch):
    rows = [
        (conv_id, turn, "user", f"t{min(turn, 9000 * conv_id)}")
        for conv_id in (1, 2)
        for turn in range(20_000)
    ]
    rows += [(conv_id, 0, "user", "t0") for conv_id in range(3, 20_000)]
    max_lineage_sizes = []
    original_roll_up = prefix_trie._roll_up

    def spy_roll_up(nodes_df, *args):
        max_lineage_sizes.append(nodes_df.agg(F.max(F.size("lineage"))).first()[0])
        return original_roll_up(nodes_df, *args)

    monkeypatch.setattr(prefix_trie, "_roll_up", spy_roll_up)
    assert collect_trie_nodes(
        build_prefix_trie(make_turns_df(spark, rows))
    ) == expected_trie_nodes(rows)
    assert max_lineage_sizes == [32, 32, 19]


def test_supports_custom_token_count_and_nodes_reference_source_turn(spark):
    rows = [
        (conv_id, 5 * conv_id, "user", "three short words") for conv_id in (1, 2, 3)
    ]
    nodes_df = build_prefix_trie(
        make_turns_df(spark, rows), tokens=F.size(F.split("text", " "))
    ).nodes
    actual = nodes_df.select(
        "depth", "conv_id", "turn", "role", "saved_tokens"
    ).collect()
    assert sorted_rows(actual) == [(0, 1, None, None, 6), (1, 1, 5, "user", 6)]
