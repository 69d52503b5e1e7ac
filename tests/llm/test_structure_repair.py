"""Tests for conversation structure repair. All turns are synthetic, and most are intentionally malformed."""

import random
import re
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sorted_rows, with_conflicting_columns
from tests.llm.dialogues import (
    group_by_conversation,
    reference_edits,
    reference_repair,
    make_turns_df,
)
from tickbars.llm import alignment
from tickbars.llm.alignment import find_cheapest_repair
from tickbars.llm.structure_repair import repair_conversations, with_repaired_digests


def enumerate_repairs(pattern, max_inserts):
    """Yield the cost, edit script and resulting roles of every repair with at most `max_inserts` insertions."""
    if not pattern:
        yield 0, "", ""
    steps = [(3, "I", role, pattern, max_inserts - 1) for role in "ua" if max_inserts]
    if pattern:
        letter = pattern[0]
        rest = pattern[1:]
        truncation_cost = 3 * pattern[0].isupper()
        steps.append((4, "D", "", rest, max_inserts))
        if letter != "x":
            steps.append((truncation_cost, "K", letter.lower(), rest, max_inserts))
            steps += [
                (3 + truncation_cost, "R", role, rest, max_inserts) for role in "ua"
            ]
    for cost, edit, role, *remaining in steps:
        yield from (
            (cost + suffix_cost, edit + edits, role + roles)
            for suffix_cost, edits, roles in enumerate_repairs(*remaining)
        )


def reference_cheapest_repair(pattern):
    defects = [
        "blank" if letter == "x" else "truncated" if letter.isupper() else None
        for letter in pattern
    ]
    return reference_edits(pattern.lower(), defects)


def test_short_patterns_match_exhaustive_search():
    for pattern in (
        "".join(letters)
        for length in range(4)
        for letters in product("suaoSUx", repeat=length)
    ):
        valid_repairs = (
            (cost, edits)
            for cost, edits, roles in enumerate_repairs(pattern, 2)
            if re.fullmatch("(s?(ua)+)?", roles)
        )
        assert (
            find_cheapest_repair(pattern)
            == min(valid_repairs)
            == reference_cheapest_repair(pattern)
        ), pattern


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from([*"suaoSUAOx", "ua", "uaua", "auauau"]), max_size=25))
def test_banding_and_splitting_preserve_optimal_repair(fragments):
    assert find_cheapest_repair("".join(fragments)) == reference_cheapest_repair(
        "".join(fragments)
    )


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.sampled_from([*"suaoSUAOx", "uuaa", "xxxx", "SSS"]), max_size=15),
    st.integers(1, 6),
)
def test_repair_is_independent_of_segment_length(fragments, segment_length):
    with patch.object(alignment, "STRETCH_TURNS", segment_length):
        assert find_cheapest_repair("".join(fragments)) == reference_cheapest_repair(
            "".join(fragments)
        )


@pytest.mark.parametrize(
    "pattern", ["uuaa" * 1000, "S" * 4000 + "ua"], ids=["lengths", "openings"]
)
def test_work_is_linear_in_turn_count_with_many_tied_repairs(pattern):
    with patch.object(
        alignment, "_deletion", wraps=alignment._deletion
    ) as deletion_spy:
        assert find_cheapest_repair(pattern) == reference_cheapest_repair(pattern)
    assert deletion_spy.call_count < alignment.STRETCH_TURNS * len(pattern)


def test_band_width_is_bounded_for_valid_and_single_role_conversations():
    for pattern, max_width in (("ua" * 500, 1), ("u" * 20_000, 8)):
        upper_bound = alignment._greedy_upper_bound(pattern, True)
        assert (
            max(
                map(
                    len,
                    alignment._fill_bands(
                        pattern,
                        alignment._extend_and_prune_band({0: 0}, upper_bound),
                        upper_bound,
                    ),
                )
            )
            <= max_width
        )


def assert_repair_matches_reference(turns_df, rows, conversations_df=None, turnless=()):
    repair = repair_conversations(turns_df, conversations_df)
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in (
            dict.fromkeys(turnless, ()) | group_by_conversation(rows)
        ).items()
    }
    expected_reports = [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    assert sorted_rows(with_repaired_digests(repair).collect()) == sorted_rows(
        expected_reports
    )
    expected_turns = [
        (conv_id, position, *turn)
        for conv_id, (_, turns) in expected.items()
        for position, turn in enumerate(turns)
    ]
    assert sorted_rows(
        repair.turns.select("conv_id", "turn", "role", "text").collect()
    ) == sorted_rows(expected_turns)


def test_handles_malformed_turns_nulls_and_ties(spark):
    rng = random.Random(3)
    turn_numbers = [None, -1, *range(8), 5000, 90_000]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        "Yes.",
        "No!\x0b\n",
        "Why? ",
        "cut",
        "é",
        "…",
        "a.\xa0",
        " \t\x0c",
        "",
        None,
    ]
    texts += [f"Text {i}." for i in range(20)]
    rows = [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for conv_id in range(-5, 300)
        for _ in range(rng.randrange(1, 12))
    ]
    rows += rows[:40] + [
        (None, 0, "user", "Of no conversation."),
        (400, 0, "user", "long " * 200_000 + "?"),
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS place", "2 AS piece", "3 AS cost"
    )
    assert_repair_matches_reference(
        turns_df,
        rows,
        make_turns_df(spark, [(500,), (500,), (1,), (None,)]),
        turnless=[500],
    )


def test_detects_duplicates_across_chunks_of_long_conversation(spark):
    rng = random.Random(4)
    rows = [
        (
            1,
            turn,
            ("user", "assistant")[turn % 2],
            f"Text {rng.randrange(30_000)}{rng.choice('..... ')}",
        )
        for turn in range(12_000)
        if rng.random() < 0.9
    ]
    assert_repair_matches_reference(make_turns_df(spark, rows), rows)


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [(1, 3, "assistant", "Hello."), (1, 4, "user", ""), (1, 7, "tool", "Done.")]
    rows += [(1, 2**63 - 1, "assistant", "So."), (1, -(2**63), "user", " ")]
    repair = repair_conversations(make_turns_df(spark, rows))
    assert sorted_rows(
        repair.turns.select("turn", "edit", "source_turn").collect()
    ) == [(0, "I", None), (1, "K", 3), (2, "R", 7), (3, "K", 2**63 - 1)]
    assert repair.report.first().gaps == 2**63 - 1


def test_handles_empty_input(spark):
    assert_repair_matches_reference(make_turns_df(spark, []), [])
