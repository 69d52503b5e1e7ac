"""Test helpers and pure-Python reference implementations for the conversation operators. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# Role transitions allowed in a valid conversation; None is the start state.
ALLOWED_NEXT_ROLES = {None: "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def make_turns_df(spark, rows, partitions=3):
    """Create a DataFrame from (conv_id, turn, role, text) rows."""
    records = [dict(zip(TURNS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURNS)).repartition(
        partitions
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def reference_trie(conversations):
    """Build a nested-dict trie from lists of (role, text) turns and return one row per node."""
    if not conversations:
        return []
    root = {
        "depth": 0,
        "parent": None,
        "text": "",
        "members": [],
        "ends": [],
        "children": {},
    }
    nodes = [root]
    for conv_id in sorted(conversations):
        node = root
        node["members"].append(conv_id)
        for depth, (role, text) in enumerate(conversations[conv_id], 1):
            if (role, text) not in node["children"]:
                nodes.append(
                    {
                        "depth": depth,
                        "parent": node,
                        "text": text,
                        "members": [],
                        "ends": [],
                        "children": {},
                    }
                )
                node["children"][role, text] = nodes[-1]
            node = node["children"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    for node in reversed(nodes):
        children = node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(node["members"]) - 1) * len(node["text"].encode()) + sum(
            child["saved"] for child in children
        )
    return [
        (
            node["members"][0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
            len(node["members"]),
            len(node["children"]),
            node["leaves"],
            node["saved"],
            sha256(",".join(map(str, node["ends"]))),
        )
        for node in nodes
    ]


def reference_faults(turns):
    """Return the first fault (blank, duplicate or truncated) of each (role, text) turn, or None if it is valid."""
    seen, faults = set(), []
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append(
            "blank" if not last_char else "duplicate" if (role, text) in seen else None
        )
        if not faults[-1] and last_char not in ".!?":
            faults[-1] = "truncated"
        seen.add((role, text))
    return faults


def reference_edits(roles, faults):
    """Return the cost and edit script of the cheapest repair, trying every edit in every grammar state."""
    best = {None: (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for role, fault in reversed(list(zip(roles, faults))):
        candidates = {
            state: [(4 + cost, "D" + edits)] for state, (cost, edits) in best.items()
        }
        for state, next_roles in (
            ALLOWED_NEXT_ROLES.items() if fault not in ("blank", "duplicate") else ()
        ):
            for next_role in next_roles:
                cost, edits = (
                    best[next_role][0] + 3 * (fault == "truncated"),
                    best[next_role][1],
                )
                candidates[state] += [(cost, "K" + edits)] * (role[:1] == next_role) + [
                    (cost + 3, "R" + edits)
                ] * (next_role != "s")
        best = {
            state: min(state_candidates)
            for state, state_candidates in candidates.items()
        }
        for state in [*ALLOWED_NEXT_ROLES] * 3:
            cost, edits = best[ALLOWED_NEXT_ROLES[state][-1]]
            best[state] = min(best[state], (cost + 3, "I" + edits))
    return best[None]


def reference_repair(rows):
    """Repair one conversation of (turn, role, text) rows and return its report and repaired (role, text) turns."""
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    turns = [row[1:] for row in rows]
    faults = reference_faults(turns)
    roles = [role for role, _ in turns]
    cost, edits = reference_edits(roles, faults)
    remaining_turns, repaired = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(remaining_turns)
        if edit != "D":
            expected_role = ROLES[
                "a" if repaired and repaired[-1][0][0] == "u" else "u"
            ]
            repaired.append((role if edit == "K" else expected_role, text))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[:1] + second[:1] not in ("su", "ua", "au")
        for first, second in pairwise(roles)
    )
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edits,
        digest,
    ), repaired
