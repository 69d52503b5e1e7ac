"""Minimum-cost edits that make a sequence of roles alternate, using banded Wagner-Fischer alignment.

A pattern has one letter per turn: `s`, `u` or `a` for its role or `o` for any other, in upper case if the text is
truncated, or `x` if the turn must be deleted. The grammar `(s?(ua)+)?` has one target string of each length except 1.
The turns are aligned to every feasible length, and the edit scripts traced back from the cheapest ones are compared.

Apart from a leading `s`, every target is a suffix of all longer ones. The DP table is therefore filled backwards:
the table for each length is a subtable of the next, so one pass covers them all. Only Ukkonen's band of each row is
computed: the cells whose cost does not exceed the upper bound given by an already known repair.

When many lengths tie on cost, as when each role always has two turns in a row, the bands would widen with every row.
However, earlier turns depend only on whether the rest of a target is empty, odd or even. The table is therefore filled
in chunks, after each of which the edit scripts are compared and one length of each kind is retained. This preserves
optimality and keeps time and memory linear in the number of turns.
"""

import math
import re
from collections import defaultdict
from typing import NamedTuple

REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3

STRETCH_TURNS = 32

# Target kinds, each identified by its shortest length. OPENED is for targets that start with `s`.
EMPTY, ODD, EVEN, OPENED = 0, 1, 2, 3

# Within six valid alternating turns, two insertions at the ends achieve anything that other edits could. Every optimal
# repair therefore keeps the middle two, and the segments on either side can be aligned independently.
_SEGMENT_BOUNDARY = re.compile(r"(?<=aua)(?=uau)")

# Maps each number of remaining target letters to the cost of aligning a suffix of the pattern with them.
Band = dict[int, int]


class Ending(NamedTuple):
    """A repair of the pattern suffix that starts at a chunk. Ordered by cost, then by full edit script.

    `edits` covers this chunk only, and `rank` is the sort position of the script of `rest` among its alternatives.
    """

    cost: int
    edits: str
    rank: int
    rest: "Ending | None"


def find_cheapest_repair(pattern: str) -> tuple[int, str]:
    """Return the minimum repair cost and its edit script, breaking ties by ASCII order.

    An edit script has one letter per edit: `K` keeps a turn, `R` reassigns it to the expected role, `D` deletes it,
    and `I` inserts an empty turn with the expected role.
    """
    repairs = [
        _align(segment, opens=not index)
        for index, segment in enumerate(_SEGMENT_BOUNDARY.split(pattern))
    ]
    return sum(map(_min_turn_cost, pattern)) + sum(
        cost for cost, _ in repairs
    ), "".join(edits for _, edits in repairs)


def _min_turn_cost(letter: str) -> int:
    """Return a turn's unavoidable cost. The DP table excludes it, which keeps the bands narrow."""
    return DELETE if letter == "x" else TRUNCATED * letter.isupper()


def _deletion(letter: str) -> int:
    return DELETE - _min_turn_cost(letter)


def _substitution_cost(letter: str, remaining: int) -> float:
    """Return the cost of aligning a turn with the first of the last `remaining` letters of `...uaua`."""
    if letter == "x" or not remaining:
        return math.inf
    return 0 if letter.lower() == "ua"[remaining % 2] else REROLE


def _greedy_upper_bound(pattern: str, opens: bool) -> int:
    """Return the cost of a greedy repair that inserts before an out-of-order `u` or `a` and reassigns other roles."""
    roles = pattern.lower().replace("x", "")
    cost, expected = 0, "u"
    for role in roles[1:] if opens and len(roles) > 1 and roles[0] == "s" else roles:
        if role in "ua" and role != expected:
            cost += INSERT
        else:
            cost = cost + REROLE * (role != expected)
            expected = "a" if expected == "u" else "u"
    return cost + INSERT * (expected == "a")


def _fill_bands(pattern: str, last: Band, upper_bound: int) -> list[Band]:
    """Return the band for each position in the pattern, followed by `last`, the band for its end."""
    bands = [last]
    for letter in reversed(pattern):
        next_band, deletion_cost = bands[-1], _deletion(letter)
        row = {remaining: cost + deletion_cost for remaining, cost in next_band.items()}
        for remaining, cost in next_band.items():
            match_cost = cost + _substitution_cost(letter, remaining + 1)
            row[remaining + 1] = min(match_cost, row.get(remaining + 1, math.inf))
        bands.append(_extend_and_prune_band(row, upper_bound))
    return bands[::-1]


def _extend_and_prune_band(row: Band, upper_bound: int) -> Band:
    """Extend a row with insertions, and prune the cells that cannot lie on an optimal path.

    A row's cheapest cell can follow any prefix with two insertions, so it tightens the upper bound for that row.
    """
    if not row:
        return {}
    max_cost = min(upper_bound, min(row.values()) + 2 * INSERT)
    band, cost = {}, math.inf
    for remaining in range(min(row), max(row) + 3):
        cost = min(cost + INSERT, row.get(remaining, math.inf))
        if cost <= max_cost:
            band[remaining] = cost
    return band


def _length_kind(length: int) -> int:
    return ODD if length % 2 else EVEN if length else EMPTY


def _feasible_targets(
    pattern: str, bands: list[Band], opens: bool
) -> dict[int, list[tuple[int, int, int]]]:
    """Group the targets within the bands by kind, as (cost, start of the alternating part, its length)."""
    targets = defaultdict(list)
    prefix_deletion_cost = 0
    for length, cost in bands[0].items():
        targets[_length_kind(length)].append((cost, 0, length))
    for position, letter in enumerate(pattern if opens else "", 1):
        for length, cost in bands[position].items() if letter in "sS" else ():
            if _length_kind(length) == EVEN:
                targets[OPENED].append((prefix_deletion_cost + cost, position, length))
        prefix_deletion_cost += _deletion(letter)
    return targets


def _traceback(
    pattern: str, bands: list[Band], place: int, remaining: int
) -> tuple[str, int]:
    """Return the lexicographically smallest optimal edit script for one target, and the kind of the next ending.

    At each cell, takes the first edit that stays on an optimal path.
    """
    edits = ["D" * (place - 1) + "K"] if place else []
    while place < len(pattern):
        letter = pattern[place]
        cost = bands[place][remaining]
        if bands[place + 1].get(remaining) == cost - _deletion(letter):
            edit = "D"
        elif bands[place].get(remaining - 1) == cost - INSERT:
            edit = "I"
        else:
            edit = "R" if _substitution_cost(letter, remaining) else "K"
        edits.append(edit)
        place = place + (edit != "I")
        remaining = remaining - (edit != "D")
    return "".join(edits), remaining


def _best_endings(
    chunk: str, next_endings: dict[int, Ending], upper_bound: int, opens: bool
) -> dict[int, Ending]:
    """Return the best ending of each kind that starts at this chunk, given those that start after it."""
    bands = _fill_bands(
        chunk,
        {kind: ending.cost for kind, ending in next_endings.items() if kind != OPENED},
        upper_bound,
    )
    ranked_kinds = sorted(
        next_endings,
        key=lambda kind: (next_endings[kind].edits, next_endings[kind].rank),
    )

    def make_ending(cost: int, edits: str, next_kind: int) -> Ending:
        return Ending(
            cost, edits, ranked_kinds.index(next_kind), next_endings[next_kind]
        )

    best = {}
    for kind, targets in _feasible_targets(chunk, bands, opens).items():
        min_cost = min(targets)[0]
        best[kind] = min(
            make_ending(cost, *_traceback(chunk, bands, *cell))
            for cost, *cell in targets
            if cost == min_cost
        )
    if OPENED in next_endings:
        all_deleted = make_ending(
            next_endings[OPENED].cost + sum(map(_deletion, chunk)),
            "D" * len(chunk),
            OPENED,
        )
        best[OPENED] = min(all_deleted, best.get(OPENED, all_deleted))
    return best


def _align(pattern: str, opens: bool) -> tuple[int, str]:
    upper_bound = _greedy_upper_bound(pattern, opens)
    endings = {
        length: Ending(length * INSERT, "I" * length, 0, None)
        for length in (EMPTY, ODD, EVEN)
    }
    for start in reversed(range(0, len(pattern), STRETCH_TURNS)):
        endings = _best_endings(
            pattern[start : start + STRETCH_TURNS], endings, upper_bound, opens
        )
    best = current = min(ending for kind, ending in endings.items() if kind != ODD)
    edit_script = []
    while current:
        edit_script.append(current.edits)
        current = current.rest
    return best.cost, "".join(edit_script)
