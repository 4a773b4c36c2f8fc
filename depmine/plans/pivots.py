"""Share shuffles between candidates.

A pivot is a shuffle key of one or two columns. Shuffling on it co-locates the rows of each group for every left-hand
side (LHS) that contains it, so a few pivots cover all candidates.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence

from depmine.plans.candidates import Dependency

# Limit on the lookahead candidates added to a pass beyond those requested.
LOOKAHEAD_LIMIT = 5_000

# The columns used to hash-partition rows.
Key = tuple[str, ...]


def assign_pivots(
    candidates: Sequence[Dependency],
    suitable: Callable[[tuple[str, ...]], Sequence[Key]],
) -> dict[Key, list[Dependency]]:
    """Group candidates by pivot, greedily choosing the key that is `suitable` for the most unassigned LHS sets."""
    keys_by_lhs = {
        lhs: suitable(lhs)
        for lhs in sorted({candidate.lhs for candidate in candidates})
    }
    assigned = {}
    while keys_by_lhs:
        [(pivot, _)] = Counter(
            key for keys in keys_by_lhs.values() for key in keys
        ).most_common(1)
        assigned[pivot] = [
            candidate
            for candidate in candidates
            if pivot in keys_by_lhs.get(candidate.lhs, ())
        ]
        keys_by_lhs = {
            lhs: keys for lhs, keys in keys_by_lhs.items() if pivot not in keys
        }
    return assigned


def add_lookahead_candidates[Pivot](
    assigned: Mapping[Pivot, Sequence[Dependency]],
    columns: Mapping[Pivot, Sequence[str]],
    max_lhs: int,
) -> dict[Pivot, list[Dependency]]:
    """Add the specializations that each pivot can form from its `columns`, in breadth-first order.

    They are checked only in groups where a more general candidate fails, which is cheap and often saves the next pass.
    """
    expanded = {pivot: list(candidates) for pivot, candidates in assigned.items()}
    seen = {candidate for candidates in assigned.values() for candidate in candidates}
    max_candidates = len(seen) + LOOKAHEAD_LIMIT
    queue = deque(
        (pivot, candidate) for pivot in columns for candidate in assigned[pivot]
    )
    while queue and len(seen) < max_candidates:
        pivot, candidate = queue.popleft()
        if len(candidate.lhs) >= max_lhs:
            continue
        for name in columns[pivot]:
            if (
                name != candidate.rhs
                and (specialization := candidate.with_left(name)) not in seen
            ):
                seen.add(specialization)
                expanded[pivot].append(specialization)
                queue.append((pivot, specialization))
    return expanded
