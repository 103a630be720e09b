"""Bounded subset sums over a bitset of reachable totals."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping


def best_subset(available: Mapping[int, int], capacity: int) -> Counter:
    """How many items of each size add up closest to ``capacity`` without passing it.

    ``available`` counts the items by size (sizes are positive).  Bit ``s`` of
    a bitset says that some items of the sizes seen so far add up to ``s``.
    The bitset before each size is kept, so the counts can be read back from
    the best total.
    """
    reachable, before, within = 1, [], (1 << (capacity + 1)) - 1
    for size in sorted((s for s, n in available.items() if n and s <= capacity), reverse=True):
        copies, step = min(available[size], capacity // size), 1
        before.append((size, reachable))
        while copies > 0:
            step = min(step, copies)
            reachable |= (reachable << (step * size)) & within
            copies -= step
            step *= 2
        if reachable >> capacity & 1:
            break
    total, chosen = reachable.bit_length() - 1, Counter()
    for size, earlier in reversed(before):
        while not earlier >> total & 1:
            total -= size
            chosen[size] += 1
    return chosen
