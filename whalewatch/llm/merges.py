"""The merge step of byte-pair tokenisers."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


SHORT = 64  # symbols up to which searching the whole list is faster than a heap


def merge_short(symbols: list[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """What :func:`merge` gives, in quadratic time."""
    parts = list(symbols)
    never = float("inf")
    ranks = [never if (r := rank(a, b)) is None else r for a, b in zip(parts, parts[1:])]
    while ranks and (lowest := min(ranks)) < never:
        i = ranks.index(lowest)
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        for j in (i - 1, i):
            if 0 <= j < len(ranks):
                r = rank(parts[j], parts[j + 1])
                ranks[j] = never if r is None else r
    return parts


def merge(symbols: list[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """Join neighbours until none can be joined, always the lowest ranked pair first.

    ``rank`` gives a pair's place in the order of merges, or None if the two
    never join. Of equal ranks the leftmost goes first. Takes n log n steps, so
    a text without white space costs no more than others.
    """
    if len(symbols) <= SHORT:
        return merge_short(symbols, rank)
    parts: list[str | None] = list(symbols)
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    waiting = [
        (r, i, a, b)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if (r := rank(a, b)) is not None
    ]
    heapify(waiting)

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < n and (r := rank(parts[i], parts[j])) is not None:
            heappush(waiting, (r, i, parts[i], parts[j]))

    while waiting:
        _, i, a, b = heappop(waiting)
        j = after[i]
        if parts[i] != a or j >= n or parts[j] != b:
            continue  # one of the two has joined another since
        parts[i], parts[j] = a + b, None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [p for p in parts if p is not None]
