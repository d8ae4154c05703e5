"""Merging the symbols of one word step by step, as byte-pair encoding defines it."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def merge_in_order(tokens: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the pair of the lowest rank, the leftmost first, again and again, until none is left.

    ``merges`` maps pairs of tokens to a rank and the token they become. Waiting pairs are kept in a heap, so
    the time hardly grows faster than the word.
    """
    tokens, size = list(tokens), len(tokens)
    after, before = [*range(1, size), -1], list(range(-1, size - 1))
    waiting = [(merges[pair], at, *pair) for at, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if pair in merges]
    heapify(waiting)
    while waiting:
        (_, both), at, one, two = heappop(waiting)
        other = after[at]
        if tokens[at] != one or other < 0 or tokens[other] != two:
            continue
        tokens[at], tokens[other], after[at] = both, -1, after[other]
        if after[at] >= 0:
            before[after[at]] = at
        for start in (before[at], at):
            if start >= 0 and after[start] >= 0:
                pair = tokens[start], tokens[after[start]]
                if pair in merges:
                    heappush(waiting, (merges[pair], start, *pair))
    return [token for token in tokens if token >= 0]
