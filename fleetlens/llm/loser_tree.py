"""Merge of sorted, front-coded runs of byte strings that never compares a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    if a == b:
        return n
    return n - ((int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7) // 8


def merge_runs(runs: Sequence[Iterator[tuple[int, bytes, Any]]]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge runs of (prefix shared with the string before, string, payload) into one such run.

    Every match is lost with the prefix that the loser shares with the winner. The next string of
    the winning run shares a known prefix with the last winner too, so mostly the two numbers
    decide: who shares more with the last winner is smaller. Bytes are read only behind equal ones.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[tuple[int, bytes, Any] | None] = [next(run, None) for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; what both share with the last winner is in ``shared``."""
        if heads[a] is None:
            return b, a
        if heads[b] is None:
            return a, b
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known, x, y = shared[a], heads[a][1], heads[b][1]
        more = known + common_prefix(x[known:], y[known:])
        won, lost = (a, b) if x[more:] <= y[more:] else (b, a)
        shared[lost] = more
        return won, lost

    def build(node: int) -> int:
        if node >= size:
            return node - size
        won, losers[node] = play(build(2 * node), build(2 * node + 1))
        return won

    winner = build(1)
    while heads[winner] is not None:
        _, text, payload = heads[winner]
        yield shared[winner], text, payload
        heads[winner] = following = next(runs[winner], None)
        shared[winner] = following[0] if following else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
