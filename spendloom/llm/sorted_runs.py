"""Front-coded runs of sorted strings, and a k-way merge that skips known common prefixes.

The merge is the LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting" (2017). LCP is the length of the longest common prefix of two strings.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

# Sentinel LCP for an exhausted run. It is less than any real LCP, so it loses every comparison.
_EXHAUSTED = -1


class Run(NamedTuple):
    """A front-coded run: each string is the previous one's first `shared` bytes plus its tail."""

    shared: Sequence[int]
    tails: Sequence[bytes]

    @classmethod
    def of(cls, sorted_strings: Sequence[bytes]) -> Self:
        lcps = [common_prefix(*pair) for pair in pairwise([b"", *sorted_strings])]
        return cls(
            lcps, [text[lcp:] for text, lcp in zip(sorted_strings, lcps, strict=True)]
        )


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP of two strings, skipping the first `known` bytes, which must be equal."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    diff_bits = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def merge(runs: Sequence[Run]) -> Iterator[tuple[int, int, int]]:
    """Yield (run, index in the run, LCP with the previous string) in ascending string order.

    Each tree node stores the loser of its comparison and that string's LCP with the winner. On the
    path from the last winner's leaf to the root, all stored LCPs are relative to the last winner,
    as is the front-coded LCP of the string that replaces it. The greater LCP therefore wins without
    a byte comparison, and ties are compared only from that offset onward.
    """
    n_runs = len(runs)
    heads = [run.tails[0] if run.tails else b"" for run in runs]
    cursors = [0] * n_runs
    losers, loser_lcps = [0] * n_runs, [0] * n_runs

    def update_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        other_run = losers[node]
        other_lcp = loser_lcps[node]
        if lcp < other_lcp:
            losers[node], loser_lcps[node] = run, lcp
            return other_run, other_lcp
        if lcp == other_lcp != _EXHAUSTED:
            pair_lcp = loser_lcps[node] = common_prefix(
                heads[run], heads[other_run], lcp
            )
            if (
                heads[other_run][pair_lcp : pair_lcp + 1]
                < heads[run][pair_lcp : pair_lcp + 1]
            ):
                losers[node] = run
                return other_run, lcp
        return run, lcp

    def build_tree(node: int) -> tuple[int, int]:
        if node >= n_runs:
            return node - n_runs, 0 if runs[node - n_runs].tails else _EXHAUSTED
        losers[node], loser_lcps[node] = build_tree(2 * node)
        return update_node(node, *build_tree(2 * node + 1))

    run, lcp = build_tree(1) if runs else (0, _EXHAUSTED)
    while lcp != _EXHAUSTED:
        yield run, cursors[run], lcp
        cursor = cursors[run] = cursors[run] + 1
        lcps, tails = runs[run]
        if cursor < len(tails):
            lcp = lcps[cursor]
            heads[run] = heads[run][:lcp] + tails[cursor]
        else:
            lcp = _EXHAUSTED
        node = (run + n_runs) // 2
        while node:
            run, lcp = update_node(node, run, lcp)
            node //= 2
