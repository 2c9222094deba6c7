"""K-way merge of sorted runs using a loser tree that tracks longest common prefixes (LCPs).

Based on Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017.
"""

from collections.abc import Iterator, Sequence

_EXHAUSTED = (-1, b"")


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (run index, LCP length with the previous output, string) in sorted order.

    Each run yields (LCP length with its previous string, string), and all strings must have the
    same length. Each node stores the loser of its comparison and the loser's LCP with the winner.
    Of two strings, the one with the longer LCP with the last output is smaller, so most comparisons
    read no bytes; a tie reads only the bytes after the known prefix.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        lcp = lcps[left]
        if lcp != lcps[right] or lcp < 0:
            return (left, right) if lcp >= lcps[right] else (right, left)
        left_tail = int.from_bytes(heads[left][lcp:])
        right_tail = int.from_bytes(heads[right][lcp:])
        winner, loser = (left, right) if left_tail <= right_tail else (right, left)
        lcps[loser] = (
            len(heads[loser]) - ((left_tail ^ right_tail).bit_length() + 7) // 8
        )
        return winner, loser

    losers = [0] * n_runs
    winners = [*losers, *range(n_runs)]
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield winner, lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (n_runs + winner) // 2
        while node:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
