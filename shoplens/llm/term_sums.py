"""Sums over shared terms, each computed once: a graph of additions for many queries.

Every query is a sum over its terms. Terms are put in order of the number of
queries that have them, so that shared ones stand side by side, and the pair of
neighbours that most queries share becomes a sum of its own; it takes their
place in all of these queries, and may itself be part of a later pair. What is
left is a graph in which a set of terms that several queries share is one node.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence


def shared_sums(queries: Sequence[Iterable[Hashable]]) -> tuple[list[Hashable], list[tuple[int, int]], list[list[int]]]:
    """Different terms, sums of two nodes, and for each query the nodes that add up to it.

    Node ``i`` is the term with that number, or from there on the sum of two
    earlier nodes. A query holds each of its terms once.
    """
    spread = Counter(t for query in queries for t in query)
    terms = sorted(spread, key=lambda t: (-spread[t], t))
    number = {t: i for i, t in enumerate(terms)}
    rows = [sorted(number[t] for t in query) for query in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, row in enumerate(rows):
        for pair in zip(row, row[1:]):
            holders[pair].add(q)
    waiting = [(-len(found), pair) for pair, found in holders.items() if len(found) > 1]
    heapq.heapify(waiting)
    sums: list[tuple[int, int]] = []
    while waiting:
        count, pair = heapq.heappop(waiting)
        sharing = holders.get(pair, ())
        if len(sharing) != -count:
            if len(sharing) > 1:
                heapq.heappush(waiting, (-len(sharing), pair))
            continue
        node = len(terms) + len(sums)
        sums.append(pair)
        made = set()
        for q in sorted(holders.pop(pair)):
            row = rows[q]
            at = row.index(pair[0])
            before, behind = row[at - 1:at], row[at + 2:at + 3]
            row[at:at + 2] = [node]
            for old, new in [((b, pair[0]), (b, node)) for b in before] + [((pair[1], b), (node, b)) for b in behind]:
                holders[old].discard(q)
                holders[new].add(q)
                made.add(new)
        for new in sorted(made):
            if len(holders[new]) > 1:
                heapq.heappush(waiting, (-len(holders[new]), new))
    return terms, sums, rows
