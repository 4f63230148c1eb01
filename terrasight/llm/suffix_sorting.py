"""Suffix sorting by grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller
than all its own suffixes. Groups are finished from the highest down: each
member points to the previous suffix of a lower group, whose own group is then
split by how many pointers its members received. One pass in rising order then
sorts every group at once, without renaming and sorting a shorter text.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Rank of each suffix's Lyndon prefix (the first place of its group in the
    suffix array) and the previous suffix with a smaller one (-1: none)."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n
    end = [0] * (n + 1)  # by the first place of a group
    first = 0
    for at, i in enumerate(order):
        place[i] = at
        if at and text[i] != text[order[at - 1]]:
            first = at
        group[i] = first
        end[first] = at + 1
    previous = [-1] * n
    top = n
    while top:
        first = group[order[top - 1]]
        received: dict[int, int] = {}
        for i in sorted(order[first:top]):
            p = i - 1
            while p >= 0 and group[p] >= first:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                received[p] = received.get(p, 0) + 1
        top = first
        by_count: dict[int, list[int]] = {}
        for p, count in received.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            # members with this many pointers become the group after their old one
            ends = {group[p]: end[group[p]] for p in by_count[count]}
            for p in by_count[count]:
                old = group[p]
                end[old] -= 1
                a, b = place[p], end[old]
                other = order[b]
                order[a], order[b], place[other], place[p] = other, p, a, b
            for p in by_count[count]:
                old = group[p]
                if end[old] > old:  # else all moved, and the group stays as it was
                    group[p] = end[old]
            for old, last in ends.items():
                if end[old] > old:
                    end[end[old]] = last
                else:
                    end[old] = last
    return group, previous


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of `text` in ascending order."""
    n = len(text)
    group, previous = lyndon_groups(text)
    slot = list(range(n))  # next free place of each group, by its first place
    placed = bytearray(n)
    out = [0] * n
    i, suffix = 0, n
    while True:
        # the suffixes whose Lyndon prefix ends where this one starts come next in their groups
        p = suffix - 1
        while p >= 0 and not placed[p]:
            placed[p] = 1
            out[slot[group[p]]] = p
            slot[group[p]] += 1
            p = previous[p]
        if i == n:
            return out
        suffix = out[i]
        i += 1


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """Length of the common prefix of each suffix in `order` with the one before."""
    n = len(text)
    place = [0] * n
    for at, i in enumerate(order):
        place[i] = at
    common, length = [0] * n, 0
    for i in range(n):
        if not place[i]:
            length = 0
            continue
        j = order[place[i] - 1]
        while i + length < n and j + length < n and text[i + length] == text[j + length]:
            length += 1
        common[place[i]] = length
        length = max(0, length - 1)
    return common
