"""Suffix arrays by linear grouping.

The first phase sorts suffixes by their longest Lyndon prefix. Groups are taken
in descending order. Of every suffix in a group, the previous smaller suffix is
the nearest one to its left whose group is still to come; its own Lyndon prefix
grows by that of the group, so it moves to a new group just above its old one.
The second phase walks the array in ascending order. The suffix left of each entry,
and the chain of previous smaller suffixes from there, take the next free places
of their groups. No name is ever assigned twice to the same text, and nothing recurses.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(names: np.ndarray) -> tuple[list[int], list[int]]:
    """(first, before): for each suffix, the place in the suffix array where its
    group starts, and the previous smaller suffix (-1 if none)."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    _, ranks, sizes = np.unique(names, return_inverse=True, return_counts=True)
    group = ranks.tolist()
    members = [part.tolist() for part in np.split(order, np.cumsum(sizes)[:-1])]
    size = sizes.tolist()
    # Groups form a linked list in ascending order.
    below = list(range(-1, len(size) - 1))
    above = list(range(1, len(size))) + [-1]
    # Suffixes of groups still to come form one too, in text order.
    before = list(range(-1, n))
    after = list(range(1, n + 1))
    current = len(size) - 1
    while current >= 0:
        live = members[current]
        if size[current] == 1:
            # Most groups hold one suffix, so they are handled without the tables below.
            only = live[0] if len(live) == 1 else next(i for i in live if group[i] == current)
            left, right = before[only], after[only]
            after[left] = right
            before[right] = left
            moves = ((left,),) if left >= 0 else ()
        else:
            copies = {}
            for i in sorted(i for i in live if group[i] == current):
                left, right = before[i], after[i]
                after[left] = right
                before[right] = left
                if left >= 0:
                    copies[left] = copies.get(left, 0) + 1
            # Suffixes followed by more copies of this group's prefix end up higher, so they move first.
            moved = {}
            for parent, times in copies.items():
                moved.setdefault((-times, group[parent]), []).append(parent)
            moves = [moved[key] for key in sorted(moved)]
        for some in moves:
            old = group[some[0]]
            if len(some) == size[old]:
                continue  # All that is left of a group stays where it is.
            new = len(size)
            size[old] -= len(some)
            size.append(len(some))
            members.append(some)
            for parent in some:
                group[parent] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
        current = below[current]
    start, total, current = [0] * len(size), 0, 0
    while current >= 0:
        start[current] = total
        total += size[current]
        current = above[current]
    return [start[g] for g in group], before[:n]


def suffix_array(names: np.ndarray) -> np.ndarray:
    """Where each suffix of ``names`` starts, in ascending order. The last name
    must be smaller than all others."""
    n = len(names)
    if n == 0:
        return np.zeros(0, np.int64)
    first, before = lyndon_groups(names)
    free = list(range(n))
    array, placed = [-1] * n, bytearray(n)
    array[0] = n - 1
    placed[n - 1] = 1
    for rank in range(n):
        at = array[rank] - 1
        while at >= 0 and not placed[at]:
            start = first[at]
            array[free[start]] = at
            free[start] += 1
            placed[at] = 1
            at = before[at]
    return np.array(array)
