"""Non-recursive suffix array construction by grouping.

See Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016). The first phase
groups the suffixes by their longest Lyndon prefix, the second induces the order within each group.
"""

from collections.abc import Sequence
from itertools import chain


def suffix_array(text: Sequence) -> list[int]:
    """Return the start offsets of all non-empty suffixes in sorted order. Symbols must be comparable and hashable."""
    group_ids, prev_smaller = lyndon_groups(text)
    suffixes = [0] * len(text)
    next_slot = list(range(len(text)))
    is_placed = [False] * len(text) + [True]
    # Suffixes whose Lyndon prefix ends where the current suffix starts come next in their groups. They are found by
    # following the previous-smaller pointers, and are always inserted ahead of the scan position.
    for suffix in chain([len(text)], suffixes):
        start = suffix - 1
        while not is_placed[start]:
            is_placed[start] = True
            group_id = group_ids[start]
            suffixes[next_slot[group_id]] = start
            next_slot[group_id] += 1
            start = prev_smaller[start]
    return suffixes


def lyndon_groups(text: Sequence) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first slot in the suffix array) and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A group is final by
    the time it is processed, and its prefix extends the prefixes of the suffixes that its members point to. Those
    suffixes move to a new group directly above their old one, ordered by ascending pointer count. A suffix with no
    previous smaller suffix points to -1.
    """
    starts_by_symbol = {}
    for start, symbol in enumerate(text):
        starts_by_symbol.setdefault(symbol, []).append(start)
    group_ids = [-1] * (len(text) + 1)
    prev_smaller = [-1] * len(text)
    members = [()] * len(text)
    group_sizes = [0] * len(text)
    group_id = 0
    for _, starts in sorted(starts_by_symbol.items()):
        members[group_id], group_sizes[group_id] = starts, len(starts)
        for start in starts:
            group_ids[start] = group_id
        group_id += len(starts)

    for group_id in reversed(range(len(text))):
        if not group_sizes[group_id]:
            continue
        pointer_counts = {}
        for start in members[group_id]:
            if group_ids[start] == group_id:
                candidate = start - 1
                while group_ids[candidate] >= group_id:
                    candidate = prev_smaller[candidate]
                prev_smaller[start] = candidate
                pointer_counts[candidate] = pointer_counts.get(candidate, 0) + 1
        pointer_counts.pop(-1, None)
        subgroups = {}
        for start, count in pointer_counts.items():
            subgroups.setdefault((-count, group_ids[start]), []).append(start)
        for (_, old_group_id), starts in sorted(subgroups.items()):
            group_sizes[old_group_id] -= len(starts)
            new_group_id = old_group_id + group_sizes[old_group_id]
            members[new_group_id], group_sizes[new_group_id] = starts, len(starts)
            for start in starts:
                group_ids[start] = new_group_id
    return group_ids[:-1], prev_smaller
