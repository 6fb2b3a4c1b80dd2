"""Which lengths to put together so that few bins are needed: bin completion, a branch-and-bound search.

It works on how often each length occurs, so its effort depends on the capacity and not on the number of
items. A result is a list of fillings, each with the number of bins that are filled that way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Fillings compared at one bin, and bins opened in the whole search.
CHOICES = 6
NODES = 6_000

Filling = tuple[tuple[int, int], ...]  # (length, times), longest first
Plan = list[tuple[Filling, int]]


def bins(plan: Plan) -> int:
    return sum(n for _, n in plan)


def least_bins(counts: np.ndarray) -> int:
    """No packing needs fewer bins. ``counts[length]`` items have that length; the last is the capacity.

    Items beyond half a bin never share one. For each lower limit, what those up to half a bin and no
    shorter than the limit need besides the room that is left next to the long ones is added.
    """
    capacity = len(counts) - 1
    upto = np.cumsum(counts)
    filled = np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    limit = np.arange(half + 1)
    alone = upto[-1] - upto[capacity - limit]
    paired = upto[capacity - limit] - upto[half]
    room = paired * capacity - (filled[capacity - limit] - filled[half])
    short = filled[half] - np.concatenate([[0], filled])[limit]
    return int((alone + paired + np.maximum(0, -((room - short) // capacity))).max())


def best_fit(counts: np.ndarray) -> Plan:
    """Longest items first, each into the fullest bin that takes it; equal bins are filled together."""
    capacity = len(counts) - 1
    open_: dict[int, Plan] = {capacity: []}  # by the room that is left
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_ if length <= r < capacity):
            here = open_.pop(room)
            while here and left:
                filling, n = here.pop()
                times = min(room // length, left)
                full = min(n, left // times)
                left -= full * times
                if n > full:
                    here.append((filling, n - full))
                open_.setdefault(room - times * length, []).append(((*filling, (length, times)), full))
            if here:
                open_.setdefault(room, []).extend(here)
            if not left:
                break
        times = capacity // length
        for n, each in ((left // times, times), (1, left % times)):
            if n and each:
                open_.setdefault(capacity - each * length, []).append((((length, each),), n))
    return [group for groups in open_.values() for group in groups]


def dominates(one: Filling, other: Filling) -> bool:
    """Whether the items of ``other`` fit into room that items of ``one`` take, so ``one`` is never worse."""
    rooms = [length for length, times in one for _ in range(times)]
    for length in (length for length, times in other for _ in range(times)):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if not fitting:
            return False
        rooms[min(fitting, key=rooms.__getitem__)] -= length
    return True


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, Filling]]:
    """Undominated ways to fill ``room``, each with the room it wastes, least first.

    One item that takes all of the room dominates any other filling. Else each length may come first, once
    or as often as it fits, and the longest fitting items follow it.
    """
    if room > 0 and counts[room]:
        return [(0, ((room, 1),))]
    here = np.flatnonzero(counts[: room + 1])
    if not len(here):
        return [(room, ())]
    longest = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    first = np.concatenate([here, here])
    times = np.minimum(counts[first], room // first)
    times[: len(here)] = 1
    left, last, chosen = room - first * times, first, [(first, times)]
    while left.all():  # a perfect filling of fewer items is there first
        then = longest[np.minimum(left, last - 1)]
        if not then.any():
            break
        times = np.where(then > 0, np.minimum(counts[then], left // np.maximum(then, 1)), 0)
        chosen.append((then, times))
        left, last = left - then * times, np.maximum(then, 1)
    found: list[tuple[int, Filling]] = []
    for i in np.argsort(left, kind="stable")[: 4 * CHOICES] if left.min() else np.flatnonzero(left == 0)[::-1][: 2 * CHOICES]:
        one = tuple((int(length[i]), int(n[i])) for length, n in chosen if n[i])
        if not any(dominates(known, one) for _, known in found):
            found.append((int(left[i]), one))
    return found[:CHOICES]


@dataclass
class Bin:
    """A choice of the search: the fillings still to try around the longest item, and the one in use."""

    choices: list[tuple[int, Filling]]
    used: tuple[Filling, int] | None = None
    waste: int = 0
    spent: list = field(default_factory=list)


def complete_bins(counts: np.ndarray, nodes: int = NODES) -> Plan:
    """A packing of ``counts[length]`` items of each length into bins of ``len(counts) - 1``.

    Best fit gives the first solution. If it may need too many bins, the search fills a bin around the
    longest item left, in each undominated way, and fills as many bins alike as the counts allow. It turns
    back when the room wasted so far rules out a better solution than the best known. It ends when that is
    proven best or after ``nodes`` bins.
    """
    counts = counts.astype(np.int64).copy()
    capacity, total = len(counts) - 1, int((counts * np.arange(len(counts))).sum())
    best, least = best_fit(counts), least_bins(counts)
    path: list[Bin] = []
    waste, longest = 0, capacity
    while bins(best) > least and nodes:
        allowed = (bins(best) - 1) * capacity - total
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            # all items are placed, with fewer bins than the best plan, as its waste was allowed
            best = [step.used for step in path]
        elif waste <= allowed:
            nodes -= 1
            counts[longest] -= 1
            choices = [(w, ((longest, 1), *f)) for w, f in fillings(counts, capacity - longest)]
            counts[longest] += 1
            path.append(Bin(choices[::-1]))
        allowed = (bins(best) - 1) * capacity - total
        while path:
            step = path[-1]
            if step.used:
                for length, times in step.used[0]:
                    counts[length] += times * step.used[1]
                waste -= step.waste
                step.used = None
            longest = capacity
            if step.choices and waste + step.choices[-1][0] <= allowed:
                each, filling = step.choices.pop()
                need: dict[int, int] = {}
                for length, times in filling:
                    need[length] = need.get(length, 0) + times
                n = min(int(counts[length]) // times for length, times in need.items())
                n = min(n, (allowed - waste) // each) if each else n
                filling = tuple(need.items())
                for length, times in filling:
                    counts[length] -= times * n
                step.used, step.waste = (filling, n), each * n
                waste += step.waste
                break
            path.pop()
        if not path:
            break
    return best
