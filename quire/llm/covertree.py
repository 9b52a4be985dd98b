"""Cover trees over short integer vectors, built and searched for all vector parts at once.

A tree's points lie in one order in which every subtree is a run that begins with its
centre. A child's points lie within half the radius of its parent, and the centres of
siblings lie further apart than that.
"""

from __future__ import annotations

import dataclasses

import numpy as np

# Runs of at most this many points are not split further.
LEAF_POINTS = 8

# Nodes or points compared with the codebooks at once.
BLOCK = 16_384


@dataclasses.dataclass(frozen=True)
class Forest:
    """One tree per part. ``order`` leads from a place to the point there; nodes are listed level by level."""

    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    radii: np.ndarray
    levels: np.ndarray


def _runs(numbers: np.ndarray) -> np.ndarray:
    """Where a new value begins in an array whose equal values are neighbours."""
    return np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else np.zeros(0, np.int64)


def plant(points: np.ndarray, parts: int) -> Forest:
    """The trees of ``parts`` equally long runs of ``points``."""
    count = len(points) // parts
    order = np.arange(len(points))
    starts = np.arange(parts) * count
    ends = starts + count
    far = ((points - np.repeat(points[starts], count, axis=0)) ** 2).sum(axis=1)
    radii = np.maximum.reduceat(far, starts)
    nodes = [(starts, ends, np.full(parts, -1), radii)]
    base = 0
    while True:
        starts, ends, _, radii = nodes[-1]
        split = np.flatnonzero((ends - starts > LEAF_POINTS) & (radii > 0))
        if not len(split):
            break
        sizes = (ends - starts)[split]
        places = np.repeat(starts[split] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(split, sizes)
        child = np.zeros(len(places), np.int64)
        distance = np.zeros(len(places), np.int64)
        left, turn = np.arange(len(places)), 0
        while len(left):
            # In every node at once, the first point left becomes a centre and takes the points near it.
            heads = _runs(owner[left])
            centres = points[order[places[left[heads]]]]
            sizes = np.diff(np.append(heads, len(left)))
            apart = ((points[order[places[left]]] - np.repeat(centres, sizes, axis=0)) ** 2).sum(axis=1)
            near = 4 * apart <= radii[owner[left]]
            child[left[near]], distance[left[near]] = turn, apart[near]
            left, turn = left[~near], turn + 1
        sort = np.lexsort((child, owner))
        order[places] = order[places[sort]]
        first = _runs(owner[sort] * turn + child[sort])
        sizes = np.diff(np.append(first, len(places)))
        nodes.append((places[first], places[first] + sizes, owner[sort][first] + base, np.maximum.reduceat(distance[sort], first)))
        base += len(starts)
    return Forest(order, *(np.concatenate([n[k] for n in nodes]) for k in range(4)), np.array([len(n[0]) for n in nodes]))


def _two_nearest(points: np.ndarray, parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the nearest entry of its part's codebook, and the squared distances of this one and the next."""
    entry, near, next_near = (np.zeros(len(points), np.int64) for _ in range(3))
    for first in range(0, len(points), BLOCK):
        block = slice(first, first + BLOCK)
        apart = ((points[block, None, :] - books[parts[block]]) ** 2).sum(axis=2)
        rows = np.arange(len(apart))
        entry[block] = best = apart.argmin(axis=1)
        near[block] = apart[rows, best]
        apart[rows, best] = np.iinfo(np.int64).max
        next_near[block] = apart.min(axis=1)
    return entry, near, next_near


def assign(forest: Forest, ordered: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places (starts, ends) and the nearest codebook entry (the lowest of equals) of all their points.

    ``ordered`` are the points in the forest's order. A whole subtree takes its centre's entry when
    the next entry is further from the centre by more than twice the subtree's radius.
    """
    count = len(ordered) // len(books)
    taken = []
    open_nodes = np.zeros(len(forest.starts) + 1, bool)
    open_nodes[-1] = True  # the parent of all roots
    inner = np.zeros(len(forest.starts) + 1, bool)
    inner[forest.parents] = True
    first = 0
    for size in forest.levels:
        nodes = np.arange(first, first + size)
        nodes = nodes[open_nodes[forest.parents[nodes]]]
        starts = forest.starts[nodes]
        entry, near, next_near = _two_nearest(ordered[starts], starts // count, books)
        # The margin covers rounding of the square roots.
        clear = np.sqrt(next_near) * (1 - 1e-12) > np.sqrt(near) + 2 * np.sqrt(forest.radii[nodes]) + 1e-6
        clear |= forest.radii[nodes] == 0
        taken.append((starts[clear], forest.ends[nodes[clear]], entry[clear]))
        open_nodes[nodes[~clear]] = True
        first += size
    leaves = np.flatnonzero(open_nodes[:-1] & ~inner[:-1])
    sizes = forest.ends[leaves] - forest.starts[leaves]
    places = np.repeat(forest.starts[leaves] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    entry, _, _ = _two_nearest(ordered[places], places // count, books)
    taken.append((places, places + 1, entry))
    return tuple(np.concatenate([t[k] for t in taken]) for k in range(3))
