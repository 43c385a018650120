"""Which members of a metric space hang together through neighbours within a radius."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Groups:
    """Disjoint groups of numbered members; the first member of a group stands for it."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def find(self, member: int) -> int:
        parent = self.parent
        while parent[member] != member:
            parent[member] = member = parent[parent[member]]
        return member

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a


def link_within(count: int, distances: Callable[[int, np.ndarray], np.ndarray], radius: float) -> list[int]:
    """For each of ``count`` members the first one that chains of links lead to.

    Members at most ``radius`` apart are linked.  ``distances`` gives those from one member to
    others and must obey the triangle inequality.  A pivot splits the members: those within the
    radius are linked to it and done with each other; those up to twice the radius away form the
    window, the only ones that can link to the former; the others are joined apart from it, by
    further pivots.  Nothing is left out, and members already in one group aren't compared again.
    """
    groups = Groups(count)
    rest = np.arange(count)
    slack = radius + 1e-9
    while len(rest) > 1:
        pivot, others = int(rest[0]), rest[1:]
        away = distances(pivot, others)
        near = away <= slack
        ball, ball_away = others[near], away[near]
        for member in ball.tolist():
            groups.join(pivot, member)
        for member, distance in zip(others[(away > slack) & (away <= 2 * slack)].tolist(),
                                    away[(away > slack) & (away <= 2 * slack)].tolist()):
            # the triangle inequality leaves only the far side of the ball
            facing = ball[ball_away >= distance - slack]
            if len(facing) and groups.find(member) != groups.find(pivot) and (
                    distances(member, facing) <= slack).any():
                groups.join(pivot, member)
        rest = others[~near]
    return [groups.find(member) for member in range(count)]
