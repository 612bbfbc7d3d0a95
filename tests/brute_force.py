"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Iterable, Mapping

from tests.comparing import miles

Points = Mapping[int, tuple[float, float]]


def greedy_assignment(members: Points, sites: Points, capacity: int) -> list[tuple]:
    """Assign members to sites with spare capacity, closest pair first.

    The result is a stable matching because both sides rank by distance.
    """
    pairs = sorted(
        (miles(a, b), s, m) for m, a in members.items() for s, b in sites.items()
    )
    assignments, site_load = {}, Counter()
    for distance, site, member in pairs:
        if member not in assignments and site_load[site] < capacity:
            assignments[member] = (member, site, distance)
            site_load[site] += 1
    return list(assignments.values())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def normalize_tags(tags: Iterable[str | None] | None) -> set[str]:
    return {tag.replace('"', "").strip(" ").lower() for tag in tags or [] if tag} - {""}


def find_similar_pairs(
    sets: Mapping[object, set], threshold: float
) -> dict[tuple, float]:
    return {
        (key_a, key_b): similarity
        for key_a, a in sets.items()
        for key_b, b in sets.items()
        if key_a != key_b and a and (similarity := len(a & b) / len(a | b)) >= threshold
    }
