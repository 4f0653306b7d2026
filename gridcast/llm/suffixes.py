"""Suffix order of a byte array by two-stage sorting, and where long strings repeat."""

from __future__ import annotations

import numpy as np


def _eight(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each place on as one number, also for ``beyond`` places after the end."""
    padded = np.zeros(len(data) + beyond + 8, np.uint64)
    padded[:len(data)] = data
    key = padded[:-8].copy()
    for k in range(1, 8):
        key = key << np.uint64(8) | padded[k:k - 8]
    return key


def _rising(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it."""
    last = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    up = np.append(data[last[:-1]] < data[last[:-1] + 1], False)
    return np.repeat(up, np.diff(np.append(-1, last)))


def _sort_direct(places: np.ndarray, key: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes that follow, eight at a time; only ties go on."""
    places = places[np.argsort(key[places], kind="stable")]
    at, found = np.arange(len(places)), key[places]
    new = np.append(True, found[1:] != found[:-1])[:len(places)]
    for d in range(8, depth, 8):
        alone = new & np.append(new[1:], True)[:len(new)]
        at, new = at[~alone], new[~alone]
        if not len(at):
            break
        found = key[places[at] + d]
        group = np.cumsum(new) - 1
        mixed = np.bincount(group, found != found[np.flatnonzero(new)[group]]) > 0
        some = np.flatnonzero(mixed[group])
        order = some[np.lexsort((found[some], group[some]))]
        places[at[some]], found[some] = places[at[order]], found[order]
        new = np.append(True, (found[1:] != found[:-1]) | (group[1:] != group[:-1]))
    return places


def suffix_order(data: np.ndarray, depth: int, key: np.ndarray | None = None) -> np.ndarray:
    """All places of ``data``, sorted by the ``depth`` bytes from there on.

    Only suffixes smaller than their successors are sorted by comparing bytes.
    Every other suffix is one byte put before a suffix that comes earlier, so a
    scan over the buckets of first bytes puts them in place.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    key = _eight(data, depth) if key is None else key
    rising = _rising(data)
    direct = _sort_direct(np.flatnonzero(rising), key, depth)
    heads = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    out = []

    def induce(places: np.ndarray) -> None:
        before = places[places > 0] - 1
        before = before[~rising[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[data[part[0]]].append(part)

    for c in range(256):
        while waiting[c]:
            wave = np.concatenate(waiting[c])
            waiting[c] = []
            out.append(wave)
            induce(wave)
        sorted_here = direct[heads[c]:heads[c + 1]]
        out.append(sorted_here)
        induce(sorted_here)
    return np.concatenate(out)


def repeated_starts(data: np.ndarray, allowed: np.ndarray, length: int) -> np.ndarray:
    """Of the ``allowed`` places, which start a string of ``length`` bytes that starts at another of them too."""
    key = _eight(data, length)
    order = suffix_order(data, length, key)
    order = order[allowed[order]]
    alike = np.arange(len(order) - 1)
    for d in [*range(0, length - 8, 8), length - 8]:
        alike = alike[key[order[alike] + d] == key[order[alike + 1] + d]]
    found = np.zeros(len(data), bool)
    found[order[alike]] = found[order[alike + 1]] = True
    return found
