"""Functions of whole weekly series and yearly profiles, for use inside pandas UDFs."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# These functions travel to the executors whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Differences below this share of a sum of squares or a distance count as ties.
_TIE = 1e-9

# Rows of a cost table worked on at once.
_ROWS = 256


def moving_median(values: np.ndarray, half: int) -> np.ndarray:
    """Median of each value and its ``half`` neighbours on either side, fewer at the ends."""
    padded = np.pad(np.asarray(values, dtype="float64"), half, constant_values=np.inf)
    around = np.sort(np.lib.stride_tricks.sliding_window_view(padded, 2 * half + 1), axis=1)
    at = np.arange(len(values))
    known = np.minimum(at, half) + np.minimum(at[::-1], half) + 1
    return (around[at, (known - 1) // 2] + around[at, known // 2]) / 2


def level_cuts(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series into runs of one level each.

    The cuts are those for which the squared differences from each run's own mean, plus ``penalty``
    times those from the mean of all for every cut, add up to the least.  Every run has at least
    ``shortest`` values.  Of equal solutions the one with the fewest and then the earliest cuts counts.
    """
    n = len(x)
    if n < 2 * shortest or x.max() == x.min():
        return []
    x = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    total = squares[n]

    def cost(start, end):
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    places = np.arange(shortest, n - shortest + 1)
    # Each cut costs a share of the total, so more than 1 / penalty of them never pay.
    most = min(n // shortest - 1, int(1 / penalty) if penalty > 0 else n)
    # rest[k] holds the least cost from each place to the end with k more cuts.
    rest = [cost(places, n)]
    for _ in range(most - 1):
        least = np.full(len(places), np.inf)
        for at in range(0, max(0, len(places) - shortest), _ROWS):
            start = places[at : at + _ROWS, None]
            end = np.maximum(places[None, at:], start + 1)
            far = np.where(places[None, at:] - start >= shortest, cost(start, end) + rest[-1][at:], np.inf)
            least[at : at + _ROWS] = far.min(axis=1)
        rest.append(least)
    first = cost(0, places)
    whole = [total] + [(first + r).min() + penalty * total * k for k, r in enumerate(rest, 1)]
    best = next(k for k, c in enumerate(whole) if c <= min(whole) + _TIE * total)
    cuts = []
    start = 0
    for more in range(best - 1, -1, -1):
        allowed = places >= start + shortest
        onward = np.where(allowed, cost(start, np.where(allowed, places, n)) + rest[more], np.inf)
        start = int(places[np.flatnonzero(onward <= onward.min() + _TIE * total)[0]])
        cuts.append(start)
    return cuts


def warped_distances(ours: np.ndarray, theirs: np.ndarray, band: int) -> np.ndarray:
    """Distance of each pair of profiles (rows), which may run ahead of each other by up to ``band`` places.

    It is the least sum of differences along a path from both starts to both ends that moves on by one place in
    one profile or in both.
    """
    n = ours.shape[1]
    ours, theirs = np.ascontiguousarray(ours.T), np.ascontiguousarray(theirs.T)
    far = np.full(ours.shape[1], np.inf)
    before: dict[int, np.ndarray] = {-1: np.zeros(ours.shape[1])}
    for i in range(n):
        row: dict[int, np.ndarray] = {}
        for j in range(max(0, i - band), min(n, i + band + 1)):
            least = np.minimum(np.minimum(before.get(j, far), before.get(j - 1, far)), row.get(j - 1, far))
            row[j] = least + np.abs(ours[i] - theirs[j])
        before = row
    return before[n - 1]


def nearest_profiles(ours: np.ndarray, theirs: np.ndarray, same: np.ndarray, k: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` profiles in ``theirs`` nearest to each of ``ours``.

    ``same`` holds the position of each profile itself in ``theirs``, or -1.  Places without a profile have -1 and
    infinity; ties go to the first position.  A path meets every place of a profile within the band, so the
    distance is at least the sum of what each value lies outside the other profile's range there.  Pairs are
    measured in order of that bound, and those whose bound is above the ``k``-th distance found are skipped.
    """
    around = np.pad(theirs, ((0, 0), (band, band)), mode="edge")
    around = np.lib.stride_tricks.sliding_window_view(around, 2 * band + 1, axis=1)
    low, high = around.min(axis=2), around.max(axis=2)
    bound = np.stack([np.maximum(np.maximum(low - p, p - high), 0.0).sum(axis=1) for p in ours])
    known = np.flatnonzero(same >= 0)
    bound[known, same[known]] = np.inf
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full((len(ours), k), -1)
    distance = np.full((len(ours), k), np.inf)
    open_, at, step = np.arange(len(ours)), 0, 4 * k
    while len(open_) and at < len(theirs):
        tried = order[open_, at : at + step]
        found = warped_distances(np.repeat(ours[open_], tried.shape[1], axis=0), theirs[tried.ravel()], band).reshape(tried.shape)
        found[np.isinf(np.take_along_axis(bound[open_], tried, 1))] = np.inf
        places = np.concatenate([best[open_], np.where(np.isinf(found), -1, tried)], axis=1)
        found = np.concatenate([distance[open_], found], axis=1)
        keep = np.lexsort((places, found), axis=1)[:, :k]
        best[open_], distance[open_] = np.take_along_axis(places, keep, 1), np.take_along_axis(found, keep, 1)
        at += step
        if at < len(theirs):
            next_bound = bound[open_, order[open_, at]]
            open_ = open_[next_bound <= distance[open_, -1] * (1 + _TIE) + _TIE]
            open_ = open_[np.isfinite(bound[open_, order[open_, at]])]
    return best, distance
