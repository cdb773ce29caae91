"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np


def find_components(edges) -> set[frozenset]:
    """Return the connected components of an edge list."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            [components.setdefault(a, {a}), components.setdefault(b, {b})], key=len
        )
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    return {frozenset(component) for component in components.values()}


def total_distance(points, centre) -> float:
    return float(np.linalg.norm(np.asarray(points, float) - centre, axis=1).sum())


def min_total_distance(points) -> float:
    """Approximate the total distance to the geometric median with a coarse-to-fine grid search."""
    points = np.asarray(points, float)
    best = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 7)] * 2), axis=-1).reshape(
        -1, 2
    )
    for _ in range(45):
        grid = best + radius * offsets
        best = grid[np.linalg.norm(points - grid[:, None], axis=2).sum(axis=1).argmin()]
        radius *= 0.7
    return total_distance(points, best)


def area_under_curve(scores, labels) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that the scores rank correctly."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = scores[labels][:, None] - scores[~labels]
    return float((np.sign(margins).mean() + 1) / 2)
