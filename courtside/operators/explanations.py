"""How far each feature moved a boosted model's score, by Shapley values.

With only some features known, a split on another feature follows both branches,
weighted by the training rows that each received.  For one leaf this is a product over
the features on its path: 1 or 0 if the feature is known and leads there or not, and a
share of rows if it is unknown.  The Shapley value of such a product is an integral of
a polynomial, which a few Gauss-Legendre points give exactly, so neither subsets nor
orders of features are gone through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.boosting import Forest

#: Rows and trees explained at a time, so that the work arrays stay in the cache.
_CHUNK = 256
_TREES = 8


@dataclass
class TreeShares:
    """One tree's leaves, each with the same number of places for the features on its path.

    A leaf holds a row's value of ``feature`` if ``low < value <= high``.  ``shares`` has what
    each feature adds to the score, for each leaf and each pattern of features that lead there.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray
    base: float

    @classmethod
    def of(cls, forest: Forest, root: int) -> TreeShares:
        paths, todo = [], [(root, {})]
        while todo:
            node, path = todo.pop()
            feature, cut = forest.feature[node], forest.threshold[node]
            if feature < 0:
                paths.append((forest.value[node], path))
                continue
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, span in ((forest.left[node], (low, min(high, cut))), (forest.left[node] + 1, (max(low, cut), high))):
                todo.append((child, path | {feature: (*span, share * forest.rows[child] / forest.rows[node])}))
        # A free place leads to every leaf with certainty, so it adds nothing.
        width = max(1, *[len(path) for _, path in paths])
        free = (0, -np.inf, np.inf, 1.0)
        places = np.array([[(f, *rest) for f, rest in path.items()] + [free] * (width - len(path)) for _, path in paths])
        values, missing = np.array([value for value, _ in paths]), places[:, None, :, 3]
        leads = (np.arange(1 << width)[:, None] >> np.arange(width) & 1).astype(float)
        points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
        factors = [leads * t + missing * (1 - t) for t in (points + 1) / 2]
        others = [np.stack([np.delete(f, i, 2).prod(2) for i in range(width)], 2) for f in factors]
        joint = sum(w / 2 * o for w, o in zip(weights, others))
        return cls(places[:, :, 0].astype(int), places[:, :, 1], places[:, :, 2],
                   values[:, None, None] * (leads - missing) * joint, float(values @ places[:, :, 3].prod(1)))


def contributions(trees: list[TreeShares], values: np.ndarray) -> np.ndarray:
    """Each feature's contribution to the log odds of each row of ``values``."""
    total = np.zeros(values.shape)
    ends = np.concatenate([np.concatenate([t.low.ravel(), t.high.ravel()]) for t in trees])
    owner = np.concatenate([np.tile(t.feature.ravel(), 2) for t in trees])
    cuts = [np.unique(ends[(owner == f) & np.isfinite(ends)]) for f in range(values.shape[1])]
    ranges = [np.searchsorted(c, column) for c, column in zip(cuts, values.T)]
    for start in range(0, len(trees), _TREES):
        _add(trees[start:start + _TREES], cuts, ranges, total)
    return total


def _add(trees: list[TreeShares], cuts: list[np.ndarray], ranges: list[np.ndarray], total: np.ndarray) -> None:
    """Add what ``trees`` contribute for rows whose values lie in these ``ranges`` between the ``cuts``."""
    width, leaves = max(t.feature.shape[1] for t in trees), sum(len(t.feature) for t in trees)
    owner, shares, first = np.zeros((leaves, width), int), [], []
    patterns = [np.zeros((len(c) + 2, leaves), np.min_scalar_type((1 << width) - 1)) for c in cuts]
    leaf = size = 0
    for tree in trees:
        count, places = tree.feature.shape
        owner[leaf:leaf + count, :places] = tree.feature
        shares.append(np.pad(tree.shares.reshape(-1, places), ((0, 0), (0, width - places))))
        first.append(size + np.arange(count) * tree.shares.shape[1])
        leaf, size = leaf + count, size + len(shares[-1])
    low, high = [np.concatenate([np.pad(getattr(t, end), ((0, 0), (0, width - t.feature.shape[1])), constant_values=np.nan) for t in trees])
                 for end in ("low", "high")]
    for feature, (cut, pattern) in enumerate(zip(cuts, patterns)):  # a place's bit is set in the ranges from low to high
        at, place = np.nonzero((owner == feature) & ~np.isnan(low))
        bit = (1 << place).astype(pattern.dtype)
        np.add.at(pattern, (np.searchsorted(cut, low[at, place], "right"), at), bit)
        np.subtract.at(pattern, (np.searchsorted(cut, high[at, place]) + 1, at), bit)
        np.add.accumulate(pattern, out=pattern)
    shares, first = np.concatenate(shares), np.concatenate(first)
    to_feature = (owner.reshape(-1, 1) == np.arange(len(cuts))).astype(float)
    used = [(p, r) for p, r in zip(patterns, ranges) if p.any()]
    for rows in (slice(i, i + _CHUNK) for i in range(0, len(total), _CHUNK)):
        found = sum(p.take(r[rows], 0) for p, r in used)
        total[rows] += shares.take(first + found, 0).reshape(len(found), -1) @ to_feature


def explain(vectors: DataFrame, model: Forest, key: str = "ID") -> DataFrame:
    """``key``, ``Feature``, ``Value`` and ``Contribution``: how the model came to its log odds for each vector.

    The row of feature ``base`` has the score before anything is known.  Several vectors
    of one key give means.  The tables grow with 2 to the number of features on a path,
    so the model's trees must be limited in depth.
    """
    trees = [TreeShares.of(model, root) for root in model.roots]
    shared, base = vectors.sparkSession.sparkContext.broadcast(trees), sum(t.base for t in trees)

    @F.pandas_udf("array<double>")
    def shares(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(list(contributions(shared.value, np.column_stack([c.fillna(0).to_numpy(float) for c in columns]))))

    names = model.features
    found = vectors.select(key, *names, shares(*[F.col(c).cast("double") for c in names]).alias("_shares"))
    means = found.groupBy(key).agg(*[F.avg(c).alias(c) for c in names], *[F.avg(F.col("_shares")[i]).alias(f"_{i}") for i in range(len(names))])
    row = lambda name, value, share: F.struct(F.lit(name).alias("Feature"), value.cast("double").alias("Value"), share.alias("Contribution"))
    return means.select(key, F.inline(F.array(
        *[row(c, F.col(c), F.col(f"_{i}")) for i, c in enumerate(names)], row("base", F.lit(None), F.lit(base)))))
