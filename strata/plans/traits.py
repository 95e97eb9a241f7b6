"""Questionnaire items and respondents on one scale (Rasch model)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.common import clean
from strata.plans.screening import ITEMS

_STEPS, _NEAR, _FLAT = 100, 1e-11, 1e-6


def _symmetric(weights: np.ndarray) -> np.ndarray:
    """Elementary symmetric functions: entry ``s`` sums the products of every ``s`` weights."""
    sums = np.append(1.0, np.zeros(len(weights)))
    for w in weights:
        sums[1:] += w * sums[:-1]
    return sums


def item_difficulties(scored: np.ndarray, rows: np.ndarray) -> np.ndarray | None:
    """Difficulties by conditional maximum likelihood, by Newton's method.

    ``scored`` says how many rows score each item, ``rows`` how many have each item sum.  They are all that the
    likelihood depends on.  None if no unique finite maximum is reached.
    """
    k = len(scored)
    d = np.zeros(k)
    for _ in range(_STEPS):
        weights = np.exp(-d)
        all_sums = _symmetric(weights)
        one = np.zeros((k, k + 1))       # the chance of scoring item i, given each sum
        both = np.zeros((k, k, k + 1))   # and of scoring i and j
        for i in range(k):
            one[i, 1:] = weights[i] * _symmetric(np.delete(weights, i)) / all_sums[1:]
            for j in range(i):
                both[i, j, 2:] = both[j, i, 2:] = weights[i] * weights[j] * _symmetric(np.delete(weights, [i, j])) / all_sums[2:]
            both[i, i] = one[i]
        slope = one @ rows - scored
        curve = both @ rows - (one * rows) @ one.T
        # The likelihood does not change when all difficulties move together, so their sum is held at 0.
        step = np.linalg.lstsq(curve + np.ones((k, k)), slope, rcond=None)[0]
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        d += step
        d -= d.mean()
        if np.abs(step).max() < _NEAR:
            # A flat likelihood means that the maximum lies at infinity.
            return d if np.linalg.eigvalsh(curve + np.ones((k, k)))[0] > _FLAT else None
    return None


def trait_level(difficulties: np.ndarray, item_sum: int) -> float:
    """The level at which the items' chances add up to ``item_sum``, by bisection."""
    low, high = difficulties.min() - 40, difficulties.max() + 40
    for _ in range(200):
        middle = (low + high) / 2
        if (1 / (1 + np.exp(difficulties - middle))).sum() < item_sum:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def trait_scores(spark: SparkSession, base: str) -> DataFrame:
    """How hard each item is, and which trait level each item sum stands for, on one scale.

    Spark sums the answers up by item sum; the model is fitted to those eleven rows.  Where no unique finite
    solution exists, as when all respondents score an item, ``value`` is NULL.
    """
    total = sum((F.col(c) for c in ITEMS[1:]), F.col(ITEMS[0]))
    answered = clean(spark, base).where(" AND ".join(f"{c} IN (0, 1)" for c in ITEMS))
    sums = answered.groupBy(total.alias("s")).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in ITEMS]).collect()
    rows = np.zeros(len(ITEMS) + 1, np.int64)
    scored = np.zeros(len(ITEMS), np.int64)
    open_scored = np.zeros(len(ITEMS))  # without the sums 0 and 10, which say nothing about the items
    for r in sums:
        rows[r.s] = r.rows
        items = np.array([r[c] for c in ITEMS])
        scored += items
        open_scored += items * (0 < r.s < len(ITEMS))
    weights = rows.astype(float)
    weights[[0, -1]] = 0
    d = item_difficulties(open_scored, weights) if weights.any() else None
    found = [("item", c, int(n), float(d[i]) if d is not None else None) for i, (c, n) in enumerate(zip(ITEMS, scored))]
    found += [("sum", str(s), int(n), float(trait_level(d, s)) if d is not None and 0 < s < len(ITEMS) else None) for s, n in enumerate(rows)]
    return spark.createDataFrame(found, "kind string, label string, rows long, value double")
