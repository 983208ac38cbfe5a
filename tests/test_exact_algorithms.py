"""Distributed algorithms checked against brute force on small rows built here.

Each input mixes ordinary rows with odd ones: nulls, ties, a single hot key
holding most rows, and a class or cluster with one member.
"""

import itertools
import math

import numpy as np
import pytest
from riskframe.functions.quantiles import exact_quantiles, iqr_fences
from riskframe.operators import sampling


def _interpolated(values, q):
    xs = sorted(v for v in values if v is not None)
    pos = q * (len(xs) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_exact_quantiles_match_sorting(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.normal(0, 100, 3000).round(1)]
    values += [5.0] * 2000 + [None] * 50 + [-1e9, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert got["n"] == len([v for v in values if v is not None])
    for q in probs:
        assert got[q] == pytest.approx(_interpolated(values, q), rel=1e-12, abs=1e-9)


def test_exact_quantiles_all_null_and_single_value(spark):
    df = spark.createDataFrame([(None, 3.0), (None, None)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.75])
    assert got["a"]["n"] == 0 and got["a"][0.25] is None
    assert got["b"][0.25] == 3.0 and got["b"][0.75] == 3.0


def test_iqr_fences_formula():
    fences = iqr_fences({0.25: 10.0, 0.75: 30.0, "n": 4})
    assert fences["lower"] == -20.0 and fences["upper"] == 60.0


def _brute_auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_silhouette(points, clusters):
    pts = np.asarray(points)
    cl = np.asarray(clusters)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = cl == cl[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, cl == c].mean() for c in set(cl.tolist()) if c != cl[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def test_stratified_split_sizes_and_folds(spark):
    # one hot class of 1003 rows, a small class of 17 and a class of one
    rows = [(f"c{i}", 0) for i in range(1003)] + [(f"p{i}", 1) for i in range(17)] + [("solo", 2)]
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    split = sampling.stratified_split(df).cache()
    assert split.count() == len(rows)
    assert split.select("CustomerId").distinct().count() == len(rows)
    test = {r["is_high_risk"]: r["count"] for r in split.filter("split = 'test'").groupBy("is_high_risk").count().collect()}
    total_test = sum(test.values())
    assert total_test == math.ceil(len(rows) / 5)
    assert abs(test.get(0, 0) - 1003 / 5) <= 1 and abs(test.get(1, 0) - 17 / 5) <= 1
    folds = split.filter("split = 'train'").groupBy("is_high_risk", "fold").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r["is_high_risk"], []).append(r["count"])
    for counts in per_class.values():
        assert max(counts) - min(counts) <= 1
    again = sampling.stratified_split(df)
    assert sorted(map(tuple, split.select("CustomerId", "split", "fold").collect()), key=str) == sorted(
        map(tuple, again.select("CustomerId", "split", "fold").collect()), key=str)


def test_class_weights_balanced(spark):
    df = spark.createDataFrame([(0,)] * 30 + [(1,)] * 10, "is_high_risk int")
    w = {r["is_high_risk"]: r["weight"] for r in sampling.class_weights(df).collect()}
    assert w[0] == pytest.approx(40 / 60) and w[1] == pytest.approx(40 / 20)
    assert sampling.positive_ratio(df) == pytest.approx(3.0)
