"""Operators against brute-force computations on generated data with skew."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from hearth.operators.dedupe import first_per_key, latest_per_key
from hearth.operators.quantiles import approx_percentiles, exact_percentiles


def _values(seed=7):
    rng = random.Random(seed)
    rows = []
    for g in range(4):
        n = [1, 2, 57, 3000][g]
        for i in range(n):
            hot = rng.random() < 0.3
            rows.append((g, 1574.0 if hot else round(rng.uniform(1, 59999), 1)))
    return rows


def _interp(sorted_vals, p):
    pos = p * (len(sorted_vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    d = pos - lo
    return sorted_vals[lo] * (1 - d) + sorted_vals[hi] * d


def test_exact_percentiles_match_brute_force(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g int, v double")
    fr = (0.25, 0.5, 0.75, 0.95, 0.99)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", fr, ["a", "b", "c", "d", "e"]).collect()}
    for g in range(4):
        vals = sorted(v for k, v in rows if k == g)
        for name, p in zip("abcde", fr):
            assert abs(got[g][name] - _interp(vals, p)) < 1e-9, (g, p)
        assert got[g]["_n"] == len(vals)


def test_approx_percentiles_rank_bound(spark):
    rows = _values(11)
    df = spark.createDataFrame(rows, "g int, v double")
    fr = (0.25, 0.5, 0.75, 0.95)
    got = {r.g: r for r in approx_percentiles(df, ["g"], "v", fr, ["a", "b", "c", "d"]).collect()}
    for g in range(4):
        vals = np.array(sorted(v for k, v in rows if k == g))
        n = len(vals)
        for name, p in zip("abcd", fr):
            q = got[g][name]
            assert q in set(vals)
            assert (vals <= q).sum() >= (p - 0.01) * n and (vals >= q).sum() >= (1 - p - 0.01) * n


def test_percentile_half_way_between_whole_values_is_exact(spark):
    rows = [("a", float(v)) for v in [*range(19), 7841, 7842]] + [("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.p, r.q) for r in exact_percentiles(df, ["k"], "v", [0.975, 0.5], ["p", "q"]).collect()}
    assert got == {"a": (7841.5, 10.0), "b": (1.975, 1.5)}


def test_latest_and_first_per_key_with_ties_and_hot_key(spark):
    rows = [(1, i, i // 10, f"s{i}") for i in range(1000)] + [(2, 5, 3, "x"), (2, 6, 3, "y"), (3, 1, None, "n")]
    df = spark.createDataFrame(rows, "k int, id int, t int, s string")
    order = [F.col("t").isNull(), F.col("t"), F.col("id")]
    latest = {r.k: r.s for r in latest_per_key(df, ["k"], ["s"], order).collect()}
    first = {r.k: r.s for r in first_per_key(df, ["k"], ["s"], [F.col("t"), F.col("id")]).collect()}
    assert latest == {1: "s999", 2: "y", 3: "n"}
    assert first[1] == "s0" and first[2] == "x"
