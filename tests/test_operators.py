"""Reusable operators against brute-force versions on small hand-made rows
(made up for the tests, with ties, nulls, repeated keys and one hot group)."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfsight.operators.graph import connected_components, pagerank
from shelfsight.operators.intervals import as_of_lookup
from shelfsight.operators.pick import desc_nulls_last, pick_one
from shelfsight.operators.rules import most_specific_rule
from shelfsight.operators.series import densify_days, last_known, next_known


def _vectors(n: int, dim: int, seed: int) -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, dim)).round(1)
    vecs[3] = 0.0  # a zero vector
    vecs[5] = vecs[4]  # an exact tie
    return [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]


def _brute_knn(rows, k, metric, exclude_self):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    out = {}
    for i, q in zip(ids, x):
        dists = []
        for j, c in zip(ids, x):
            if exclude_self and i == j:
                continue
            if i == j:
                d = 0.0
            elif metric == "euclidean":
                d = float(np.sqrt(((q - c) ** 2).sum()))
            else:
                nq, nc = np.linalg.norm(q), np.linalg.norm(c)
                d = 1.0 if nq == 0 or nc == 0 else 1.0 - float(q @ c) / (nq * nc)
            dists.append((round(d, 9), j))
        out[i] = [j for _, j in sorted(dists)[:k]]
    return out


def _components_brute(edges, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    edges = [(1, 2), (2, 3), (3, 1), (10, 11), (11, 12), (12, 13), (13, 14), (20, 21), (21, 20), (30, 30),
             (5, 4), (7, 6), (6, 5)]
    nodes = sorted({n for e in edges for n in e if e[0] != e[1]})
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components_brute(edges, nodes)


def _pagerank_brute(edges, damping=0.85, rounds=500):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b in set(edges):
        out.setdefault(a, []).append(b)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - damping) / n)
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        new += damping * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[idx[b]] += damping * r[idx[a]] / len(targets)
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (1, 3), (4, 1), (5, 4), (2, 6), (1, 2)]  # 6 is dangling, (1, 2) repeated
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    exp = _pagerank_brute(edges)
    assert set(got) == set(exp)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in exp:
        assert got[k] == pytest.approx(exp[k], abs=1e-9)


def test_pagerank_of_empty_graph(spark):
    df = spark.createDataFrame([], "src long, dst long")
    assert pagerank(df).count() == 0


def test_pick_one_keeps_the_first_by_order(spark):
    rows = [(1, "a", 3, None), (1, "b", 5, 1), (1, "c", 5, 2), (2, "d", None, 1), (2, "e", 1, 1), (3, "f", 2, 0),
            (3, "f", 2, 0)]
    df = spark.createDataFrame(rows, "k long, tag string, load long, seq long")
    got = pick_one(df, ["k"], [*desc_nulls_last(F.col("load")), *desc_nulls_last(F.col("seq")), F.col("tag")],
                   counts={"n": F.count(F.lit(1))})
    res = {r.k: (r.tag, r.n) for r in got.collect()}
    assert res == {1: ("c", 3), 2: ("e", 2), 3: ("f", 2)}


def test_most_specific_rule(spark):
    facts = spark.createDataFrame([(1, "Acme", "Snacks", " CHIPS "), (2, "acme", "Drinks", "Cola"), (3, "Other", "X", "Y"),
                                   (4, None, "Snacks", "Chips")],
                                  "fid long, client string, category string, brand string")
    rules = spark.createDataFrame([(10, "ACME", None, None), (11, "Acme", "snacks", None), (12, "Acme", "Snacks", "Chips"),
                                   (13, None, None, None), (9, "Acme", "Snacks", "chips")],
                                  "rid long, client string, category string, brand string")
    got = most_specific_rule(facts, rules, ["fid"], [("client", "client"), ("category", "category"), ("brand", "brand")],
                             "rid")
    res = {r.fid: r.r_rid for r in got.collect()}
    assert res == {1: 9, 2: 10, 3: 13, 4: 13}


@pytest.mark.parametrize("limit", [1000, 1])
def test_as_of_lookup_both_paths(spark, limit):
    t = dt.datetime
    ranges = spark.createDataFrame([("a", t(2021, 1, 1), t(2021, 2, 1), 1.0), ("a", t(2021, 2, 1), None, 2.0),
                                    ("b", t(2021, 1, 15), t(2021, 1, 20), 5.0), ("a", t(2021, 1, 10), t(2021, 1, 12), 9.0),
                                    ("d", t(2020, 6, 1), None, 4.0), ("d", t(2021, 3, 1), None, 6.0)],
                                   "sku string, s timestamp, e timestamp, price double")
    facts = spark.createDataFrame([(1, "a", t(2020, 12, 31)), (2, "a", t(2021, 1, 1)), (3, "a", t(2021, 2, 1)),
                                   (4, "a", t(2030, 1, 1)), (5, "b", t(2021, 1, 20)), (6, "b", t(2021, 1, 16)),
                                   (7, "c", t(2021, 1, 16)), (8, None, t(2021, 1, 16)), (9, "a", None),
                                   (10, "a", t(2021, 1, 11)), (11, "a", t(2021, 1, 12)), (12, "d", t(2021, 2, 28)),
                                   (13, "d", t(2021, 3, 1)), (14, "d", t(2020, 5, 31))],
                                  "id long, sku string, ts timestamp")
    got = as_of_lookup(facts, ranges, "sku", "ts", "s", "e", ["price"], max_broadcast_rows=limit)
    res = {r.id: r.price for r in got.collect()}
    assert res == {1: None, 2: 1.0, 3: 2.0, 4: 2.0, 5: None, 6: 5.0, 7: None, 8: None, 9: None,
                   10: 9.0, 11: 1.0, 12: 4.0, 13: 6.0, 14: None}
    assert got.count() == facts.count()


@pytest.mark.parametrize("limit", [100, 0])
def test_as_of_lookup_settles_equal_starts(spark, limit):
    t = dt.datetime
    ends = [(t(2021, 3, 1), 1.0), (t(2021, 4, 1), 2.0), (t(2021, 4, 1), 3.0), (t(2021, 2, 1), 9.0), (None, 5.0)]
    facts = spark.createDataFrame([(1, "a", t(2021, 1, 5)), (2, "a", t(2021, 3, 5)), (3, "a", t(2021, 5, 5))], "id long, sku string, ts timestamp")
    for order in (ends, ends[::-1]):
        ranges = spark.createDataFrame([("a", t(2021, 1, 1), *x) for x in order], "sku string, s timestamp, e timestamp, price double").coalesce(1)
        got = as_of_lookup(facts, ranges, "sku", "ts", "s", "e", ["price"], max_broadcast_rows=limit)
        assert {r.id: r.price for r in got.collect()} == {1: 3.0, 2: 3.0, 3: 5.0}


def test_densify_and_gap_fills(spark):
    d = dt.date
    rows = [("s1", d(2021, 1, 1), 5.0), ("s1", d(2021, 1, 4), None), ("s1", d(2021, 1, 6), 7.0), ("s2", d(2021, 1, 3), 1.0)]
    df = spark.createDataFrame(rows, "k string, sales_dt date, v double")
    grid = densify_days(df, ["k"])
    got = grid.withColumn("fwd", last_known(F.col("v"), ["k"])).withColumn("bwd", next_known(F.col("v"), ["k"]))
    res = {(r.k, r.sales_dt.day): (r.v, r.is_filled, r.fwd, r.bwd) for r in got.collect()}
    assert len(res) == 7
    assert res[("s1", 2)] == (None, 1, 5.0, 7.0)
    assert res[("s1", 4)] == (None, 0, 5.0, 7.0)
    assert res[("s1", 6)] == (7.0, 0, 7.0, 7.0)
    assert res[("s2", 3)] == (1.0, 0, 1.0, 1.0)
