"""Store network, engine choice, text labels, service reports and event streams on hand-made rows, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfsight.operators.graph import hops_from
from shelfsight.plans import network, service, text_labels

DAY = dt.date(2023, 1, 2)  # a Monday


def plain_network(edges: set[tuple[int, int]]) -> dict[int, tuple]:
    near = collections.defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    hub = min(near, key=lambda n: (-len(near[n]), n))
    hops, layer = {hub: 0}, [hub]
    while layer:
        layer = [m for m in {m for n in layer for m in near[n]} if m not in hops]
        hops |= dict.fromkeys(layer, max(hops.values()) + 1)
    label = {n: n for n in near}
    for _ in range(5):
        votes = {n: collections.Counter(label[m] for m in near[n]) for n in near}
        label = {n: min(v, key=lambda c: (-v[c], c)) for n, v in votes.items()}
    return {n: (sum(b in near[a] for a, b in itertools.combinations(near[n], 2)), hops.get(n), label[n]) for n in near}


def test_network_matches_a_plain_version(spark):
    draw = random.Random(3)
    edges = {(a, b) for a, b in itertools.combinations(range(60), 2) if a // 15 == b // 15 and draw.random() < 0.35 or draw.random() < 0.01}
    edges |= {(0, n) for n in range(1, 40)} | {(100, 101), (101, 102)}  # a hub, and stores out of its reach
    rows = spark.createDataFrame([*edges, *[(b, a) for a, b in list(edges)[:30]], (7, 7)], "src long, dst long")
    got = {r[0]: tuple(r)[1:] for r in network.network_frame(rows).collect()}
    assert got == plain_network(edges)


def test_no_edges_no_network(spark):
    assert network.network_frame(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_hops_along_a_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.node: r.hops for r in hops_from(chain, spark.range(3, 4).toDF("node")).collect()} == {n: abs(n - 3) for n in range(41)}


def test_text_labels_are_learnt_from_training_rows_only(spark):
    draw = random.Random(1)
    good, bad, other = ["calm", "clear", "proof"], ["spam", "win", "cash"], [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(draw.choices(other, k=12) + draw.choices(bad if i % 3 else good, k=2)), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, ""), (902, "calm proof")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(902, None), (999, 1)], "doc_id long, quality int")
    parted = text_labels.with_part(labels)
    scored = text_labels.classify(docs, parted).cache()
    assert scored.count() == 402 and scored.where("prob_good is null or prob_good not between 0 and 1").isEmpty()
    assert {r.doc_id for r in scored.where("part = 'unlabelled'").collect()} == {901, 902}
    assert 40 < scored.where("part = 'test'").count() < 120
    assert text_labels.area_under_curve(scored) > 0.95
    assert text_labels.classify(docs, parted.where("part != 'train'")).where("prob_good != 0.5").isEmpty()


RESPONSES = "response_id long, call_id long, organization_unit_num long, retailer_item_id string, call_date date, standard_response_cd string"
MEASURED = "response_id long, retailer_item_id string, call_date date, is_complete boolean, total_effect_value decimal(15,2)"


def test_minutes_are_shared_among_all_responses_of_a_call(spark):
    responses = spark.createDataFrame([(1, 10, 1, "a", DAY, "FIX"), (2, 10, 1, "b", DAY, None), (3, 10, 1, "c", DAY, "ORDER"), (4, 11, 1, "a", DAY, "FIX"), (5, 12, 1, "a", DAY, "FIX")], RESPONSES)
    calls = spark.createDataFrame([(10, 30.0), (11, 5.0)], "call_id long, duration_min double")
    measured = spark.createDataFrame([(1, "a", DAY, True, Decimal(6)), (3, "c", DAY, False, None), (4, "a", DAY, True, Decimal(9)), (5, "a", DAY, True, Decimal(99))], MEASURED)
    assert [tuple(r) for r in service.time_value_frame(responses, calls, measured).collect()] == [("FIX", 2, 15.0, Decimal(15), 60.0)]


def test_report_counts_every_part_of_the_service(spark):
    later = DAY + dt.timedelta(1)
    sold = spark.createDataFrame([(1, "a", DAY), (2, "a", DAY), (1, "x", DAY)], "organization_unit_num long, retailer_item_id string, sales_dt date")
    alerts = spark.createDataFrame([("a", DAY), ("b", later)], "retailer_item_id string, sales_dt date")
    responses = spark.createDataFrame([(1, 10, 1, "a", later, "FIX"), (2, 10, 1, "b", later, None), (3, 10, 1, "b", DAY, "FIX")], RESPONSES)
    measured = spark.createDataFrame([(1, "a", later, True, Decimal("2.50")), (3, "b", DAY, False, None)], MEASURED)
    items = spark.createDataFrame([("a", "acme"), ("b", "bolt")], "retailer_item_id string, client string")
    report = service.visibility_frame(sold, alerts, responses, measured, items)
    assert {tuple(r) for r in report.collect()} == {("acme", DAY, 2, 1, 0, 0, Decimal(0)), ("unknown", DAY, 1, 0, 0, 0, Decimal(0)), ("acme", later, 0, 0, 1, 1, Decimal("2.50")),
                                                    ("bolt", later, 0, 1, 0, 0, Decimal(0)), ("bolt", DAY, 0, 0, 1, 0, Decimal(0))}
    months = {r.client: tuple(r)[2:] for r in service.month_frame(report).collect()}
    assert months == {"acme": (1, 1, 22), "bolt": (1, 0, 22), "unknown": (0, 0, 22)}
