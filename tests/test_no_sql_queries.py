"""Queries whose result is not a fixed SQL answer, checked against brute force or their bounds."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tripflow import jobs
from tripflow.operators import approx, graph
from tripflow.operators.loading import fact_trips
from tripflow.sources.tables import read_sources


@pytest.fixture(scope="module")
def fct(spark):
    df = fact_trips(read_sources(spark, data_root("sf0.01"))).cache()
    df.count()
    yield df
    df.unpersist()


def _pairs(fct):
    return [
        (r["pu_location_id"], r["do_location_id"], r["n"])
        for r in fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    ]


def test_pagerank_matches_power_iteration(fct):
    pairs = _pairs(fct)
    nodes = sorted({p[0] for p in pairs} | {p[1] for p in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in pairs:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {row["location_id"]: row["rank"] for row in graph.pagerank(fct).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-7, abs_tol=1e-12), v


def test_components_match_union_find(fct):
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    undirected = defaultdict(int)
    for u, v, c in _pairs(fct):
        if u != v:
            undirected[(min(u, v), max(u, v))] += c
    ids = {r["i"] for r in fct.select(F.col("pu_location_id").alias("i")).union(fct.select("do_location_id")).collect()}
    ids.discard(None)
    for i in ids:
        find(i)
    for (a, b), c in undirected.items():
        if c >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["location_id"]: (r["component_id"], r["component_size"]) for r in graph.connected_components(fct).collect()}
    assert got == expected


def test_distinct_routes_within_five_percent(fct):
    exact = {
        r["trip_month"]: r["n"]
        for r in fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("trip_month")
        .agg(F.count_distinct("pu_location_id", "do_location_id").alias("n"))
        .collect()
    }
    got = approx.approx_distinct_routes_by_month(fct).collect()
    assert {r["trip_month"] for r in got} == set(exact)
    for r in got:
        assert abs(r["distinct_routes"] - exact[r["trip_month"]]) <= 0.05 * exact[r["trip_month"]]


def test_fare_quantiles_within_rank_error(fct):
    fares = defaultdict(list)
    for r in fct.select("trip_month", "fare_amount").collect():
        fares[r["trip_month"]].append(r["fare_amount"])
    for r in approx.approx_fare_quantiles_by_month(fct).collect():
        values = sorted(fares[r["trip_month"]])
        n = len(values)
        assert r["trips"] == n
        for col, p in (("fare_p50", 50), ("fare_p90", 90), ("fare_p99", 99)):
            v = r[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = p / 100 * n
            assert lo <= hi, col
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi, col


def test_top_zone_pairs_meet_heavy_hitter_bounds(fct):
    pairs = _pairs(fct)
    total = sum(c for _, _, c in pairs)
    got = {(r["pu_location_id"], r["do_location_id"]): r["est_trips"] for r in approx.top_zone_pairs(fct).collect()}
    truth = {(u, v): c for u, v, c in pairs}
    for key, c in truth.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.001 * total


def test_sampled_revenue_scales_the_sample(fct):
    rows = approx.sampled_revenue_by_borough(fct).collect()
    total = fct.count()
    sampled = sum(r["sampled_rows"] for r in rows)
    assert abs(sampled - 0.05 * total) < 6 * math.sqrt(0.05 * 0.95 * total)
    for r in rows:
        assert r["est_trips"] == pytest.approx(r["sampled_rows"] / 0.05)
    again = {r["pu_borough"]: r["sampled_rows"] for r in approx.sampled_revenue_by_borough(fct).collect()}
    assert again == {r["pu_borough"]: r["sampled_rows"] for r in rows}


def test_validate_drop_schema_findings(spark):
    rows = {r["drop_id"]: r for r in jobs.validate_drop_schema(spark, data_root("sf0.001")).collect()}
    legacy = [r for r in rows.values() if r["layout"] == "legacy"]
    current = [r for r in rows.values() if r["layout"] == "current"]
    assert legacy and current
    for r in legacy:
        assert r["renamed_columns"] == ["airport_fee"]
        assert r["retyped_columns"] == ["RatecodeID", "passenger_count"]
        assert r["unknown_columns"] == ["ehail_fee"]
        assert r["missing_required"] == [] and r["passed"]
    empty = [r for r in current if not r["has_rows"]]
    assert [r["data_month"] for r in empty] == ["2025-01"] and not empty[0]["passed"]
    assert all(r["passed"] and r["renamed_columns"] == [] for r in current if r["has_rows"])


def test_load_audit_counts_rows_and_files(spark):
    root = data_root("sf0.001")
    audit = {(r["year"], r["month"]): r for r in jobs.load_audit(spark, root).collect()}
    loaded = {
        (r["year"], r["month"]): r["n"]
        for r in jobs.loaded_trips(spark, root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert {k: v["rows_loaded"] for k, v in audit.items()} == loaded
    assert all(v["files_loaded"] >= 1 for v in audit.values())


def test_top_zone_pairs_on_made_up_heavy_hitters(spark):
    # Made-up trips: pair (1, 2) carries 5%, (3, 4) exactly 1%, (5, 6) 0.9%, the rest are spread thin.
    rows = [(1, 2)] * 50 + [(3, 4)] * 10 + [(5, 6)] * 9
    rows += [(100 + i % 200, 400 + i // 200) for i in range(931)]
    rows += [(None, 2)] * 7
    df = spark.createDataFrame(rows, "pu_location_id bigint, do_location_id bigint")
    got = {(r["pu_location_id"], r["do_location_id"]): r["est_trips"] for r in approx.top_zone_pairs(df).collect()}
    assert got == {(1, 2): 50, (3, 4): 10}
