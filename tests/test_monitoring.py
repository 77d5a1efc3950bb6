"""Monitoring figures on a few made-up trips with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tripflow.operators import graph, monitoring


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_peak_counts_overlaps_across_midnight(spark):
    trips = [("2024-01-01 23:50", "2024-01-02 00:10"), ("2024-01-02 00:05", "2024-01-02 00:10"), ("2024-01-02 00:10", "2024-01-02 00:20")]
    df = spark.createDataFrame([(at(a), at(b)) for a, b in trips], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.trip_date.isoformat(): tuple(r)[1:] for r in monitoring.peak_trips_in_progress(df).collect()}
    assert got == {"2024-01-01": (1, at("2024-01-01 23:50"), 1), "2024-01-02": (2, at("2024-01-02 00:05"), 3)}


def test_fare_drift_skips_no_gap(spark):
    rows = [("2024-01-01", 10.0), ("2024-01-01", 20.0), ("2024-02-01", 18.0), ("2024-04-01", 30.0)]
    df = spark.createDataFrame([(at(m), 1, 2, f) for m, f in rows], "trip_month timestamp_ntz, pu_location_id long, do_location_id long, fare_amount double")
    got = [tuple(r)[3:] for r in monitoring.zone_pair_fare_drift(df).orderBy("trip_month").collect()]
    assert got == [(2, 15.0, None, None, None, None), (1, 18.0, 2, 15.0, 3.0, 20.0), (1, 30.0, None, None, None, None)]


def test_charges_ignore_missing_parts(spark):
    names = ", ".join(f"{c} double" for c in ["total_amount", *monitoring.CHARGES])
    rows = [(2024, 1, 1, 12.0, 10.0, 1.0, None, float("nan"), 0.0, 0.0, 0.0, 0.0), (2024, 1, 1, 5.0, 6.5, *[0.0] * 7)]
    df = spark.createDataFrame(rows, f"year int, month int, vendor_id long, {names}")
    assert [tuple(r) for r in monitoring.charge_reconciliation(df).collect()] == [(2024, 1, 1, 2, 1, 1, 1.0, -1.5)]


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in graph.components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
