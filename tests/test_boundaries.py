"""Hand-built January trips, each one change away from a plain base trip.

The rows are made up for the test. They probe each cleaning rule at its
boundary, the staging filters, code labels, zone joins, sub-second
durations and the two-decimal rounding of tip percentages.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T_

from tripflow.operators import cleaning, models, reports
from tripflow.schema import PUBLISHER_SCHEMA, ZONE_SCHEMA

T = dt.datetime
BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=T(2024, 1, 15, 10, 0, 0),
    tpep_dropoff_datetime=T(2024, 1, 15, 10, 10, 0),
    passenger_count=1.0,
    trip_distance=2.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.0,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=0.0,
    total_amount=13.0,
    congestion_surcharge=0.0,
    Airport_fee=0.0,
)

CHANGES = {
    1: {},
    2: {"tpep_pickup_datetime": None},
    3: {"tpep_dropoff_datetime": None},
    4: {"passenger_count": None},
    5: {"trip_distance": None},
    6: {"fare_amount": None},
    7: {"total_amount": None},
    8: {"fare_amount": float("nan")},
    9: {"fare_amount": -0.01},
    10: {"total_amount": -0.01},
    11: {"trip_distance": -0.1},
    12: {"trip_distance": 500.01},
    13: {"passenger_count": 0.0},
    14: {"tpep_pickup_datetime": T(2023, 12, 31, 23, 59, 59)},
    15: {"tpep_pickup_datetime": T(2024, 2, 1, 0, 0, 0)},
    16: {"tpep_pickup_datetime": T(2023, 1, 15, 10, 0, 0)},
    17: {"trip_distance": 0.0},
    18: {"tpep_dropoff_datetime": T(2024, 1, 15, 10, 0, 0)},
    19: {"tpep_dropoff_datetime": T(2024, 1, 15, 9, 55, 0)},
    20: {"tpep_dropoff_datetime": T(2024, 1, 15, 18, 0, 0)},
    21: {"fare_amount": 200.0},
    22: {"trip_distance": 500.0},
    23: {"tpep_pickup_datetime": T(2024, 1, 31, 23, 59, 59), "tpep_dropoff_datetime": T(2024, 2, 1, 0, 9, 59)},
    24: {"tpep_dropoff_datetime": T(2024, 1, 15, 17, 59, 59)},
    25: {"fare_amount": 199.98},
    26: {"fare_amount": 0.0},
    27: {"tip_amount": None},
    28: {"tip_amount": -1.0},
    29: {"VendorID": 6, "payment_type": 0, "RatecodeID": 99.0, "store_and_fwd_flag": "y"},
    30: {"VendorID": None, "payment_type": None, "RatecodeID": None, "store_and_fwd_flag": None},
    31: {"PULocationID": 999, "DOLocationID": None},
    32: {},
    33: {
        "tpep_pickup_datetime": T(2024, 1, 15, 10, 0, 0, 900000),
        "tpep_dropoff_datetime": T(2024, 1, 15, 10, 0, 1, 100000),
    },
    34: {"fare_amount": 200.0, "trip_distance": 4.0, "tip_amount": 0.57},
}

REASONS = {
    **{i: "missing_required" for i in range(2, 9)},
    9: "negative_fare",
    10: "negative_total",
    11: "distance_out_of_range",
    12: "distance_out_of_range",
    13: "bad_passenger_count",
    14: "outside_month",
    15: "outside_month",
    16: "outside_month",
}


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    for i, change in CHANGES.items():
        rec = {**BASE, **change}
        rows.append(tuple(rec[f.name] for f in PUBLISHER_SCHEMA.fields) + (i,))
    schema = T_.StructType(list(PUBLISHER_SCHEMA.fields) + [T_.StructField("row_no", T_.IntegerType())])
    raw = spark.createDataFrame(rows, schema)
    zones = spark.createDataFrame(
        [(1, "Brooklyn", "Park Slope", "Outer"), (2, "Manhattan", "Midtown", "Core")], ZONE_SCHEMA
    )
    loaded = cleaning.clean_month(raw, 2024, 1, extra=("row_no",))
    return raw, loaded, zones


def _by_row(df):
    return {r["row_no"]: r for r in df.collect()}


def test_cleaning_keeps_and_rejects_by_rule(frames):
    raw, loaded, _ = frames
    kept = _by_row(loaded)
    assert sorted(kept) == [1] + list(range(17, 35))
    reasons = {
        r["row_no"]: r["reason"]
        for r in raw.select("row_no", cleaning.reject_reason(2024, 1).alias("reason")).collect()
    }
    for i in CHANGES:
        assert reasons[i] == REASONS.get(i), i


def test_derived_measures(frames):
    _, loaded, _ = frames
    kept = _by_row(loaded)
    assert kept[1]["trip_duration_minutes"] == 10.0
    assert kept[1]["cost_per_mile"] == 5.0
    assert kept[17]["cost_per_mile"] is None
    assert kept[19]["trip_duration_minutes"] == -5.0
    assert kept[22]["cost_per_mile"] == pytest.approx(0.02)
    assert kept[24]["trip_duration_minutes"] == pytest.approx(479.98333333)
    assert kept[33]["trip_duration_minutes"] == pytest.approx(1 / 60)
    assert kept[23]["pickup_datetime"].month == 1


def test_staging_and_fact(spark, frames):
    raw, _, zones = frames
    loaded = cleaning.clean_month(raw, 2024, 1, extra=("row_no",))
    staged = models.plausible_cost(models.plausible_duration(loaded))
    assert sorted(r["row_no"] for r in staged.collect()) == [1] + list(range(22, 35))
    staged_rows = models.stage(loaded, zones)
    assert staged_rows.count() == 14
    fct = models.fact(staged_rows)
    assert fct.count() == 14
    assert len(fct.columns) == 28
    tips = sorted((r["tip_pct"] for r in fct.collect()), key=lambda v: (v is None, v if v is not None else 0))
    assert tips.count(None) == 2
    assert -10.0 in tips and 1.0 in tips and 0.29 in tips


def test_labels_and_zones(spark, frames):
    raw, _, zones = frames
    loaded = cleaning.clean_month(raw, 2024, 1, extra=("row_no",))
    dims = zones.select("LocationID", "Borough", "Zone")
    labelled = models.with_zone(models.with_zone(models.with_labels(loaded), dims, "pu"), dims, "do")
    rows = _by_row(labelled)
    for i in (29, 30):
        r = rows[i]
        assert (r["vendor_name"], r["payment_type_desc"], r["ratecode_desc"], r["store_and_fwd_desc"]) == ("Unknown",) * 4
    r1 = rows[1]
    assert (r1["vendor_name"], r1["payment_type_desc"], r1["ratecode_desc"], r1["store_and_fwd_desc"]) == (
        "Creative Mobile Technologies",
        "Credit Card",
        "Standard Rate",
        "Live Trip",
    )
    assert (r1["pu_borough"], r1["do_borough"]) == ("Brooklyn", "Manhattan")
    r31 = rows[31]
    assert (r31["pu_borough"], r31["pu_zone"], r31["do_borough"], r31["do_zone"]) == (None,) * 4
    assert r1["trip_month"] == T(2024, 1, 1)


def test_monthly_summary_groups(spark, frames):
    raw, _, zones = frames
    loaded = cleaning.clean_month(raw, 2024, 1)
    summary = models.monthly_summary(models.fact(models.stage(loaded, zones))).collect()
    assert [(r["vendor_name"], r["payment_type_desc"], r["pu_borough"], r["trip_count"]) for r in summary] == [
        ("Creative Mobile Technologies", "Credit Card", "Brooklyn", 11),
        ("Creative Mobile Technologies", "Credit Card", None, 1),
        ("Unknown", "Unknown", "Brooklyn", 2),
    ]
    top = summary[0]
    expected = dict(
        total_passengers=11.0,
        avg_trip_distance_miles=47.45,
        avg_trip_duration_minutes=51.82,
        avg_fare=43.63,
        avg_tip=1.56,
        avg_tip_pct=12.37,
        avg_total_amount=13.0,
        total_revenue=143.0,
        avg_cost_per_mile=16.82,
    )
    for k, v in expected.items():
        assert math.isclose(top[k], v, abs_tol=1e-9), k


def test_round2_breaks_ties_away_from_zero(spark):
    from tripflow.functions.columns import round2

    vals = [0.285, -0.285, 1.005, 2.675, 0.0, None]
    df = spark.createDataFrame([Row(v=v) for v in vals], "v double")
    got = [r["r"] for r in df.select(round2("v").alias("r")).collect()]
    assert got == [0.29, -0.29, 1.01, 2.68, 0.0, None]


def test_reports_order_ties_and_missing_values(spark):
    """Most trips first; of equally many the smaller name, a missing one last. Months ascend, a missing one last."""
    rows = [("B", 2), (None, 3), ("A", 3), ("C", 3), ("D", 3), ("E", 1), (None, 1)]
    df = spark.createDataFrame(rows, "name string, trips int").repartition(4)
    assert [tuple(r) for r in reports.top_k(df, "trips", 5, ties=["name"]).collect()] == [("A", 3), ("C", 3), ("D", 3), (None, 3), ("B", 2)]
    assert [r.name for r in reports.ordered(df, ["name", "trips"]).collect()] == ["A", "B", "C", "D", "E", None, None]
    assert [r.trips for r in reports.ordered(df, ["name", "trips"]).collect()][-2:] == [1, 3]
    gaps = spark.createDataFrame([("x", None), ("y", 2), ("z", 5)], "name string, trips int")
    assert [r.name for r in reports.ordered(gaps, ["trips"], descending=["trips"]).collect()] == ["z", "y", "x"]


def test_busiest_zones_keep_their_order_at_the_cut(spark):
    zones = [(f"Zone {i:02d}", 3 if i % 2 else 2) for i in range(45)] + [(None, 3)]
    trips = [("X", zone, float(i)) for zone, n in zones for i in range(n)]
    df = spark.createDataFrame(trips, "pu_borough string, pu_zone string, fare_amount double").repartition(5)
    want = [f"Zone {i:02d}" for i in range(45) if i % 2][:20]
    assert [r.pu_zone for r in reports.busiest_zones(df).collect()] == want
