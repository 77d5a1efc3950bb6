"""Shared rides, releases, cabs, travel times, demand shifts and stored routes, on made-up trips and against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from tripflow import jobs
from tripflow.operators import demand_shifts, graph, loading, models, monitoring, release, revisions, routes, sharing, zone_hours
from tripflow.schema import TRIP_IDENTITY
from tripflow.session import new_run_dir
from tripflow.sources.tables import read_sources

DAY = dt.datetime(2024, 3, 5)
SCHEMA = ", ".join(
    f"{c} {'timestamp_ntz' if c.endswith('time') else 'string' if c.endswith('flag') else 'bigint' if c.endswith('_id') else 'double'}" for c in TRIP_IDENTITY
) + ", pu_borough string, do_borough string, trip_duration_minutes double"


def trips(spark, rows: list[dict]):
    """Fact rows of made-up trips: ten minutes from zone 1 to zone 2 unless a row says otherwise."""
    plain = {"pickup_datetime": DAY, "vendor_id": 1, "pu_location_id": 1, "do_location_id": 2, "passenger_count": 1.0, "fare_amount": 9.0, "total_amount": 11.0, "trip_duration_minutes": 10.0}
    rows = [plain | {"dropoff_datetime": r.get("pickup_datetime", DAY) + dt.timedelta(minutes=10)} | r for r in rows]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMA).repartition(3)


def greedy_pairs(rows: list[dict], seconds: int = 300, seats: int = 4) -> Counter:
    """Takes the closest possible pair of all that are left, again and again."""
    order = sorted({(r["pu_location_id"], r["do_location_id"], r["pickup_datetime"], r["dropoff_datetime"], r["passenger_count"], r["fare_amount"]) for r in rows})
    pairs = []
    for i, a in enumerate(order):
        for j in range(i + 1, len(order)):
            b = order[j]
            gap = b[2] - a[2]
            if a[:2] == b[:2] and gap <= dt.timedelta(seconds=seconds) and a[4] + b[4] <= seats:
                pairs.append((gap, a[2:5], b[2:5], i, j))
    used, out = set(), Counter()
    for _, a, b, i, j in sorted(pairs):
        if i not in used and j not in used:
            used |= {i, j}
            out[order[i][0], order[i][1], a[0], a[1], b[0], b[1], a[2] + b[2]] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_rides_pair_closest_first(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(500):
        start = DAY + dt.timedelta(hours=9, minutes=50, seconds=rng.choice([0, rng.randrange(2400), 60 * rng.randrange(40)]))
        rows.append({
            "pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=rng.randint(1, 3)), "pu_location_id": rng.choice([1, 1, 2, 3]),
            "do_location_id": rng.choice([4, 4, 5]), "passenger_count": float(rng.choice([1, 1, 2, 3, 4, 6])), "fare_amount": float(rng.randint(1, 50)),
        })
    rows += rows[:40]  # repeats of one record are one trip
    got = Counter(tuple(r) for r in sharing.shareable_trips(trips(spark, [*rows, {"pu_location_id": None}])).collect())
    assert got == greedy_pairs(rows)


def test_no_trips_no_rides(spark):
    assert sharing.shareable_trips(trips(spark, [{}]).limit(0)).count() == 0
    assert sharing.shareable_trips(trips(spark, [{"passenger_count": 5.0}, {"passenger_count": 2.5}])).count() == 0


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def plain_release(rows: list[dict], least: int) -> Counter:
    left, out = list({tuple(sorted((k, str(v)) for k, v in r.items())): r for r in rows}.values()), Counter()
    for step, parts in enumerate([{}, {}, {"hour": 0}, {"hour": 0, "day": 1}], 1):
        groups = defaultdict(list)
        for r in left:
            zones = (r["pu_location_id"], r["do_location_id"]) if step == 1 else (None, None)
            groups[r["pickup_datetime"].replace(minute=0, second=0, **parts), *zones, r["pu_borough"], r["do_borough"]].append(r)
        left = []
        for key, group in groups.items():
            if len(group) < least:
                left += group
            else:
                out.update((step, *key, r["fare_amount"]) for r in group)
    return out


def test_released_trips_hide_among_others(spark):
    rng = random.Random(4)
    rows = []
    for i in range(700):
        start = DAY + dt.timedelta(days=rng.choice([0, 0, 1, 40, 41, 80 + i % 25]), hours=rng.choice([1, 1, 2, 3, rng.randrange(24)]), seconds=i)
        rows.append({"pickup_datetime": start, "pu_location_id": rng.choice([1, 2, 3, None]), "do_location_id": rng.choice([1, 1, 2]), "fare_amount": float(i), "pu_borough": rng.choice(["A", "A", None]), "do_borough": rng.choice(["A", "A", "A", "B"])})
    folder = new_run_dir(spark, "release-test")
    shown, withheld = release.release_trips(trips(spark, [*rows, *rows[:50]]), folder, least=5)
    want = plain_release(rows, 5)
    assert Counter(tuple(r)[:7] for r in shown.collect()) == want
    assert {d for d, *_ in want} == {1, 2, 3, 4}
    assert withheld.agg({"withheld_trips": "sum"}).first()[0] == 700 - want.total() > 0


def test_cabs_brought_in_for_pickups_without_one(spark):
    rows = [("05 08:00", 1, "05 08:30", 2), ("05 08:30", 2, "05 09:00", 1), ("05 08:30", 2, "05 09:00", 1), ("05 09:00", 1, "06 00:10", 1), ("05 23:59", None, "05 23:59", 3)]
    frame = trips(spark, [{"pickup_datetime": at(a), "pu_location_id": p, "dropoff_datetime": at(b), "do_location_id": d} for a, p, b, d in rows])
    got = {(r.location_id, r.trip_date.day): tuple(r)[2:] for r in monitoring.cabs_to_reposition(frame).collect()}
    assert got == {(1, 5): (2, 2, 1, 1), (2, 5): (2, 1, 1, 0), (1, 6): (0, 1, 0, 1), (3, 5): (0, 1, 0, 1)}


def test_quickest_chains_of_zones(spark):
    rng = random.Random(6)
    nodes = range(30)
    links = {(a, b): float(rng.randint(1, 60)) for a in nodes for b in nodes if a != b and rng.random() < 0.07} | {(100 + i, 101 + i): 1.0 for i in range(40)}
    best = {**links}
    everyone = sorted({x for link in links for x in link})
    for via in everyone:
        for a in everyone:
            for b in everyone:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), np.inf), best[a, via] + best[via, b])
    rows = [{"pu_location_id": a, "do_location_id": b, "trip_duration_minutes": cost + d} for (a, b), cost in links.items() for d in (-0.5, 0.0, 0.0, 3.0)]
    got = graph.zone_travel_times(trips(spark, [*rows, {"pu_location_id": 1, "do_location_id": 1}, {"do_location_id": None}])).collect()
    assert {(r.pu_location_id, r.do_location_id): r.quickest_minutes for r in got} == best
    assert {(r.pu_location_id, r.do_location_id): r.direct_minutes for r in got if r.direct_trips} == links
    assert graph.zone_travel_times(trips(spark, [{}]).limit(0)).count() == 0


def test_lasting_shifts_are_found_and_noise_is_not(spark):
    rng = random.Random(8)
    levels = {1: [20] * 200, 2: [20] * 80 + [40] * 60 + [10] * 60, 3: [5] * 100 + [60] * 3 + [5] * 97}
    rows = [{"pickup_datetime": DAY + dt.timedelta(days=d), "pu_location_id": z, "fare_amount": float(i)} for z, days in levels.items() for d, n in enumerate(days) for i in range(n + rng.randint(-3, 3))]
    got = {(r.pu_location_id, (r.change_date - DAY.date()).days): (r.mean_before, r.mean_after) for r in demand_shifts.demand_change_points(trips(spark, rows)).collect()}
    assert sorted(got) == [(2, 80), (2, 140)]
    assert got[2, 80] == pytest.approx((20, 40), abs=1) and got[2, 140] == pytest.approx((40, 10), abs=1)


def test_splits_equal_a_plain_search():
    rng = np.random.default_rng(2)

    def spread(part: list[int]) -> float:
        return sum((v - np.mean(part)) ** 2 for v in part)

    def plain(x: list[int]) -> list[int]:
        found = [(spread(x) - spread(x[:i]) - spread(x[i:]), -i) for i in range(5, len(x) - 4)]
        if not found:
            return []
        gain, at = max(found)
        if gain <= 1e-9 or gain * (len(x) - 2) < 10 * (spread(x) - gain):
            return []
        return [*plain(x[:-at]), -at, *[i - at for i in plain(x[-at:])]]

    for _ in range(60):
        x = np.concatenate([rng.poisson(rng.integers(1, 30), rng.integers(3, 25)) for _ in range(3)])
        assert list(demand_shifts.splits(x, 5, 10)) == plain(x.tolist())
        assert list(demand_shifts.splits(2 * x, 5, 10)) == plain(x.tolist())


def test_routes_of_any_span_from_stored_days(spark):
    rng = random.Random(3)
    days = [d for d in range(120) if d not in range(40, 52)]
    rows = [{"pickup_datetime": DAY + dt.timedelta(days=d), "pu_location_id": rng.randint(1, 60), "do_location_id": rng.randint(1, 40)} for d in days for _ in range(40)]
    folder = new_run_dir(spark, "routes-test")
    routes.renew_days(trips(spark, rows), folder)

    def check(rows: list[dict]) -> None:
        seen = [{(r["pu_location_id"], r["do_location_id"]) for r in rows if (r["pickup_datetime"] - DAY).days == d} for d in range(120)]
        got = {(r.trip_date - DAY.date()).days: r for r in routes.rolling_distinct_routes(spark, folder).collect()}
        assert sorted(got) == [d for d in range(120) if seen[d]]
        for d, r in got.items():
            for n in (7, 28, 91):
                assert r[f"routes_{n}d"] == pytest.approx(len(set().union(*seen[max(0, d - n + 1) : d + 1])), rel=0.05)

    check(rows)
    april = [r for r in rows if r["pickup_datetime"].month == 4][:300]
    routes.renew_days(trips(spark, april), folder, [(2024, 4)])
    check([r for r in rows if r["pickup_datetime"].month != 4] + april)
    assert routes.distinct_routes(spark, folder, "2030-01-01", "2030-02-01") == 0


def test_estimates_of_hours_that_were_not_learned(spark):
    """Made-up zones with two daily rhythms; the mean of a zone's other hours is a poor guess."""
    rhythm = [[1 + 6 * (7 <= h <= 10) for h in range(24)], [1 + 5 * (h >= 18) for h in range(24)]]
    rows = [{"pickup_datetime": DAY + dt.timedelta(hours=h, seconds=i), "pu_location_id": z} for z in range(1, 31) for h in range(24) for i in range((z % 5 + 1) * rhythm[z % 2][h])]
    got = zone_hours.zone_hour_estimates(trips(spark, rows), new_run_dir(spark, "zone-hours-test")).collect()
    assert len(got) == 30 * 24 and all(r.estimated_trips >= 0 for r in got)
    means = {z: np.mean([r.trips for r in got if r.pu_location_id == z and not r.held_out]) for z in range(1, 31)}
    out = [r for r in got if r.held_out]
    assert {(r.pu_location_id + r.pickup_hour) % 8 for r in out} == {0}
    error, guess = (np.sqrt(np.mean([(e - r.trips) ** 2 for r, e in zip(out, x)])) for x in ([r.estimated_trips for r in out], [means[r.pu_location_id] for r in out]))
    assert error < 0.5 * guess


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_subtotals_match_reference_sql(spark, duck_cache, scale):
    want = duck_cache(data_root(scale)).execute(loading.with_model_ctes(models.SUMMARY_SUBTOTALS_SQL)).df()
    assert_same_rows(jobs.summary_subtotals(spark, data_root(scale)).toPandas(), want)


def test_subtotals_tell_a_missing_borough_from_all(spark):
    fct = jobs.fact_rows(spark, data_root("odd"))
    totals = models.summary_subtotals(fct).groupBy("grouped_by").agg(F.sum("trip_count").alias("n")).collect()
    assert len(totals) == 16 and {r.n for r in totals} == {fct.count()}
    assert models.summary_subtotals(fct.where(F.lit(False))).count() == 0


def test_summary_as_known_at_each_months_end(spark):
    """Equal to summing up only the drops landed by then, month by month."""
    src = read_sources(spark, data_root("sf0.001"))
    got = revisions.restated_summary(src).toPandas()
    months = sorted(got["as_of_month"].unique())
    span = src.trip_drops.selectExpr("min(landed_at) a", "max(landed_at) b").first()
    assert len(months) == (span.b.year - span.a.year) * 12 + span.b.month - span.a.month + 1
    for month in [months[0], months[len(months) // 2], months[-2], months[-1]]:
        end = month.to_pydatetime() if hasattr(month, "to_pydatetime") else month.astype("datetime64[us]").item()
        end = (end.replace(day=28) + dt.timedelta(days=5)).replace(day=1) - dt.timedelta(microseconds=1)
        known = models.monthly_summary(models.fact(models.stage(loading.loaded_trips(src, end), src.taxi_zones))).toPandas()
        assert_same_rows(got[got["as_of_month"] == month].drop(columns="as_of_month"), known)
