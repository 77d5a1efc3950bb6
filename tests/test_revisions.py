"""Republished drops, declared row counts, landed files, restored partitions and lasting names, on made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.operators import audits, models, revisions
from tripflow.operators.loading import cleaned_drops
from tripflow.plans import landing, marts, runs
from tripflow.schema import PUBLISHER_COLUMNS, PUBLISHER_SCHEMA, ZONE_SCHEMA
from tripflow.session import new_run_dir
from tripflow.sources.storage import replace_months
from tripflow.sources.tables import TripSources, conform, drop_row_counts

NAN = float("nan")


def trip(minute: int, fare: float | None = 10.0, total: float | None = 12.0, month: int = 1, **changes) -> tuple:
    """One made-up trip of 2024, ten minutes and two miles long."""
    start = dt.datetime(2024, month, 5, 8, minute)
    row = dict.fromkeys(PUBLISHER_COLUMNS, 0.0) | {
        "VendorID": 1, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=10), "passenger_count": 1.0,
        "trip_distance": 2.0, "RatecodeID": 1.0, "store_and_fwd_flag": "N", "PULocationID": 1, "DOLocationID": 2, "payment_type": 1,
        "fare_amount": fare, "total_amount": total,
    }
    return tuple((row | changes).values())


def sources(spark, drops: dict[int, tuple[str, list[tuple]]]) -> TripSources:
    """Drops in landing order: id -> (month, trips)."""
    rows = [(*t, i) for i, (_, trips) in drops.items() for t in trips]
    raw = spark.createDataFrame(rows, StructType([*PUBLISHER_SCHEMA.fields, StructField("drop_id", LongType())]))
    landed = [(i, f"yellow_tripdata_{ym}.parquet", ym, dt.datetime(2024, 6, 1, at), "current") for at, (i, (ym, _)) in enumerate(drops.items())]
    zones = [(1, "North", "Quay", "Core"), (2, "South", "Mill", "Core")]
    return TripSources(
        yellow_raw=raw,
        yellow_raw_legacy=raw.limit(0),
        taxi_zones=spark.createDataFrame(zones, ZONE_SCHEMA),
        trip_drops=spark.createDataFrame(landed, "drop_id long, source_file string, data_month string, landed_at timestamp_ntz, layout string"),
    )


def test_only_amended_trips_are_corrected(spark):
    before = [trip(0), trip(1), trip(2), trip(3), trip(4, NAN), trip(5, RatecodeID=None), trip(6), trip(6)]
    after = [trip(0), trip(1, 11.0, 13.5), trip(2), trip(2, 50.0), trip(4, 9.0), trip(5, 10.0, 11.0, RatecodeID=None), trip(6), trip(6, 8.0, 10.0)]
    src = sources(spark, {7: ("2024-01", before), 3: ("2024-01", after), 5: ("2024-02", [trip(1, 99.0, month=2)])})
    rows = revisions.fare_corrections(conform(src.yellow_raw), src.trip_drops).orderBy("tpep_pickup_datetime").collect()
    got = [(r.drop_id, r.previous_drop_id, r.tpep_pickup_datetime.minute, r.copies, r.old_fare, r.new_fare, r.correction) for r in rows]
    assert got == [(3, 7, 1, 1, 10.0, 11.0, 1.5), (3, 7, 5, 1, 10.0, 10.0, -1.0), (3, 7, 6, 2, 20.0, 18.0, -2.0)]


def test_summary_changes_of_groups_in_one_version(spark):
    src = sources(spark, {1: ("2024-01", [trip(0), trip(1)]), 2: ("2024-01", [trip(0), trip(1, 20.0, 22.0), trip(2, VendorID=2)]), 3: ("2024-02", [trip(1, month=2)])})
    versions = revisions.republished_versions(src.trip_drops, drop_row_counts(src))
    rows = revisions.summary_changes(*[cleaned_drops(src, d) for d in versions], src.taxi_zones).collect()
    got = {(r.vendor_name, r.measure): (r.old_value, r.new_value, r.change) for r in rows}
    assert len(rows) == len(got) == 20
    assert got["Creative Mobile Technologies", "total_revenue"] == (24.0, 34.0, 10.0)
    assert got["Creative Mobile Technologies", "trip_count"] == (2.0, 2.0, 0.0)
    assert got["VeriFone", "trip_count"] == (0.0, 1.0, 1.0)
    assert got["VeriFone", "avg_fare"] == (None, 10.0, None)


def test_a_drop_loads_once_all_declared_rows_have_arrived(spark):
    manifests = spark.createDataFrame([(1, 1), (2, 2), (2, 1), (3, None)], "drop_id long, declared_rows long")
    drops = {1: ("2024-01", [trip(0)]), 2: ("2024-01", [trip(0), trip(1)]), 3: ("2024-02", [trip(0, month=2)]), 4: ("2024-03", [])}
    wh = runs.Warehouse(new_run_dir(spark, "verified"))

    def load() -> list[tuple]:
        out = landing.load_verified_drops(spark, sources(spark, drops), manifests, wh).orderBy("drop_id").collect()
        return [(r.declared_rows, r.arrived_rows, r.complete, r.is_loaded, r.loaded_rows) for r in out]

    early = [(1, 1, True, True, 1), (3, 2, False, False, 0), (None, 1, False, False, 0), (None, 0, False, False, 0)]
    assert load() == early
    log = spark.read.parquet(wh.progress).count()
    assert load() == early
    assert spark.read.parquet(wh.progress).count() == log
    drops[2][1].append(trip(2))
    assert load()[:2] == [(1, 1, True, False, 0), (3, 3, True, True, 3)]
    assert runs.read_loaded(spark, wh).count() == 3


def _land(spark, folder: str, ym: str, trips: list[tuple]) -> None:
    spark.createDataFrame(trips, PUBLISHER_SCHEMA).toDF(*map(str.upper, PUBLISHER_COLUMNS)).write.parquet(f"{folder}/yellow_tripdata_{ym}.parquet")


def test_landed_files_load_restore_and_publish(spark):
    folder, wh = new_run_dir(spark, "landing"), runs.Warehouse(new_run_dir(spark, "landed"))
    zones = sources(spark, {1: ("2024-01", [trip(0)])}).taxi_zones
    _land(spark, folder, "2024-01", [trip(0), trip(1, -1.0), trip(2, 5.0, 6.5)])
    _land(spark, folder, "2024-02", [trip(0, month=2)])
    for _ in range(2):
        got = landing.run_landed_files(spark, folder, zones, wh).orderBy("data_month").collect()
        assert [tuple(r)[1:] for r in got] == [("2024-01", 3, 2, 1, 18.5), ("2024-02", 1, 1, 0, 12.0)]
        assert runs.read_loaded(spark, wh).count() == 3
    with pytest.raises(Exception, match="2024-03"):
        landing.run_landed_files(spark, folder, zones, wh, ["2024-01", "2024-03"])

    old = new_run_dir(spark, "old-layout")
    rows = runs.read_loaded(spark, wh)
    renamed = rows.select(F.lit(1.0).alias("EHAIL_FEE"), *[F.col(c).alias(c.upper()) for c in reversed(rows.columns[:-2]) if c != "airport_fee"], "year", "month")
    renamed.write.partitionBy("year", "month").parquet(old)
    restored = runs.Warehouse(new_run_dir(spark, "restored"))
    for _ in range(2):
        got = landing.restore_trip_table(spark, old, restored)
        want = rows.withColumn("airport_fee", F.lit(None).cast("double"))
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    marts.publish_marts(spark, wh, "made_up_trips")
    view = spark.newSession().table("made_up_trips.stg_yellow_trips")
    staged = models.stage(runs.read_loaded(spark, wh), zones)
    assert view.columns == staged.columns and view.count() == 3
    assert view.exceptAll(staged).isEmpty()
    for _ in range(2):
        later = spark.newSession()
        totals = {r.report: (r.row_count, r.control_total) for r in marts.publish_reports(later, f"{wh.root}/reports", "made_up_trips").collect()}
        assert totals["report_trips_per_month"] == (2, 3.0)
        assert totals["report_vendor_tips"] == (1, 30.5)
        assert later.table("made_up_trips.report_busiest_zones").first()["pu_zone"] == "Quay"


def test_reload_matches_columns_by_name(spark):
    src, wh = sources(spark, {1: ("2024-01", [trip(0), trip(1)])}), runs.Warehouse(new_run_dir(spark, "by-name"))
    rows = cleaned_drops(src, src.trip_drops)
    renamed = rows.select(*[F.col(c).alias(c.upper()) for c in reversed(rows.columns[:-2]) if c != "airport_fee"], "year", "month")
    renamed.write.partitionBy("year", "month").parquet(wh.processed)
    assert runs.reload_month(spark, "2024-01", wh)[0] == 2
    got = runs.read_loaded(spark, wh)
    assert got.exceptAll(rows.withColumn("airport_fee", F.lit(None).cast("double"))).isEmpty()


def test_publishing_again_moves_the_names(spark):
    for fares in ([10.0], [20.0, 30.0]):
        wh = runs.Warehouse(new_run_dir(spark, "published"))
        src = sources(spark, {1: ("2024-01", [trip(i, fare) for i, fare in enumerate(fares)])})
        runs.backfill(spark, src, wh)
        runs.build_models(spark, wh, runs.seed_zone_lookup(spark, src.taxi_zones, wh))
        marts.publish_marts(spark, wh, "moving_trips")
        assert sorted(r.fare_amount for r in spark.newSession().table("moving_trips.stg_yellow_trips").collect()) == fares
        reports = marts.publish_reports(spark.newSession(), f"{wh.root}/reports", "moving_trips")
        assert {r.report: r.control_total for r in reports.collect()}["report_trips_per_month"] == len(fares)


def test_only_damaged_months_are_reloaded(spark):
    trips = {ym: [trip(i, month=m) for i in (0, 1, 1)] for m, ym in enumerate(["2024-01", "2024-02", "2024-03", "2024-04"], 1)}
    src = sources(spark, {m: (ym, rows) for m, (ym, rows) in enumerate(trips.items(), 1)} | {9: ("2024-05", [])})
    wh = runs.Warehouse(new_run_dir(spark, "damaged"))
    rows = cleaned_drops(src, src.trip_drops)
    broken = rows.where("month = 2").union(rows.where("month = 2")).union(rows.where("month = 3").distinct()).union(rows.where("month = 4"))
    replace_months(broken, wh.loaded)
    sound = {r.f for r in runs.read_loaded(spark, wh).where("month = 4").select(F.col("_metadata.file_path").alias("f")).collect()}
    got = [tuple(r) for r in landing.repair_trip_table(spark, src, wh).orderBy("data_month").collect()]
    assert got == [("2024-01", 0, 3, 0, True, 3), ("2024-02", 6, 0, 3, True, 3), ("2024-03", 2, 1, 0, True, 3), ("2024-04", 3, 0, 0, False, 3)]
    assert {r.f for r in runs.read_loaded(spark, wh).where("month = 4").select(F.col("_metadata.file_path").alias("f")).collect()} == sound
    again = landing.repair_trip_table(spark, src, wh).collect()
    assert not any(r.reloaded for r in again) and {r.rows_found for r in again} == {3}


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    """Made-up records of one drop, all from one file: 5,000 differ, and 100 of them come twice."""
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 500)
    own = {"VendorID": F.lit(1), "tpep_pickup_datetime": F.lit(dt.datetime(2024, 1, 1)), "PULocationID": F.col("id") % 5000}
    columns = [own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PUBLISHER_SCHEMA]
    made = spark.range(5100).select(F.lit(7).cast("long").alias("drop_id"), F.lit("2024-01").alias("data_month"), *columns)
    raw = spark.createDataFrame(made.collect(), made.schema).coalesce(1)
    tasks = [r["count"] for r in audits.spread_records(raw).groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) == 11 and max(tasks) < 700
    found = audits.duplicate_records(raw)
    assert [tuple(r) for r in found.collect()] == [(7, "2024-01", 5100, 5000, 100, 100)]
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 2  # the records, then one row of each task and drop
