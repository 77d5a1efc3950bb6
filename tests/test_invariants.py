"""Invariants: row accounting across stages, and results independent of zone and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from tripflow import jobs
from tripflow.operators import audits, loading, models
from tripflow.sources.tables import raw_records, read_sources


def test_raw_equals_kept_plus_removed_and_models_keep_rows(spark):
    src = read_sources(spark, data_root("odd"))
    audit = audits.clean_audit(raw_records(src), src.trip_drops).agg(
        F.sum("raw_rows"), F.sum("kept_rows"), F.sum("removed_rows")
    ).first()
    raw_total = src.yellow_raw.join(src.trip_drops.where("layout = 'current'"), "drop_id", "left_semi").count()
    raw_total += src.yellow_raw_legacy.join(src.trip_drops.where("layout = 'legacy'"), "drop_id", "left_semi").count()
    assert audit[0] == raw_total and audit[0] == audit[1] + audit[2]
    staged = models.stage(loading.loaded_trips(src), src.taxi_zones)
    fct = models.fact(staged)
    assert staged.count() == fct.count() == models.monthly_summary(fct).agg(F.sum("trip_count")).first()[0]
    quarantined = audits.quarantine(raw_records(src)).count()
    assert quarantined == audit[2]


def test_results_do_not_depend_on_session_zone_or_partition_count(spark):
    root = data_root("sf0.001")
    names = ["agg_trips_monthly", "daily_trips_revenue", "hourly_demand_by_zone", "stray_month_rows", "cross_month_trips"]
    before = {n: getattr(jobs, n)(spark, root).toPandas() for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for n in names:
            assert_same_rows(getattr(jobs, n)(spark, root).toPandas(), before[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
