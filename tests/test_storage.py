"""Month replacement, reloads, backfill resumption, incremental marks and check failures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_root
from tripflow import jobs
from tripflow.operators import loading, models, quality
from tripflow.plans import runs
from tripflow.schema import LOADED_COLUMNS
from tripflow.sources import storage
from tripflow.sources.tables import conform, read_sources


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, data_root("sf0.001"))


def _wh() -> runs.Warehouse:
    return runs.Warehouse(tempfile.mkdtemp(prefix="wh-"))


def _rows(df):
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=key)


def _months(spark, root):
    return {(r["year"], r["month"]): r["n"] for r in storage.read_table(spark, root).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def test_rerun_of_a_month_adds_no_duplicates(spark, src):
    wh = _wh()
    runs.transform_month(spark, src, "2024-01", wh)
    runs.reload_month(spark, "2024-01", wh)
    once = _rows(runs.read_loaded(spark, wh))
    runs.transform_month(spark, src, "2024-01", wh)
    runs.reload_month(spark, "2024-01", wh)
    assert _rows(runs.read_loaded(spark, wh)) == once
    assert len(once) > 0


def test_correction_replaces_one_month_only(spark, src):
    wh = _wh()
    for ym in ("2024-01", "2024-02"):
        runs.transform_month(spark, src, ym, wh)
        runs.reload_month(spark, ym, wh)
    before = _months(spark, wh.loaded)
    smaller = runs.read_loaded(spark, wh).where(F.col("month") == 1).limit(5)
    smaller = spark.createDataFrame(smaller.collect(), smaller.schema)
    storage.replace_month(smaller, wh.loaded, "2024-01")
    after = _months(spark, wh.loaded)
    assert after[(2024, 1)] == 5
    assert after[(2024, 2)] == before[(2024, 2)]


def test_empty_month_is_cleared(spark, src):
    wh = _wh()
    for ym in ("2024-01", "2024-02"):
        runs.transform_month(spark, src, ym, wh)
        runs.reload_month(spark, ym, wh)
    feb = _months(spark, wh.loaded)[(2024, 2)]
    empty = runs.read_loaded(spark, wh).limit(0)
    assert storage.replace_month(empty, wh.loaded, "2024-01") == 0
    after = _months(spark, wh.loaded)
    assert (2024, 1) not in after
    assert after[(2024, 2)] == feb


def test_month_one_never_touches_months_ten_to_twelve(spark):
    root = tempfile.mkdtemp(prefix="prefix-")
    df = spark.createDataFrame([(2023, m, m * 10) for m in (1, 10, 11, 12)], "year int, month int, v int")
    storage.replace_months(df, root)
    storage.replace_month(spark.createDataFrame([(2023, 1, 7)], df.schema), root, "2023-01")
    got = {(r["month"], r["v"]) for r in storage.read_table(spark, root).collect()}
    assert got == {(1, 7), (10, 100), (11, 110), (12, 120)}
    assert storage.read_partition(spark, root, "2023-01").count() == 1


def test_year_end_delete_keeps_next_january(spark):
    root = tempfile.mkdtemp(prefix="yearend-")
    df = spark.createDataFrame([(2023, 12, 1), (2024, 1, 2)], "year int, month int, v int")
    storage.replace_months(df, root)
    storage.replace_month(df.limit(0), root, "2023-12")
    assert [(r["year"], r["month"]) for r in storage.read_table(spark, root).collect()] == [(2024, 1)]


def test_delete_month_empties_only_that_month(spark):
    root = tempfile.mkdtemp(prefix="delete-")
    df = spark.createDataFrame([(2023, 12, 1), (2024, 1, 2), (2024, 1, 3)], "year int, month int, v int")
    storage.replace_months(df, root)
    storage.delete_month(spark, root, "2024-01")
    assert [(r["year"], r["month"], r["v"]) for r in storage.read_table(spark, root).collect()] == [(2023, 12, 1)]


def test_partition_read_ignores_stray_files(spark):
    root = tempfile.mkdtemp(prefix="stray-")
    df = spark.createDataFrame([(2024, 3, 1), (2024, 3, 2)], "year int, month int, v int")
    storage.replace_months(df, root)
    leaf = storage.month_dir(root, 2024, 3)
    with open(os.path.join(leaf, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    open(os.path.join(leaf, "_SUCCESS"), "w").close()
    assert storage.read_partition(spark, root, "2024-03").count() == 2


def test_conform_handles_name_and_type_drift(spark):
    schema = T.StructType(
        [
            T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
            T.StructField("passenger_count", T.LongType()),
            T.StructField("airport_fee", T.DoubleType()),
            T.StructField("ehail_fee", T.DoubleType()),
            T.StructField("drop_id", T.LongType()),
        ]
    )
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8), 2, 1.75, 9.0, 5)], schema)
    out = conform(df)
    assert out.schema["passenger_count"].dataType == T.DoubleType()
    assert "ehail_fee" not in out.columns and len(out.columns) == 20
    row = out.first()
    assert row["Airport_fee"] == 1.75 and row["passenger_count"] == 2.0 and row["congestion_surcharge"] is None


def test_zone_lookup_reads_from_csv_with_its_schema(spark, src):
    from tripflow.sources.tables import read_zone_lookup

    path = tempfile.mkdtemp(prefix="zones-csv-")
    src.taxi_zones.coalesce(1).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    back = read_zone_lookup(spark, path, fmt="csv")
    assert back.schema == read_zone_lookup(spark, data_root("sf0.001") + "/taxi_zones.parquet").schema
    assert _rows(back) == _rows(src.taxi_zones)


def test_transform_reports_counts_before_and_after_filtering(spark, src):
    from tripflow.operators import audits
    from tripflow.sources.tables import raw_records

    wh = _wh()
    result = runs.transform_month(spark, src, "2024-02", wh)
    audit = {r["drop_id"]: r for r in audits.clean_audit(raw_records(src), src.trip_drops).collect()}
    assert (result.raw_rows, result.kept_rows) == (audit[result.drop_id]["raw_rows"], audit[result.drop_id]["kept_rows"])
    assert storage.read_partition(spark, wh.processed, "2024-02").count() == result.kept_rows
    latest = src.trip_drops.where("data_month = '2024-02'").orderBy(F.col("landed_at").desc()).first()
    assert result.drop_id == latest["drop_id"]


def test_build_models_publishes_view_and_tables(spark, src):
    wh = _wh()
    runs.backfill(spark, src, wh)
    zones = runs.seed_zone_lookup(spark, src.taxi_zones, wh)
    results = runs.build_models(spark, wh, zones).collect()
    assert len(results) == 10 and all(r["passed"] for r in results)
    assert spark.table("stg_yellow_trips").count() == spark.table("fct_trips").count()
    assert spark.table("agg_trips_monthly").agg(F.sum("trip_count")).first()[0] == spark.table("fct_trips").count()
    assert os.path.isdir(wh.fct) and os.path.isdir(wh.agg)


def test_missing_input_fails_before_any_write(spark, src):
    wh = _wh()
    with pytest.raises(runs.DropError):
        runs.transform_month(spark, src, "2025-01", wh)
    with pytest.raises(runs.DropError):
        runs.transform_month(spark, src, "2019-05", wh)
    assert not os.path.exists(wh.processed)
    no_fare = src.yellow_raw.drop("fare_amount")
    broken = type(src)(no_fare, src.yellow_raw_legacy, src.taxi_zones, src.trip_drops)
    with pytest.raises(runs.DropError):
        runs.transform_month(spark, broken, "2024-01", wh)
    assert not os.path.exists(wh.processed)


def test_newest_month_is_one_that_can_be_cleaned(spark, src):
    """The drops are made up: the last one, and the last one of 2024-03, came without rows."""
    day = dt.datetime(2025, 1, 1)
    drops = [(1, "2024-02"), (2, "2024-03"), (3, "2024-03"), (4, "2024-04")]
    listed = spark.createDataFrame([(i, ym, day + dt.timedelta(days=i)) for i, ym in drops], "drop_id long, data_month string, landed_at timestamp_ntz")
    current, legacy = (spark.createDataFrame([(i,)], "drop_id long") for i in (1, 2))
    made_up = type(src)(current, legacy, src.taxi_zones, listed)
    assert jobs.newest_drop_month(made_up) == "2024-02"
    with pytest.raises(runs.DropError):
        jobs.newest_drop_month(type(src)(current.limit(0), legacy.limit(0), src.taxi_zones, listed))


def test_no_task_writes_more_than_its_share_of_a_month(spark, monkeypatch):
    """Twelve made-up months of a thousand rows each."""
    monkeypatch.setattr(runs, "ROWS_PER_FILE", 500)
    trips = spark.range(12_000).select(F.lit(2024).alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"))
    batch = [Row(data_month=f"2024-{m:02d}", raw_rows=1000) for m in range(1, 13)]
    tasks = runs._month_files(trips, batch).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("month").alias("months")).collect()
    assert len(tasks) == 24 and all(t["n"] < 650 and t["months"] == 1 for t in tasks)


def test_backfill_resumes_and_matches_one_pass(spark, src):
    wh = _wh()
    partial = runs.backfill(spark, src, wh, max_drops=10)
    assert partial.count() == 10
    log = runs.backfill(spark, src, wh, batch_size=5).collect()
    assert len(log) == src.trip_drops.count()
    failed = [r for r in log if r["status"] == "failed"]
    assert [r["data_month"] for r in failed] == ["2025-01"] and failed[0]["reason"]
    assert _rows(runs.read_loaded(spark, wh)) == _rows(loading.loaded_trips(src))
    runs.backfill(spark, src, wh)
    assert _rows(runs.read_loaded(spark, wh)) == _rows(loading.loaded_trips(src))


def test_drops_that_commit_alone_are_cleaned_together(spark, src, monkeypatch):
    cleaned, reloaded = [], []
    clean, reload = runs.clean_batch, runs.reload_batch
    monkeypatch.setattr(runs, "clean_batch", lambda s, wh, batch: cleaned.append(len(batch)) or clean(s, wh, batch))
    monkeypatch.setattr(runs, "reload_batch", lambda s, wh, batch: reloaded.append(len(batch)) or reload(s, wh, batch))
    wh = _wh()
    runs.backfill(spark, src, wh, batch_size=1, max_drops=4)
    assert (cleaned, reloaded) == ([4], [1] * 4)
    assert runs.read_loaded(spark, wh).select("year", "month").distinct().count() == 4


def test_incremental_ingest_moves_the_mark(spark, src):
    wh = _wh()
    landed = [r["landed_at"] for r in src.trip_drops.orderBy("landed_at").select("landed_at").collect()]
    mark = landed[20]
    runs.backfill(spark, src, wh, landed_until=mark)
    first = _rows(runs.ingest_new_drops(spark, src, wh, since=mark))
    assert first == _rows(loading.loaded_trips(src))
    empty_drop = src.trip_drops.where(F.col("data_month") == "2025-01").first()["landed_at"]
    assert runs.read_mark(spark, wh) < empty_drop
    assert _rows(runs.ingest_new_drops(spark, src, wh)) == first


def test_checks_fail_on_bad_rows_and_pass_on_null_label(spark, src):
    staged = models.stage(loading.loaded_trips(src), src.taxi_zones).limit(50)
    staged = spark.createDataFrame(staged.collect(), staged.schema)
    fct = models.fact(staged)
    summary = models.monthly_summary(fct)
    clean = quality.run_checks(staged, fct, summary).collect()
    assert len(clean) == 10 and all(r["passed"] for r in clean)
    bad = staged.withColumn("fare_amount", F.when(F.monotonically_increasing_id() == 0, None).otherwise(F.col("fare_amount")))
    bad = bad.withColumn(
        "payment_type_desc",
        F.when(F.monotonically_increasing_id() == 1, F.lit("Voucher")).otherwise(F.col("payment_type_desc")),
    )
    results = {(r["model"], r["column_name"]): r["failures"] for r in quality.run_checks(bad, fct, summary).collect()}
    assert results[("stg_yellow_trips", "fare_amount")] == 1
    assert results[("stg_yellow_trips", "payment_type_desc")] == 1
    with pytest.raises(quality.DataCheckError):
        quality.raise_on_failure(quality.run_checks(bad, fct, summary))
    null_label = staged.withColumn("payment_type_desc", F.lit(None).cast("string"))
    ok = {(r["model"], r["column_name"]): r["passed"] for r in quality.run_checks(null_label, fct, summary).collect()}
    assert ok[("stg_yellow_trips", "payment_type_desc")]


@pytest.mark.parametrize(
    "model,column",
    [
        ("stg_yellow_trips", "pickup_datetime"),
        ("stg_yellow_trips", "dropoff_datetime"),
        ("stg_yellow_trips", "trip_distance"),
        ("stg_yellow_trips", "fare_amount"),
        ("fct_trips", "pickup_datetime"),
        ("fct_trips", "trip_distance"),
        ("fct_trips", "total_amount"),
        ("agg_trips_monthly", "trip_month"),
        ("agg_trips_monthly", "trip_count"),
    ],
)
def test_each_not_null_check_reports_its_null(spark, src, model, column):
    staged = models.stage(loading.loaded_trips(src), src.taxi_zones).limit(40)
    staged = spark.createDataFrame(staged.collect(), staged.schema)
    fct = models.fact(staged)
    summary = models.monthly_summary(fct)
    frames = {"stg_yellow_trips": staged, "fct_trips": fct, "agg_trips_monthly": summary}
    first = F.monotonically_increasing_id() == 0
    target = frames[model]
    target = spark.createDataFrame(target.collect(), target.schema)
    frames[model] = target.withColumn(column, F.when(first, F.lit(None)).otherwise(F.col(column)))
    results = quality.run_checks(frames["stg_yellow_trips"], frames["fct_trips"], frames["agg_trips_monthly"]).collect()
    failing = [(r["model"], r["column_name"], r["failures"]) for r in results if not r["passed"]]
    assert failing == [(model, column, 1)]


def test_monthly_run_is_repeatable(spark, src):
    wh = _wh()
    runs.backfill(spark, src, wh)
    first = _rows(runs.monthly_run(spark, src, "2024-09", wh))
    second = _rows(runs.monthly_run(spark, src, "2024-09", wh))
    assert first == second
    expected = _rows(models.monthly_summary(loading.fact_trips(src)))
    assert first == expected
    assert set(LOADED_COLUMNS) <= set(runs.read_loaded(spark, wh).columns)


def test_month_file_is_read_by_name_and_cleaned(spark, src):
    from tripflow.operators.cleaning import clean_month

    landing = tempfile.mkdtemp(prefix="landing-")
    drop = src.trip_drops.where("data_month = '2024-03'").orderBy(F.col("landed_at").desc()).first()["drop_id"]
    src.yellow_raw.where(F.col("drop_id") == drop).write.parquet(f"{landing}/yellow_tripdata_2024-03.parquet")
    cleaned = clean_month(conform(storage.read_drop_file(spark, landing, "2024-03")), 2024, 3)
    expected = runs.transform_month(spark, src, "2024-03", _wh())
    assert cleaned.count() == expected.kept_rows


@pytest.mark.parametrize("bad", ["2024-13", "2024-1-01", "24-01", "2024/01", "2024-00"])
def test_month_arguments_are_validated(bad):
    from tripflow.functions.columns import parse_month

    with pytest.raises(ValueError):
        parse_month(bad)
