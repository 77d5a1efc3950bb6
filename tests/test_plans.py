"""Physical plans: pushed filters, pruned columns, broadcast dimension joins, no Python."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from conftest import data_root
from tripflow import jobs
from tripflow.operators import cleaning, models
from tripflow.operators.loading import cleaned_drops
from tripflow.plans import runs
from tripflow.sources.tables import conform, read_sources


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, data_root("sf0.001"))


def test_month_filter_and_columns_reach_the_scan(src):
    cleaned = cleaning.clean_month(conform(src.yellow_raw), 2024, 1)
    text = plan_text(cleaned)
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2024-02-01T00:00)" in text
    narrow = plan_text(cleaned.select("fare_amount"))
    read_schema = [line for line in narrow.splitlines() if "ReadSchema" in line][0]
    assert "store_and_fwd_flag" not in read_schema and "extra" not in read_schema


def test_staging_joins_are_broadcast_without_shuffle(src):
    cleaned = cleaning.clean_month(conform(src.yellow_raw), 2024, 1)
    text = plan_text(models.stage(cleaned, src.taxi_zones))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, flags=re.M)) == 2
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


def test_no_python_evaluation_in_reports(spark):
    root = data_root("sf0.001")
    # The static plan shows code-generated stages; the adaptive one only after it has run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for fn in (jobs.summary_rows, jobs.report_busiest_zones, jobs.duration_percentiles_by_borough,
                   jobs.drop_revision_diff, jobs.fare_anomalies_by_route):
            text = plan_text(fn(spark, root))
            assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__
            assert "[codegen id" in text, fn.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_summary_aggregates_partially_before_shuffle(spark):
    text = plan_text(jobs.summary_rows(spark, data_root("sf0.001")))
    assert text.count("HashAggregate") >= 2
    assert "partial_" in text


def test_a_load_reads_only_its_own_drops(spark):
    src = read_sources(spark, data_root("sf0.001"))
    ids = [r["drop_id"] for r in src.trip_drops.limit(2).collect()]
    own = runs.only_drops(src, ids)
    text = plan_text(cleaned_drops(own, own.trip_drops))
    scans = [line for line in text.splitlines() if "PushedFilters" in line and "fare_amount" in line]
    assert len(scans) == 2 and all(f"In(drop_id, [{min(ids)},{max(ids)}])" in line for line in scans)
