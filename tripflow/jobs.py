"""Runnable jobs: each takes a session and the folder holding the input tables.

``root`` is a folder with ``yellow_raw``, ``yellow_raw_legacy``, ``trip_drops``
and ``taxi_zones`` as Parquet. Read-only jobs return a lazy DataFrame over the
models; jobs that persist tables write under the session's work folder and
return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import (
    analytics,
    approx,
    audits,
    demand,
    demand_shifts,
    graph,
    loading,
    ml,
    models,
    monitoring,
    quality,
    release,
    reports,
    revisions,
    routes,
    sharing,
    zone_hours,
)
from tripflow.plans import landing, marts, runs
from tripflow.schema import LOADED_COLUMNS, SUMMARY_KEYS
from tripflow.session import new_run_dir
from tripflow.sources.storage import publish_table, publish_view, read_partition, stored
from tripflow.sources.tables import TripSources, conform, drop_row_counts, raw_records, read_sources

log = logging.getLogger(__name__)


def _models(src: TripSources) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    loaded = loading.loaded_trips(src)
    staged = models.stage(loaded, src.taxi_zones)
    fct = models.fact(staged)
    return loaded, staged, fct, models.monthly_summary(fct)


def loaded_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every month's cleaned rows from its latest drop, with year and month."""
    return loading.loaded_trips(read_sources(spark, root))


def stg_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staging, published as a view recomputed on every read."""
    src = read_sources(spark, root)
    return publish_view(models.stage(loading.loaded_trips(src), src.taxi_zones), "stg_yellow_trips")


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows over all loaded months, as a lazy plan (what the reports read)."""
    return loading.fact_trips(read_sources(spark, root))


def summary_rows(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary rows, as a lazy plan."""
    return _models(read_sources(spark, root))[3]


def fct_trips(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact table (in a new warehouse folder) and return it read back."""
    wh = _warehouse(spark, "fct")
    publish_table(fact_rows(spark, root), wh.fct, "fct_trips")
    return spark.read.parquet(wh.fct)


def agg_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Replace the monthly summary table and return it read back, sorted on its keys."""
    wh = _warehouse(spark, "summary")
    publish_table(summary_rows(spark, root), wh.agg, "agg_trips_monthly")
    return reports.ordered(spark.read.parquet(wh.agg), list(SUMMARY_KEYS))


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The ten declared checks, each on its own table; raises if any fails."""
    _, staged, fct, summary = _models(read_sources(spark, root))
    return quality.raise_on_failure(stored(quality.run_checks(staged, fct, summary), "checks"))


def report_trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows per pickup month, before staging filters."""
    return reports.trips_per_month(loading.loaded_trips(read_sources(spark, root)))


def report_revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows of month, payment type, revenue, fare and tip rate."""
    return reports.revenue_by_payment(summary_rows(spark, root))


def report_busiest_zones(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest pickup zones with average fare."""
    return reports.busiest_zones(fact_rows(spark, root))


def report_vendor_tips(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, unweighted mean of summary tip rates and summed revenue."""
    return reports.vendor_tips(summary_rows(spark, root))


def report_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most common directed zone-name pairs with average total."""
    return reports.zone_pairs(fact_rows(spark, root))


def report_borough_fares(spark: SparkSession, root: str) -> DataFrame:
    """Trips, average fare and tip rate per pickup borough, busiest first."""
    return reports.borough_fares(fact_rows(spark, root))


# ------------------------------------------------------------ drop audits


def _raw(spark: SparkSession, root: str):
    src = read_sources(spark, root)
    return src, raw_records(src)


def conform_legacy_drops(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout drops in the current 19-column layout with drop id and month."""
    src = read_sources(spark, root)
    return audits.conform_legacy(conform(src.yellow_raw_legacy), src.trip_drops)


def clean_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed drop: raw, kept and removed rows."""
    src, raw = _raw(spark, root)
    return audits.clean_audit(raw, src.trip_drops)


def rejection_reasons_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """Removed raw rows per drop and first failing rule, with share of the drop."""
    return audits.rejection_reasons(_raw(spark, root)[1])


def duplicate_records_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per drop: distinct records, repeated records and extra copies."""
    return audits.duplicate_records(_raw(spark, root)[1])


def void_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per drop: voided trips and how many match their original record."""
    return audits.void_pairs(_raw(spark, root)[1])


def stray_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose pickup month differs from their drop's month."""
    return audits.stray_month_rows(_raw(spark, root)[1])


def drop_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per drop and numeric column: NULLs, NaNs, negatives, minimum and maximum."""
    return audits.drop_column_profile(_raw(spark, root)[1])


def validate_drop_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per landed drop: rows present and schema findings of its layout."""
    src = read_sources(spark, root)
    layouts = {"current": src.yellow_raw, "legacy": src.yellow_raw_legacy}
    return audits.validate_drop_schema(spark, src.trip_drops, layouts, drop_row_counts(src))


def drop_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per drop: version of its month, validity interval and row counts."""
    src, raw = _raw(spark, root)
    return audits.drop_version_history(src.trip_drops, audits.drop_counts(raw))


def drop_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Records a republished drop added or withdrew against the previous drop."""
    src, raw = _raw(spark, root)
    return audits.drop_revision_diff(raw, src.trip_drops)


def zone_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup entries that make joins or name grouping misleading."""
    return audits.zone_lookup_audit(read_sources(spark, root).taxi_zones)


def unmatched_zone_ids(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids of loaded trips that the lookup lacks, per role."""
    src = read_sources(spark, root)
    return audits.unmatched_zone_ids(loading.loaded_trips(src), src.taxi_zones)


def staging_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded month: rows the staging duration and cost rules drop."""
    return audits.staging_filter_audit(loaded_trips(spark, root))


def store_and_forward_rate_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded month and vendor: share of stored-and-forwarded records."""
    return analytics.store_and_forward_rate_by_vendor(loaded_trips(spark, root))


# ------------------------------------------------------------ fact analytics


def _fact_report(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(fact_rows(spark, root))

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


daily_trips_revenue = _fact_report(analytics.daily_trips_revenue)
hourly_demand_by_zone = _fact_report(analytics.hourly_demand_by_zone)
borough_revenue_month_over_month = _fact_report(analytics.borough_revenue_month_over_month)
rolling_7day_trips_by_borough = _fact_report(analytics.rolling_7day_trips_by_borough)
tip_rate_by_hour = _fact_report(analytics.tip_rate_by_hour)
surcharge_revenue_by_month = _fact_report(analytics.surcharge_revenue_by_month)
borough_od_matrix = _fact_report(analytics.borough_od_matrix)
vendor_share_by_month = _fact_report(analytics.vendor_share_by_month)
payment_mix_by_borough = _fact_report(analytics.payment_mix_by_borough)
speed_by_hour_borough = _fact_report(analytics.speed_by_hour_borough)
duration_percentiles_by_borough = _fact_report(analytics.duration_percentiles_by_borough)
median_tip_pct_by_zone = _fact_report(analytics.median_tip_pct_by_zone)
revenue_pareto_zones = _fact_report(analytics.revenue_pareto_zones)
fare_anomalies_by_route = _fact_report(analytics.fare_anomalies_by_route)
busiest_hour_per_zone = _fact_report(analytics.busiest_hour_per_zone)
passenger_mix_by_month = _fact_report(analytics.passenger_mix_by_month)
cross_month_trips = _fact_report(analytics.cross_month_trips)
approx_distinct_routes_by_month = _fact_report(approx.approx_distinct_routes_by_month)
approx_fare_quantiles_by_month = _fact_report(approx.approx_fare_quantiles_by_month)
approx_top_zone_pairs = _fact_report(approx.top_zone_pairs)
sampled_revenue_by_borough = _fact_report(approx.sampled_revenue_by_borough)
zone_pagerank = _fact_report(graph.pagerank)
zone_connected_components = _fact_report(graph.connected_components)


def zone_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's top ten pickup zones by trips, ties kept."""
    src = read_sources(spark, root)
    return analytics.zone_rank_by_month(loading.fact_trips(src), src.taxi_zones)


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips from and to airport zones with fares and airport fees."""
    src = read_sources(spark, root)
    return analytics.airport_trip_summary(loading.fact_trips(src), src.taxi_zones)


# ------------------------------------------------------------ models


def _model_job(spec, name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        path = new_run_dir(spark, f"model-{name}")
        return ml.train_and_evaluate(fact_rows(spark, root), spec, model_path=path)

    run.__name__ = name
    run.__doc__ = f"Train the {spec.label} model on early months, save it, report held-out RMSE per month."
    return run


fare_model = _model_job(ml.FARE_MODEL, "fare_model")
tip_model = _model_job(ml.TIP_MODEL, "tip_model")
duration_model = _model_job(ml.DURATION_MODEL, "duration_model")


# ------------------------------------------------------------ jobs that write


def _warehouse(spark: SparkSession, name: str) -> runs.Warehouse:
    return runs.Warehouse(new_run_dir(spark, name))


def newest_drop_month(src: TripSources) -> str:
    """The month covered by the most recently landed drop, leaving out months whose latest drop came without rows."""
    latest = src.trip_drops.groupBy("data_month").agg(F.max(F.struct("landed_at", "drop_id")).alias("drop")).select("data_month", "drop.*")
    row = latest.join(drop_row_counts(src), "drop_id", "left_semi").orderBy(F.col("landed_at").desc(), F.col("drop_id").desc()).first()
    if row is None:
        raise runs.DropError("no drop with rows has landed")
    return row["data_month"]


def transform_month(spark: SparkSession, root: str, ym: str | None = None) -> DataFrame:
    """Clean the newest (or the given) month's latest drop into its partition; return its rows."""
    src = read_sources(spark, root)
    ym = ym or newest_drop_month(src)
    wh = _warehouse(spark, "transform")
    runs.transform_month(spark, src, ym, wh)
    return read_partition(spark, wh.processed, ym).select(*LOADED_COLUMNS)


def backfill_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed drop into a new partitioned trip table; return its rows."""
    src = read_sources(spark, root)
    wh = _warehouse(spark, "backfill")
    runs.backfill(spark, src, wh)
    return runs.read_loaded(spark, wh)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a new trip table, then report rows and files per loaded month."""
    src = read_sources(spark, root)
    wh = _warehouse(spark, "load-audit")
    runs.backfill(spark, src, wh)
    return audits.load_audit(runs.read_loaded(spark, wh))


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then publish staging, fact and summary and report the ten checks."""
    src = read_sources(spark, root)
    wh = _warehouse(spark, "build-models")
    runs.backfill(spark, src, wh)
    zones = runs.seed_zone_lookup(spark, src.taxi_zones, wh)
    return runs.build_models(spark, wh, zones)


def seed_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Replace the zone dimension table with the lookup; return it read back."""
    src = read_sources(spark, root)
    return runs.seed_zone_lookup(spark, src.taxi_zones, _warehouse(spark, "zones"))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected raw row, tagged with its first failed rule, to the quarantine table."""
    src, raw = _raw(spark, root)
    return runs.write_quarantine(raw, _warehouse(spark, "quarantine"))


zone_demand_clusters = _fact_report(demand.zone_demand_clusters)
zone_demand_forecast = _fact_report(demand.zone_demand_forecast)
trip_anomaly_scores = _fact_report(demand.trip_anomaly_scores)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of every landed drop (superseded ones too), each with its drop id."""
    src = read_sources(spark, root)
    return loading.cleaned_drops(src, src.trip_drops, extra=("drop_id",))


def revision_impact_by_month(spark: SparkSession, root: str) -> DataFrame:
    """For each republished drop: cleaned rows and revenue against the drop it supersedes."""
    src = read_sources(spark, root)
    return audits.revision_impact(loading.cleaned_drops(src, src.trip_drops, extra=("drop_id",)), src.trip_drops)


def revision_impact_on_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per republished month, how the current drop changes every measure of the monthly summary."""
    src = read_sources(spark, root)
    versions = revisions.republished_versions(src.trip_drops, drop_row_counts(src))
    return revisions.summary_changes(*[loading.cleaned_drops(src, drops) for drops in versions], src.taxi_zones)


def fare_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose fare or total a republished drop amended, with the difference to settle."""
    src, raw = _raw(spark, root)
    return revisions.fare_corrections(raw, src.trip_drops)


def load_verified_drops(spark: SparkSession, root: str) -> DataFrame:
    """Load each month's last drop that arrived with all rows its publisher declared; report every drop."""
    manifests = spark.read.parquet(f"{root.rstrip('/')}/drop_manifests.parquet")
    return landing.load_verified_drops(spark, read_sources(spark, root), manifests, _warehouse(spark, "verified"))


def publish_reports(spark: SparkSession, root: str, database: str = marts.DATABASE) -> DataFrame:
    """Build the warehouse, publish it under lasting names, and store the six reports from those names alone."""
    src = read_sources(spark, root)
    wh = _warehouse(spark, "reports")
    runs.backfill(spark, src, wh)
    runs.build_models(spark, wh, runs.seed_zone_lookup(spark, src.taxi_zones, wh))
    marts.publish_marts(spark, wh, database)
    return marts.publish_reports(spark.newSession(), f"{wh.root}/reports", database)


# ------------------------------------------------------------ monitoring


def charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month and vendor, loaded trips whose total differs from the sum of their charges."""
    return monitoring.charge_reconciliation(loaded_trips(spark, root))


def late_arrival_lag_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """Per drop, how late its rows of the month before arrive."""
    src, raw = _raw(spark, root)
    return monitoring.late_arrival_lag(raw, src.trip_drops)


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the most trips under way at one moment and when."""
    return monitoring.peak_trips_in_progress(fact_rows(spark, root))


def zone_pair_fare_drift(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of the median fare per directed zone pair."""
    return monitoring.zone_pair_fare_drift(fact_rows(spark, root))


def zone_demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily demand table for training and return it read back."""
    return stored(monitoring.zone_demand_features(fact_rows(spark, root)), "zone-demand")


# ------------------------------------------------------------ planning and publication

shareable_trips = _fact_report(sharing.shareable_trips)
summary_subtotals = _fact_report(models.summary_subtotals)


def publishable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip fares for outsiders: every combination of time and place shown covers at least ten trips."""
    trips, withheld = release.release_trips(fact_rows(spark, root), new_run_dir(spark, "release"))
    log.info("trips withheld: %s", withheld.agg(F.sum("withheld_trips")).first()[0])
    return trips


cabs_to_reposition = _fact_report(monitoring.cabs_to_reposition)
zone_travel_times = _fact_report(graph.zone_travel_times)
demand_change_points = _fact_report(demand_shifts.demand_change_points)


def restated_summary(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary as it was known at each month's end, before later drops restated it."""
    return revisions.restated_summary(read_sources(spark, root))


def rolling_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of routes per day, then estimate the distinct routes of 7, 28 and 91 days from these alone."""
    folder = new_run_dir(spark, "route-days")
    routes.renew_days(fact_rows(spark, root), folder)
    return routes.rolling_distinct_routes(spark, folder)


def zone_hour_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Learn demand per pickup zone and hour of day, save the model, and estimate every zone and hour."""
    return zone_hours.zone_hour_estimates(fact_rows(spark, root), new_run_dir(spark, "zone-hours"))
