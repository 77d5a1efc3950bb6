"""Every query with a reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_root
from tripflow import jobs
from tripflow.operators import analytics, approx, audits, loading, quality, reports
from tripflow.plans import runs

q = loading.with_model_ctes

CASES = {
    "transform_month": (jobs.transform_month, q(runs.NEWEST_MONTH_CLEANED_SQL)),
    "backfill_yellow_trips": (jobs.backfill_yellow_trips, q(loading.LOADED_TRIPS_SQL)),
    "build_models": (jobs.build_models, q(quality.DATA_CHECKS_SQL)),
    "seed_zone_lookup": (jobs.seed_zone_lookup, audits.ZONE_LOOKUP_SQL),
    "conform_legacy_drops": (jobs.conform_legacy_drops, audits.CONFORM_LEGACY_SQL),
    "clean_audit": (jobs.clean_audit, q(audits.CLEAN_AUDIT_SQL)),
    "stg_yellow_trips": (jobs.stg_yellow_trips, q(loading.STAGED_TRIPS_SQL)),
    "fct_trips": (jobs.fct_trips, q(loading.FACT_TRIPS_SQL)),
    "agg_trips_monthly": (jobs.agg_trips_monthly, q(loading.MONTHLY_SUMMARY_SQL)),
    "data_quality_checks": (jobs.data_quality_checks, q(quality.DATA_CHECKS_SQL)),
    "report_trips_per_month": (jobs.report_trips_per_month, q(reports.TRIPS_PER_MONTH_SQL)),
    "report_revenue_by_payment": (jobs.report_revenue_by_payment, q(reports.REVENUE_BY_PAYMENT_SQL)),
    "report_busiest_zones": (jobs.report_busiest_zones, q(reports.BUSIEST_ZONES_SQL)),
    "report_vendor_tips": (jobs.report_vendor_tips, q(reports.VENDOR_TIPS_SQL)),
    "report_zone_pairs": (jobs.report_zone_pairs, q(reports.ZONE_PAIRS_SQL)),
    "report_borough_fares": (jobs.report_borough_fares, q(reports.BOROUGH_FARES_SQL)),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, q(audits.QUARANTINE_SQL)),
    "rejection_reasons_by_drop": (jobs.rejection_reasons_by_drop, q(audits.REJECTION_REASONS_SQL)),
    "staging_filter_audit": (jobs.staging_filter_audit, q(audits.STAGING_FILTER_AUDIT_SQL)),
    "drop_revision_diff": (jobs.drop_revision_diff, q(audits.DROP_REVISION_DIFF_SQL)),
    "duplicate_records_audit": (jobs.duplicate_records_audit, q(audits.DUPLICATE_RECORDS_SQL)),
    "void_pairs": (jobs.void_pairs, q(audits.VOID_PAIRS_SQL)),
    "stray_month_rows": (jobs.stray_month_rows, q(audits.STRAY_MONTH_ROWS_SQL)),
    "unmatched_zone_ids": (jobs.unmatched_zone_ids, q(audits.UNMATCHED_ZONE_IDS_SQL)),
    "drop_column_profile": (jobs.drop_column_profile, q(audits.DROP_COLUMN_PROFILE_SQL)),
    "drop_version_history": (jobs.drop_version_history, q(audits.DROP_VERSION_HISTORY_SQL)),
    "zone_lookup_audit": (jobs.zone_lookup_audit, audits.ZONE_LOOKUP_AUDIT_SQL),
    "daily_trips_revenue": (jobs.daily_trips_revenue, q(analytics.DAILY_TRIPS_REVENUE_SQL)),
    "hourly_demand_by_zone": (jobs.hourly_demand_by_zone, q(analytics.HOURLY_DEMAND_BY_ZONE_SQL)),
    "zone_rank_by_month": (jobs.zone_rank_by_month, q(analytics.ZONE_RANK_BY_MONTH_SQL)),
    "borough_revenue_month_over_month": (
        jobs.borough_revenue_month_over_month,
        q(analytics.BOROUGH_REVENUE_MONTH_OVER_MONTH_SQL),
    ),
    "rolling_7day_trips_by_borough": (jobs.rolling_7day_trips_by_borough, q(analytics.ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL)),
    "tip_rate_by_hour": (jobs.tip_rate_by_hour, q(analytics.TIP_RATE_BY_HOUR_SQL)),
    "airport_trip_summary": (jobs.airport_trip_summary, q(analytics.AIRPORT_TRIP_SUMMARY_SQL)),
    "surcharge_revenue_by_month": (jobs.surcharge_revenue_by_month, q(analytics.SURCHARGE_REVENUE_BY_MONTH_SQL)),
    "borough_od_matrix": (jobs.borough_od_matrix, q(analytics.BOROUGH_OD_MATRIX_SQL)),
    "vendor_share_by_month": (jobs.vendor_share_by_month, q(analytics.VENDOR_SHARE_BY_MONTH_SQL)),
    "payment_mix_by_borough": (jobs.payment_mix_by_borough, q(analytics.PAYMENT_MIX_BY_BOROUGH_SQL)),
    "speed_by_hour_borough": (jobs.speed_by_hour_borough, q(analytics.SPEED_BY_HOUR_BOROUGH_SQL)),
    "duration_percentiles_by_borough": (
        jobs.duration_percentiles_by_borough,
        q(analytics.DURATION_PERCENTILES_BY_BOROUGH_SQL),
    ),
    "median_tip_pct_by_zone": (jobs.median_tip_pct_by_zone, q(analytics.MEDIAN_TIP_PCT_BY_ZONE_SQL)),
    "revenue_pareto_zones": (jobs.revenue_pareto_zones, q(analytics.REVENUE_PARETO_ZONES_SQL)),
    "fare_anomalies_by_route": (jobs.fare_anomalies_by_route, q(analytics.FARE_ANOMALIES_BY_ROUTE_SQL)),
    "busiest_hour_per_zone": (jobs.busiest_hour_per_zone, q(analytics.BUSIEST_HOUR_PER_ZONE_SQL)),
    "store_and_forward_rate_by_vendor": (
        jobs.store_and_forward_rate_by_vendor,
        q(analytics.STORE_AND_FORWARD_RATE_BY_VENDOR_SQL),
    ),
    "passenger_mix_by_month": (jobs.passenger_mix_by_month, q(analytics.PASSENGER_MIX_BY_MONTH_SQL)),
    "cross_month_trips": (jobs.cross_month_trips, q(analytics.CROSS_MONTH_TRIPS_SQL)),
    "approx_top_zone_pairs": (jobs.approx_top_zone_pairs, q(approx.TOP_ZONE_PAIRS_SQL)),
    "clean_trips": (jobs.clean_trips, q(audits.CLEAN_TRIPS_SQL)),
    "revision_impact_by_month": (jobs.revision_impact_by_month, q(audits.REVISION_IMPACT_SQL)),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_cache, name, scale):
    fn, sql = CASES[name]
    root = data_root(scale)
    got = fn(spark, root).toPandas()
    want = duck_cache(root).execute(sql).df()
    assert_same_rows(got, want)
