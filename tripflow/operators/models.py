"""Staging, fact and monthly summary models built over the loaded trip table.

Staging keeps plausible trips, labels the codes and names the pickup and
dropoff zones with two left joins to the zone lookup. The lookup is a bounded
dimension (one row per zone), broadcast after a row-count check, so staging
and the fact table run without a shuffle; the summary is the only aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import decode, month_start, percent_of, round2
from tripflow.functions.sqltext import r2
from tripflow.schema import (
    FACT_COLUMNS,
    PAYMENT_TYPE_LABELS,
    RATECODE_LABELS,
    STAGING_COLUMNS,
    STORE_AND_FWD_LABELS,
    SUMMARY_KEYS,
    TRIP_IDENTITY,
    UNKNOWN,
    VENDOR_LABELS,
)
from tripflow.sources.tables import broadcast_checked


def plausible_duration(df: DataFrame, lo: float = 0, hi: float = 480) -> DataFrame:
    """Keep ``lo < trip_duration_minutes < hi``, both ends exclusive."""
    d = F.col("trip_duration_minutes")
    return df.where((d > lo) & (d < hi))


def plausible_cost(df: DataFrame, hi: float = 100) -> DataFrame:
    """Keep ``cost_per_mile < hi``; a NULL cost (zero distance) drops the row."""
    return df.where(F.col("cost_per_mile") < hi)


def zone_names(zones: DataFrame, role: str) -> DataFrame:
    """The lookup renamed for one join role: ``{role}_location_id``, borough, zone."""
    return zones.select(
        F.col("LocationID").alias(f"{role}_location_id"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
    )


def with_zone(df: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    """Left-join zone names for ``role`` ('pu' or 'do'); no match or NULL id gives NULLs.

    Zone ids are unique in the lookup, so the join never multiplies trips.
    """
    return df.join(zone_names(zones, role), f"{role}_location_id", "left")


def with_labels(df: DataFrame) -> DataFrame:
    """Add the four code labels and the trip month."""
    return df.withColumns(
        {
            "payment_type_desc": decode("payment_type", PAYMENT_TYPE_LABELS),
            "vendor_name": decode("vendor_id", VENDOR_LABELS),
            "ratecode_desc": decode("ratecode_id", RATECODE_LABELS),
            "store_and_fwd_desc": decode("store_and_fwd_flag", STORE_AND_FWD_LABELS),
            "trip_month": month_start("pickup_datetime"),
        }
    )


def stage(loaded: DataFrame, zones: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Staging trips: plausible loaded rows with labels, zone names and month (30 columns).

    ``extra`` names further columns to carry through.
    """
    dims = broadcast_checked(zones.select("LocationID", "Borough", "Zone"))
    df = plausible_cost(plausible_duration(loaded))
    df = with_labels(df)
    df = with_zone(with_zone(df, dims, "pu"), dims, "do")
    return df.select(*STAGING_COLUMNS, *extra)


def fact(staged: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Fact trips: 18 dimensions, nine measures and the tip percentage (28 columns)."""
    return staged.withColumn("tip_pct", percent_of("tip_amount", "fare_amount")).select(*FACT_COLUMNS, *extra)


def staging_sql(trips: str, zones: str) -> str:
    """The query of :func:`stage` as Spark SQL over two named tables, for a view that outlives the session."""
    labels = {
        "payment_type_desc": ("payment_type", PAYMENT_TYPE_LABELS),
        "vendor_name": ("vendor_id", VENDOR_LABELS),
        "ratecode_desc": ("ratecode_id", RATECODE_LABELS),
        "store_and_fwd_desc": ("store_and_fwd_flag", STORE_AND_FWD_LABELS),
    }
    columns = {name: f"CASE {code} {' '.join(f'WHEN {k!r} THEN {v!r}' for k, v in texts.items())} ELSE {UNKNOWN!r} END" for name, (code, texts) in labels.items()}
    columns |= {f"{role}_{c.lower()}": f"{role}.{c}" for role in ("pu", "do") for c in ("Borough", "Zone")}
    columns["trip_month"] = "CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP_NTZ)"
    return f"""
        SELECT {", ".join(f"{columns[c]} AS {c}" if c in columns else c for c in STAGING_COLUMNS)}
        FROM {trips} LEFT JOIN {zones} AS pu ON pu_location_id = pu.LocationID LEFT JOIN {zones} AS do ON do_location_id = do.LocationID
        WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 480 AND cost_per_mile < 100"""


def distinct_trips(fct: DataFrame, *columns: str) -> DataFrame:
    """Each trip once: the columns that tell trips apart, and ``columns``. Rows equal in every fact column are one trip."""
    return fct.select(*dict.fromkeys([*TRIP_IDENTITY, *columns])).distinct()


def summary_measures() -> list[Column]:
    """The ten measures of a group of fact trips."""
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").alias("total_passengers"),
        round2(F.avg("trip_distance")).alias("avg_trip_distance_miles"),
        round2(F.avg("trip_duration_minutes")).alias("avg_trip_duration_minutes"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.avg("tip_amount")).alias("avg_tip"),
        round2(F.avg("tip_pct")).alias("avg_tip_pct"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
        round2(F.sum("total_amount")).alias("total_revenue"),
        round2(F.avg("cost_per_mile")).alias("avg_cost_per_mile"),
    ]


def monthly_summary(fact_trips: DataFrame) -> DataFrame:
    """Trips by month, vendor, payment type and pickup borough with ten measures.

    Counting, sums and means combine partially before the shuffle, so a hot
    group costs no more than any other. Sorted on the keys, NULLs last.
    """
    agg = fact_trips.groupBy(*SUMMARY_KEYS).agg(*summary_measures())
    return agg.orderBy(*[F.col(k).asc_nulls_last() for k in SUMMARY_KEYS])


def summary_subtotals(fct: DataFrame) -> DataFrame:
    """The measures of the monthly summary for every subset of its keys, from all four to none.

    ``grouped_by`` names the keys of a row's subset; the other keys are NULL. So a
    group of trips without a borough differs from a total over all boroughs.

    The trips are read once: their sums and counts per smallest group are what the
    larger groups add up, and averages are only formed at the end.
    """
    averaged = {
        "avg_trip_distance_miles": "trip_distance",
        "avg_trip_duration_minutes": "trip_duration_minutes",
        "avg_fare": "fare_amount",
        "avg_tip": "tip_amount",
        "avg_tip_pct": "tip_pct",
        "avg_total_amount": "total_amount",
        "avg_cost_per_mile": "cost_per_mile",
    }
    sums = [F.sum(c).alias(f"sum_{c}") for c in ["passenger_count", *averaged.values()]]
    parts = fct.groupBy(*SUMMARY_KEYS).agg(F.count("*").alias("trips"), *sums, *[F.count(c).alias(f"n_{c}") for c in averaged.values()])
    means = {name: round2(F.sum(f"sum_{c}") / F.sum(f"n_{c}")).alias(name) for name, c in averaged.items()}
    revenue = round2(F.sum("sum_total_amount")).alias("total_revenue")
    names = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in SUMMARY_KEYS]).alias("grouped_by")
    cube = parts.cube(*SUMMARY_KEYS).agg(names, F.sum("trips").alias("trip_count"), F.sum("sum_passenger_count").alias("total_passengers"), *means.values(), revenue)
    order = ["trip_count", "total_passengers", *[n for n in means if n != "avg_cost_per_mile"], "total_revenue", "avg_cost_per_mile"]
    return cube.select("grouped_by", *SUMMARY_KEYS, *order)


# Reference SQL (DuckDB) over the model CTEs.
SUMMARY_SUBTOTALS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({k}) = 0 THEN '{k}' END" for k in SUMMARY_KEYS)}) AS grouped_by,
       trip_month, vendor_name, payment_type_desc, pu_borough,
       count(*) AS trip_count, sum(passenger_count) AS total_passengers,
       {r2("avg(trip_distance)")} AS avg_trip_distance_miles, {r2("avg(trip_duration_minutes)")} AS avg_trip_duration_minutes,
       {r2("avg(fare_amount)")} AS avg_fare, {r2("avg(tip_amount)")} AS avg_tip, {r2("avg(tip_pct)")} AS avg_tip_pct,
       {r2("avg(total_amount)")} AS avg_total_amount, {r2("sum(total_amount)")} AS total_revenue,
       {r2("avg(cost_per_mile)")} AS avg_cost_per_mile
FROM fct GROUP BY CUBE ({", ".join(SUMMARY_KEYS)})
"""
