"""The six standard reports over the loaded table, the fact table and the summary.

Top-k reports aggregate first (partial aggregation before the shuffle) and
then take the k largest groups with a deterministic tie-break, which Spark
plans as a bounded top-k rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import month_start, round2
from tripflow.functions.sqltext import r2


def ordered(df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()) -> DataFrame:
    """Sort on ``keys``; names in ``descending`` sort high to low. NULLs always go last."""
    order: list[Column] = [
        F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_last() for k in keys
    ]
    return df.orderBy(*order)


def top_k(df: DataFrame, by: str, k: int = 20, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties break on ``ties`` ascending, NULLs last."""
    return ordered(df, [by, *ties], descending=[by]).limit(k)


def trips_per_month(loaded: DataFrame) -> DataFrame:
    """Rows per pickup month of the loaded table, before staging filters."""
    counts = loaded.groupBy(month_start("pickup_datetime").alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    return ordered(counts, ["month"])


def revenue_by_payment(summary: DataFrame) -> DataFrame:
    """Summary rows projected to month, payment type, revenue, fare and tip rate; no regrouping."""
    cols = summary.select("trip_month", "payment_type_desc", "total_revenue", "avg_fare", "avg_tip_pct")
    return ordered(cols, ["trip_month", "payment_type_desc"])


def busiest_zones(fact_trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pickup (borough, zone) groups with most trips, with rounded mean fare."""
    g = fact_trips.groupBy("pu_borough", "pu_zone").agg(
        F.count(F.lit(1)).alias("trips"), round2(F.avg("fare_amount")).alias("avg_fare")
    )
    return top_k(g, "trips", k, ties=["pu_borough", "pu_zone"])


def vendor_tips(summary: DataFrame) -> DataFrame:
    """Per vendor, the unweighted mean of summary tip rates and the summed revenue."""
    g = summary.groupBy("vendor_name").agg(
        round2(F.avg("avg_tip_pct")).alias("avg_tip_pct"), round2(F.sum("total_revenue")).alias("total_revenue")
    )
    return ordered(g, ["avg_tip_pct", "vendor_name"], descending=["avg_tip_pct"])


def zone_pairs(fact_trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common directed (pickup zone name, dropoff zone name) pairs."""
    g = fact_trips.groupBy("pu_zone", "do_zone").agg(
        F.count(F.lit(1)).alias("trips"), round2(F.avg("total_amount")).alias("avg_total")
    )
    return top_k(g, "trips", k, ties=["pu_zone", "do_zone"])


def borough_fares(fact_trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean tip rate per pickup borough, busiest first."""
    g = fact_trips.groupBy("pu_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.avg("tip_pct")).alias("avg_tip_pct"),
    )
    return ordered(g, ["trips", "pu_borough"], descending=["trips"])


# Reference SQL (DuckDB) for the reports, as SELECTs over the model CTEs of
# ``tripflow.operators.loading.TRIP_MODEL_CTES_SQL``.
TRIPS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, count(*) AS trips
FROM loaded GROUP BY 1
"""

REVENUE_BY_PAYMENT_SQL = """
SELECT trip_month, payment_type_desc, total_revenue, avg_fare, avg_tip_pct FROM agg
"""

BUSIEST_ZONES_SQL = f"""
SELECT pu_borough, pu_zone, count(*) AS trips, {r2("avg(fare_amount)")} AS avg_fare
FROM fct GROUP BY pu_borough, pu_zone
ORDER BY trips DESC, pu_borough ASC NULLS LAST, pu_zone ASC NULLS LAST LIMIT 20
"""

VENDOR_TIPS_SQL = f"""
SELECT vendor_name, {r2("avg(avg_tip_pct)")} AS avg_tip_pct, {r2("sum(total_revenue)")} AS total_revenue
FROM agg GROUP BY vendor_name
"""

ZONE_PAIRS_SQL = f"""
SELECT pu_zone, do_zone, count(*) AS trips, {r2("avg(total_amount)")} AS avg_total
FROM fct GROUP BY pu_zone, do_zone
ORDER BY trips DESC, pu_zone ASC NULLS LAST, do_zone ASC NULLS LAST LIMIT 20
"""

BOROUGH_FARES_SQL = f"""
SELECT pu_borough, count(*) AS trips, {r2("avg(fare_amount)")} AS avg_fare, {r2("avg(tip_pct)")} AS avg_tip_pct
FROM fct GROUP BY pu_borough
"""
