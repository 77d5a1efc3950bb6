"""Analytic reports over the fact table (and two over the loaded table).

Every report aggregates first, with partial aggregation before the shuffle,
and applies windows only to the aggregated rows, whose size is bounded by
the number of days, months, zones, hours or distinct measure values rather
than by the number of trips. No window ever partitions raw trips by a key a
third of the data may share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import month_start, round2
from tripflow.functions.sqltext import r2
from tripflow.sources.tables import broadcast_checked


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


def daily_trips_revenue(fct: DataFrame) -> DataFrame:
    """Per pickup calendar date: trips, passengers, revenue and tips."""
    return fct.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        _count(),
        F.sum("passenger_count").alias("passengers"),
        round2(F.sum("total_amount")).alias("revenue"),
        round2(F.sum("tip_amount")).alias("tips"),
    )


def hourly_demand_by_zone(fct: DataFrame) -> DataFrame:
    """Per pickup zone id and hour of day: trips, mean duration and mean fare."""
    return fct.groupBy("pu_location_id", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        _count(),
        round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
    )


def zone_rank_by_month(fct: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Each month's pickup zones ranked by trips (ties share a rank), ranks up to ``top``."""
    counts = (
        fct.where(F.col("pu_location_id").isNotNull())
        .groupBy("trip_month", "pu_location_id")
        .agg(_count())
    )
    w = Window.partitionBy("trip_month").orderBy(F.col("trips").desc())
    ranked = counts.withColumn("zone_rank", F.rank().over(w).cast("int")).where(F.col("zone_rank") <= top)
    names = broadcast_checked(zones.select(F.col("LocationID").alias("pu_location_id"), F.col("Zone").alias("pu_zone")))
    return ranked.join(names, "pu_location_id", "left").select(
        "trip_month", "pu_location_id", "pu_zone", "trips", "zone_rank"
    )


def borough_revenue_month_over_month(fct: DataFrame) -> DataFrame:
    """Monthly revenue per pickup borough with the previous calendar month's revenue and change."""
    monthly = fct.groupBy("pu_borough", "trip_month").agg(round2(F.sum("total_amount")).alias("revenue"))
    w = Window.partitionBy("pu_borough").orderBy("trip_month")
    prev_month = F.lag("trip_month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.withColumns({"_pm": prev_month, "_pr": prev_rev})
    expected = F.add_months(F.col("trip_month").cast("date"), -1).cast("timestamp_ntz")
    out = out.withColumn("prev_revenue", F.when(F.col("_pm") == expected, F.col("_pr")))
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        round2((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100),
    )
    return out.select("pu_borough", "trip_month", "revenue", "prev_revenue", change.alias("change_pct"))


def rolling_7day_trips_by_borough(fct: DataFrame) -> DataFrame:
    """Daily pickups per borough and the total over the seven days ending that day."""
    daily = fct.groupBy("pu_borough", F.to_date("pickup_datetime").alias("trip_date")).agg(_count())
    w = Window.partitionBy("pu_borough").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def tip_rate_by_hour(fct: DataFrame) -> DataFrame:
    """Card-paid trips per vendor and pickup hour: mean tip percentage and tipped share."""
    card = fct.where(F.col("payment_type_desc") == "Credit Card")
    out = card.groupBy("vendor_name", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        _count(),
        round2(F.avg("tip_pct")).alias("avg_tip_pct"),
        F.count_if(F.col("tip_amount") > 0).alias("_tipped"),
    )
    return out.withColumn("tipped_share", F.col("_tipped") / F.col("trips")).drop("_tipped")


def airport_trip_summary(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips from and to each airport zone with mean fare, mean total and airport fees."""
    airports = broadcast_checked(zones.where(F.col("service_zone") == "Airport").select("LocationID"))
    parts = []
    for direction, col in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        side = fct.join(airports, fct[col] == airports["LocationID"], "left_semi")
        parts.append(
            side.select(
                "trip_month",
                F.lit(direction).alias("direction"),
                F.col(col).alias("location_id"),
                "fare_amount",
                "total_amount",
                "airport_fee",
            )
        )
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("trip_month", "direction", "location_id").agg(
        _count(),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.avg("total_amount")).alias("avg_total"),
        round2(F.sum("airport_fee")).alias("airport_fees"),
    )


def surcharge_revenue_by_month(fct: DataFrame) -> DataFrame:
    """Monthly congestion, toll and airport fee totals per pickup borough."""
    return fct.groupBy("trip_month", "pu_borough").agg(
        _count(),
        round2(F.sum("congestion_surcharge")).alias("congestion_total"),
        round2(F.sum("tolls_amount")).alias("tolls_total"),
        round2(F.sum("airport_fee")).alias("airport_fee_total"),
    )


def borough_od_matrix(fct: DataFrame) -> DataFrame:
    """Monthly directed pickup-borough to dropoff-borough trips, mean total and duration."""
    return fct.groupBy("trip_month", "pu_borough", "do_borough").agg(
        _count(),
        round2(F.avg("total_amount")).alias("avg_total"),
        round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
    )


def _share(part: str, whole: str) -> F.Column:
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def vendor_share_by_month(fct: DataFrame) -> DataFrame:
    """Each vendor's share of the month's trips and revenue (unrounded)."""
    # Cents sum exactly as decimals, so shares do not depend on summation order.
    g = fct.groupBy("trip_month", "vendor_name").agg(
        _count(), F.sum(F.col("total_amount").cast("decimal(28,10)")).alias("_rev")
    )
    w = Window.partitionBy("trip_month")
    g = g.withColumns({"_mt": F.sum("trips").over(w), "_mr": F.sum("_rev").over(w).cast("double")})
    g = g.withColumn("_rev", F.col("_rev").cast("double"))
    return g.select(
        "trip_month", "vendor_name", "trips", _share("trips", "_mt").alias("trip_share"), _share("_rev", "_mr").alias("revenue_share")
    )


def payment_mix_by_borough(fct: DataFrame) -> DataFrame:
    """Share of each payment type among a pickup borough's trips, with revenue."""
    g = fct.groupBy("pu_borough", "payment_type_desc").agg(_count(), round2(F.sum("total_amount")).alias("revenue"))
    g = g.withColumn("_bt", F.sum("trips").over(Window.partitionBy("pu_borough")))
    return g.select("pu_borough", "payment_type_desc", "trips", _share("trips", "_bt").alias("share"), "revenue")


def speed_by_hour_borough(fct: DataFrame) -> DataFrame:
    """Mean per-trip speed and overall speed (miles per hour) by pickup borough and hour."""
    hours = F.col("trip_duration_minutes") / 60
    mph = F.when(hours > 0, F.col("trip_distance") / hours)
    g = fct.groupBy("pu_borough", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        _count(),
        round2(F.avg(mph)).alias("avg_mph"),
        F.sum("trip_distance").alias("_dist"),
        F.sum(hours).alias("_hours"),
    )
    return g.select(
        "pu_borough", "pickup_hour", "trips", "avg_mph", round2(_share("_dist", "_hours")).alias("overall_mph")
    )


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``, plus the group size ``n``.

    Rows are first counted per (key, value), so a hot key costs one row per
    distinct value, not per trip; a running sum over those counts locates the
    value at position ceil(p/100 * n). Positions use integer arithmetic.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"_cum": F.sum("_c").over(run), "_n": F.sum("_c").over(Window.partitionBy(key))})
    aggs = [F.max("_n").alias("n")]
    for name, p in percents.items():
        target = F.floor((F.col("_n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return counts.groupBy(key).agg(*aggs)


def duration_percentiles_by_borough(fct: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile duration per pickup borough."""
    p = nearest_rank_percentiles(
        fct, "pu_borough", "trip_duration_minutes", {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}
    )
    return p.select("pu_borough", F.col("n").alias("trips"), "p50_minutes", "p90_minutes", "p99_minutes")


def median_tip_pct_by_zone(fct: DataFrame) -> DataFrame:
    """Exact median tip percentage per pickup zone (mean of the two middle values when even).

    One aggregation counts trips per (zone, tip percentage), NULL included;
    running sums over those counts locate the middle values, so a hot zone
    costs one row per distinct percentage.
    """
    counts = (
        fct.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", "tip_pct")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    valued = F.when(F.col("tip_pct").isNotNull(), F.col("_c")).otherwise(F.lit(0))
    zone = Window.partitionBy("pu_location_id")
    run = zone.orderBy(F.col("tip_pct").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns(
        {"_cum": F.sum(valued).over(run), "_m": F.sum(valued).over(zone), "_n": F.sum("_c").over(zone)}
    )
    lo_pos = F.floor((F.col("_m") + 1) / 2)
    hi_pos = F.floor(F.col("_m") / 2) + 1
    has_value = F.col("tip_pct").isNotNull()
    med = counts.groupBy("pu_location_id").agg(
        F.max("_n").cast("bigint").alias("trips"),
        F.max("_m").cast("bigint").alias("tipped_values"),
        F.min(F.when(has_value & (F.col("_cum") >= lo_pos), F.col("tip_pct"))).alias("_lo"),
        F.min(F.when(has_value & (F.col("_cum") >= hi_pos), F.col("tip_pct"))).alias("_hi"),
    )
    median = F.when(F.col("tipped_values") % 2 == 1, F.col("_lo")).otherwise((F.col("_lo") + F.col("_hi")) / 2)
    return med.select("pu_location_id", "trips", "tipped_values", median.alias("median_tip_pct"))


def revenue_pareto_zones(fct: DataFrame) -> DataFrame:
    """Pickup zones by revenue, descending, with position and cumulative revenue share.

    The window runs over one row per zone id, a set bounded by the zone
    lookup's size, so a single ordered partition is cheap at any trip volume.
    """
    # Amounts carry cents, so a decimal sum is exact and zones with equal
    # revenue tie exactly, whatever order the partial sums combine in.
    z = fct.where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id").agg(
        F.sum(F.col("total_amount").cast("decimal(28,10)")).alias("_rev")
    )
    order = Window.orderBy(F.col("_rev").desc(), F.col("pu_location_id").asc())
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z = z.withColumns(
        {
            "position": F.row_number().over(order).cast("int"),
            "_cum": F.sum("_rev").over(run).cast("double"),
            "_tot": F.sum("_rev").over(Window.partitionBy()).cast("double"),
        }
    )
    return z.select(
        "pu_location_id", F.col("_rev").cast("double").alias("revenue"), "position", _share("_cum", "_tot").alias("cum_share")
    )


def fare_anomalies_by_route(fct: DataFrame, min_trips: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Trips whose fare exceeds their directed route's mean by more than ``sigmas`` deviations.

    Route statistics aggregate to one row per zone pair (bounded by the square
    of the zone count) and are joined back to the trips.
    """
    trips = fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    stats = (
        trips.groupBy("pu_location_id", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("fare_amount").alias("route_mean_fare"),
            F.stddev_pop("fare_amount").alias("route_std_fare"),
        )
        .where((F.col("_n") >= min_trips) & (F.col("route_std_fare") > 0))
        .drop("_n")
    )
    stats = broadcast_checked(stats)
    joined = trips.select("pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime", "fare_amount").join(
        stats, ["pu_location_id", "do_location_id"]
    )
    flagged = joined.where(F.col("fare_amount") > F.col("route_mean_fare") + sigmas * F.col("route_std_fare"))
    return flagged.withColumn(
        "z_score", (F.col("fare_amount") - F.col("route_mean_fare")) / F.col("route_std_fare")
    )


def busiest_hour_per_zone(fct: DataFrame) -> DataFrame:
    """Per pickup zone: the hour with most pickups (smallest hour on ties) and its share."""
    counts = (
        fct.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", F.hour("pickup_datetime").alias("busiest_hour"))
        .agg(F.count(F.lit(1)).alias("hour_trips"))
    )
    w = Window.partitionBy("pu_location_id").orderBy(F.col("hour_trips").desc(), F.col("busiest_hour").asc())
    counts = counts.withColumns(
        {"_r": F.row_number().over(w), "trips": F.sum("hour_trips").over(Window.partitionBy("pu_location_id"))}
    )
    top = counts.where(F.col("_r") == 1)
    return top.select(
        "pu_location_id",
        F.col("busiest_hour").cast("int"),
        "hour_trips",
        F.col("trips").cast("bigint"),
        (F.col("hour_trips") / F.col("trips")).alias("hour_share"),
    )


def store_and_forward_rate_by_vendor(loaded: DataFrame) -> DataFrame:
    """Per loaded month and vendor id: trips, stored-and-forwarded trips, unknown flags and share."""
    flag = F.col("store_and_fwd_flag")
    g = loaded.groupBy("year", "month", "vendor_id").agg(
        _count(),
        F.count_if(flag == "Y").cast("bigint").alias("stored_trips"),
        F.count_if(flag.isNull() | ~flag.isin("Y", "N")).cast("bigint").alias("unknown_flag"),
    )
    return g.withColumn("stored_share", F.col("stored_trips") / F.col("trips"))


def passenger_mix_by_month(fct: DataFrame) -> DataFrame:
    """Per month, trips and share by passenger count and rate code label."""
    g = fct.groupBy("trip_month", "passenger_count", "ratecode_desc").agg(_count())
    g = g.withColumn("_mt", F.sum("trips").over(Window.partitionBy("trip_month")))
    return g.select("trip_month", "passenger_count", "ratecode_desc", "trips", _share("trips", "_mt").alias("share"))


def cross_month_trips(fct: DataFrame) -> DataFrame:
    """Per month: trips, trips whose dropoff falls in a later month, and their revenue."""
    crossing = month_start("dropoff_datetime") > F.col("trip_month")
    g = fct.groupBy("trip_month").agg(
        _count(),
        F.count_if(crossing).cast("bigint").alias("cross_trips"),
        F.sum(F.when(crossing, F.col("total_amount"))).alias("_rev"),
    )
    return g.select("trip_month", "trips", "cross_trips", F.coalesce(round2("_rev"), F.lit(0.0)).alias("cross_revenue"))


# Reference SQL (DuckDB) for the reports above, as SELECTs over the model CTEs
# of ``tripflow.operators.loading.TRIP_MODEL_CTES_SQL``.
DAILY_TRIPS_REVENUE_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips, sum(passenger_count) AS passengers,
       {r2("sum(total_amount)")} AS revenue, {r2("sum(tip_amount)")} AS tips
FROM fct GROUP BY 1
"""

HOURLY_DEMAND_BY_ZONE_SQL = f"""
SELECT pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       {r2("avg(trip_duration_minutes)")} AS avg_duration_minutes, {r2("avg(fare_amount)")} AS avg_fare
FROM fct GROUP BY 1, 2
"""

ZONE_RANK_BY_MONTH_SQL = """
SELECT r.trip_month, r.pu_location_id, z.Zone AS pu_zone, r.trips, r.zone_rank
FROM (
  SELECT trip_month, pu_location_id, trips,
         CAST(rank() OVER (PARTITION BY trip_month ORDER BY trips DESC) AS INTEGER) AS zone_rank
  FROM (SELECT trip_month, pu_location_id, count(*) AS trips FROM fct
        WHERE pu_location_id IS NOT NULL GROUP BY 1, 2)
) r LEFT JOIN taxi_zones z ON r.pu_location_id = z.LocationID
WHERE r.zone_rank <= 10
"""

BOROUGH_REVENUE_MONTH_OVER_MONTH_SQL = f"""
SELECT a.pu_borough, a.trip_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN {r2("(a.revenue - b.revenue) / b.revenue * 100")} END AS change_pct
FROM (SELECT pu_borough, trip_month, {r2("sum(total_amount)")} AS revenue FROM fct GROUP BY 1, 2) a
LEFT JOIN (SELECT pu_borough, trip_month, {r2("sum(total_amount)")} AS revenue FROM fct GROUP BY 1, 2) b
  ON a.pu_borough IS NOT DISTINCT FROM b.pu_borough AND b.trip_month = a.trip_month - INTERVAL 1 MONTH
"""

ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL = """
SELECT a.pu_borough, a.trip_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM (SELECT pu_borough, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM fct GROUP BY 1, 2) a
JOIN (SELECT pu_borough, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM fct GROUP BY 1, 2) b
  ON a.pu_borough IS NOT DISTINCT FROM b.pu_borough
 AND b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date
GROUP BY a.pu_borough, a.trip_date, a.trips
"""

TIP_RATE_BY_HOUR_SQL = f"""
SELECT vendor_name, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       {r2("avg(tip_pct)")} AS avg_tip_pct,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM fct WHERE payment_type_desc = 'Credit Card' GROUP BY 1, 2
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""
SELECT trip_month, direction, location_id, count(*) AS trips, {r2("avg(fare_amount)")} AS avg_fare,
       {r2("avg(total_amount)")} AS avg_total, {r2("sum(airport_fee)")} AS airport_fees
FROM (
  SELECT trip_month, 'pickup' AS direction, pu_location_id AS location_id, fare_amount, total_amount, airport_fee
  FROM fct WHERE pu_location_id IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport')
  UNION ALL
  SELECT trip_month, 'dropoff', do_location_id, fare_amount, total_amount, airport_fee
  FROM fct WHERE do_location_id IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport')
) GROUP BY 1, 2, 3
"""

SURCHARGE_REVENUE_BY_MONTH_SQL = f"""
SELECT trip_month, pu_borough, count(*) AS trips, {r2("sum(congestion_surcharge)")} AS congestion_total,
       {r2("sum(tolls_amount)")} AS tolls_total, {r2("sum(airport_fee)")} AS airport_fee_total
FROM fct GROUP BY 1, 2
"""

BOROUGH_OD_MATRIX_SQL = f"""
SELECT trip_month, pu_borough, do_borough, count(*) AS trips, {r2("avg(total_amount)")} AS avg_total,
       {r2("avg(trip_duration_minutes)")} AS avg_duration_minutes
FROM fct GROUP BY 1, 2, 3
"""

VENDOR_SHARE_BY_MONTH_SQL = """
SELECT trip_month, vendor_name, trips,
       trips / sum(trips) OVER (PARTITION BY trip_month) AS trip_share,
       CASE WHEN sum(rev) OVER (PARTITION BY trip_month) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY trip_month) AS DOUBLE) END AS revenue_share
FROM (SELECT trip_month, vendor_name, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev
      FROM fct GROUP BY 1, 2)
"""

PAYMENT_MIX_BY_BOROUGH_SQL = f"""
SELECT pu_borough, payment_type_desc, trips, trips / sum(trips) OVER (PARTITION BY pu_borough) AS share, revenue
FROM (SELECT pu_borough, payment_type_desc, count(*) AS trips, {r2("sum(total_amount)")} AS revenue
      FROM fct GROUP BY 1, 2)
"""

SPEED_BY_HOUR_BOROUGH_SQL = f"""
SELECT pu_borough, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       {r2("avg(trip_distance / (trip_duration_minutes / 60))")} AS avg_mph,
       {r2("sum(trip_distance) / sum(trip_duration_minutes / 60)")} AS overall_mph
FROM fct GROUP BY 1, 2
"""

DURATION_PERCENTILES_BY_BOROUGH_SQL = """
SELECT pu_borough, max(n) AS trips,
       min(CASE WHEN rn >= (n * 50 + 99) // 100 THEN trip_duration_minutes END) AS p50_minutes,
       min(CASE WHEN rn >= (n * 90 + 99) // 100 THEN trip_duration_minutes END) AS p90_minutes,
       min(CASE WHEN rn >= (n * 99 + 99) // 100 THEN trip_duration_minutes END) AS p99_minutes
FROM (SELECT pu_borough, trip_duration_minutes,
             row_number() OVER (PARTITION BY pu_borough ORDER BY trip_duration_minutes) AS rn,
             count(*) OVER (PARTITION BY pu_borough) AS n
      FROM fct)
GROUP BY pu_borough
"""

MEDIAN_TIP_PCT_BY_ZONE_SQL = """
SELECT pu_location_id, count(*) AS trips, count(tip_pct) AS tipped_values, median(tip_pct) AS median_tip_pct
FROM fct WHERE pu_location_id IS NOT NULL GROUP BY 1
"""

REVENUE_PARETO_ZONES_SQL = """
SELECT pu_location_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, pu_location_id) AS INTEGER) AS position,
       CAST(sum(revenue) OVER (ORDER BY revenue DESC, pu_location_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(revenue) OVER () AS DOUBLE) AS cum_share
FROM (SELECT pu_location_id, sum(CAST(total_amount AS DECIMAL(18, 2))) AS revenue FROM fct
      WHERE pu_location_id IS NOT NULL GROUP BY 1)
"""

FARE_ANOMALIES_BY_ROUTE_SQL = """
SELECT f.pu_location_id, f.do_location_id, f.pickup_datetime, f.dropoff_datetime, f.fare_amount,
       s.m AS route_mean_fare, s.sd AS route_std_fare, (f.fare_amount - s.m) / s.sd AS z_score
FROM fct f JOIN (
  SELECT pu_location_id, do_location_id, count(*) AS n, avg(fare_amount) AS m, stddev_pop(fare_amount) AS sd
  FROM fct WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2
) s ON f.pu_location_id = s.pu_location_id AND f.do_location_id = s.do_location_id
WHERE s.n >= 30 AND s.sd > 0 AND f.fare_amount > s.m + 3 * s.sd
"""

BUSIEST_HOUR_PER_ZONE_SQL = """
SELECT pu_location_id, busiest_hour, hour_trips, CAST(trips AS BIGINT) AS trips, hour_trips / trips AS hour_share
FROM (
  SELECT pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS busiest_hour, count(*) AS hour_trips,
         sum(count(*)) OVER (PARTITION BY pu_location_id) AS trips,
         row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC,
                            CAST(hour(pickup_datetime) AS INTEGER)) AS rn
  FROM fct WHERE pu_location_id IS NOT NULL GROUP BY 1, 2
) WHERE rn = 1
"""

STORE_AND_FORWARD_RATE_BY_VENDOR_SQL = """
SELECT year, month, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_trips,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')) AS unknown_flag,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS stored_share
FROM loaded GROUP BY 1, 2, 3
"""

PASSENGER_MIX_BY_MONTH_SQL = """
SELECT trip_month, passenger_count, ratecode_desc, trips, trips / sum(trips) OVER (PARTITION BY trip_month) AS share
FROM (SELECT trip_month, passenger_count, ratecode_desc, count(*) AS trips FROM fct GROUP BY 1, 2, 3)
"""

CROSS_MONTH_TRIPS_SQL = f"""
SELECT trip_month, count(*) AS trips,
       count(*) FILTER (WHERE date_trunc('month', dropoff_datetime) > trip_month) AS cross_trips,
       coalesce({r2("sum(total_amount) FILTER (WHERE date_trunc('month', dropoff_datetime) > trip_month)")}, 0)
         AS cross_revenue
FROM fct GROUP BY 1
"""
