"""Figures that operators of the trip table watch: charges, late rows, fares, load and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import month_index, round2

CHARGES = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def charge_reconciliation(loaded: DataFrame) -> DataFrame:
    """Per month and vendor: trips whose total is above or below the sum of their charges, and by how much.

    A charge that is NULL or NaN counts as nothing.
    """
    charges = sum(F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0)) for c in CHARGES)
    rows = loaded.select("year", "month", "vendor_id", round2(F.col("total_amount") - charges).alias("difference"))
    over, under = F.col("difference") > 0, F.col("difference") < 0
    return rows.groupBy("year", "month", "vendor_id").agg(
        F.count("*").alias("trips"),
        F.count_if(over).alias("over_trips"),
        F.count_if(under).alias("under_trips"),
        F.coalesce(round2(F.sum(F.when(over, F.col("difference")))), F.lit(0.0)).alias("over_amount"),
        F.coalesce(round2(F.sum(F.when(under, F.col("difference")))), F.lit(0.0)).alias("under_amount"),
    )


def late_arrival_lag(raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Per drop: raw rows picked up in the month before the one it covers, and how late they are in days.

    Tells how much lateness a stream over such drops has to allow.
    """
    start = F.make_timestamp_ntz("drop_year", "drop_month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    day = 86_400_000_000.0
    late = raw.where(month_index(pickup) == F.col("drop_year") * 12 + F.col("drop_month") - 1)
    late = late.select("drop_id", (F.timestamp_diff("MICROSECOND", pickup, start) / day).alias("days"))
    late = late.groupBy("drop_id").agg(
        F.count("*").alias("late_rows"), F.median("days").alias("median_days_before"), F.max("days").alias("max_days_before")
    )
    month = F.to_timestamp_ntz(F.concat("data_month", F.lit("-01 00:00:00")))
    lag = F.timestamp_diff("MICROSECOND", month, F.col("landed_at").cast("timestamp_ntz")) / day
    return drops.join(late, "drop_id", "left").select(
        "drop_id",
        "data_month",
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        "median_days_before",
        "max_days_before",
        F.when(F.col("late_rows") > 0, lag).alias("landing_lag_days"),
    )


def peak_trips_in_progress(fct: DataFrame) -> DataFrame:
    """Per date: the most trips under way at one instant, the first such instant, and all trips under way that day.

    A trip counts from its pickup up to, but not including, its dropoff. Starts
    and ends are summed per instant first, so a day's running total has one row
    for each instant and not for each trip.
    """
    pickup, dropoff = (F.col(c).cast("timestamp_ntz") for c in ("pickup_datetime", "dropoff_datetime"))
    last = (dropoff - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    days = fct.where(dropoff > pickup).select(
        pickup.alias("start"), dropoff.alias("stop"), F.explode(F.sequence(pickup.cast("date"), last)).alias("trip_date")
    )
    midnight = F.col("trip_date").cast("timestamp_ntz")
    start = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trips"))
    stop = F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips"))
    events = days.select("trip_date", F.explode(F.array(start, stop)).alias("event")).select("trip_date", "event.*")
    events = events.where(F.col("at").cast("date") == F.col("trip_date"))
    events = events.groupBy("trip_date", "at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    return events.withColumn("under_way", running).groupBy("trip_date").agg(
        F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at"), F.sum("trips").alias("trips_under_way")
    )


def zone_pair_fare_drift(fct: DataFrame) -> DataFrame:
    """Median fare per month and directed zone pair, and its change from the calendar month before."""
    pairs = fct.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    pairs = pairs.groupBy("trip_month", "pu_location_id", "do_location_id").agg(F.count("*").alias("trips"), F.median("fare_amount").alias("median_fare"))
    route = Window.partitionBy("pu_location_id", "do_location_id").orderBy("trip_month")
    follows = month_index(F.lag("trip_month").over(route)) == month_index("trip_month") - 1
    change = F.col("median_fare") - F.col("prev_median_fare")
    return pairs.select(
        "*",
        F.when(follows, F.lag("trips").over(route)).alias("prev_trips"),
        F.when(follows, F.lag("median_fare").over(route)).alias("prev_median_fare"),
    ).select(
        "*",
        round2(change).alias("change"),
        F.when(F.col("prev_median_fare") != 0, round2(change / F.col("prev_median_fare") * 100)).alias("change_pct"),
    )


def cabs_to_reposition(fct: DataFrame) -> DataFrame:
    """Per zone and day: pickups, dropoffs, cabs that had to be brought in, and free cabs left at the end.

    A day begins without free cabs. Each dropoff leaves one, each pickup takes one
    or has one brought in; at the same instant dropoffs come first. So the cabs
    brought in are the deepest point of the running difference. Events are summed
    per instant first, so a busy zone has one row for each instant.
    """
    pickup = F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs"))
    dropoff = F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs"))
    events = fct.select(F.explode(F.array(pickup, dropoff)).alias("event")).select("event.*").where("location_id IS NOT NULL AND at IS NOT NULL")
    events = events.groupBy("location_id", F.col("at").cast("date").alias("trip_date"), "at").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    free = F.sum(F.col("dropoffs") - F.col("pickups")).over(Window.partitionBy("location_id", "trip_date").orderBy("at"))
    days = events.withColumn("free", free).groupBy("location_id", "trip_date").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.lit(0), -F.min("free")).alias("cabs_brought_in")
    )
    return days.withColumn("cabs_left", F.col("cabs_brought_in") + F.col("dropoffs") - F.col("pickups"))


def daily_demand(fct: DataFrame) -> DataFrame:
    """``trips`` of every pickup zone on every day from the ``first`` to the last of all trips, 0 on days without any."""
    daily = fct.where("pu_location_id IS NOT NULL").groupBy("pu_location_id", F.col("pickup_datetime").cast("date").alias("trip_date"))
    daily = daily.agg(F.count("*").alias("n"))
    span = daily.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    zones = daily.select("pu_location_id").distinct().join(F.broadcast(span))
    grid = zones.select("pu_location_id", "first", F.explode(F.sequence("first", "last")).alias("trip_date"))
    return grid.join(daily, ["pu_location_id", "trip_date"], "left").withColumn("trips", F.coalesce("n", F.lit(0))).drop("n")


def zone_demand_features(fct: DataFrame) -> DataFrame:
    """Every pickup zone on every day: trips, past demand, and the next day's trips as the value to learn."""
    zone = Window.partitionBy("pu_location_id").orderBy("trip_date")
    trips = F.col("trips")
    return daily_demand(fct).select(
        "pu_location_id",
        "trip_date",
        "trips",
        (F.weekday("trip_date") + 1).alias("day_of_week"),
        F.lag(trips, 1).over(zone).alias("trips_1d_ago"),
        F.lag(trips, 7).over(zone).alias("trips_7d_ago"),
        F.when(F.date_diff("trip_date", "first") >= 28, F.avg(trips).over(zone.rowsBetween(-28, -1))).alias("mean_28d"),
        F.lead(trips, 1).over(zone).alias("trips_next_day"),
    )
