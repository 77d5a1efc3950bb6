"""Trips for outsiders, with time and place only as exact as keeps every trip among others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.models import distinct_trips
from tripflow.sources.storage import stored

PLACE = ["pu_location_id", "do_location_id"]
BOROUGHS = ["pu_borough", "do_borough"]
PERIODS = ["hour", "day", "month"]


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which NULL equals NULL."""
    right = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"other_{k}"]) for k in keys])
    return left.join(right, same, "left").drop(*[f"other_{k}" for k in keys])


def generalised_trips(fct: DataFrame, least: int = 10) -> DataFrame:
    """Each trip once, with the ``detail`` at which it can be shown: in a group of at least ``least`` trips.

    1: pickup hour, zones and boroughs; 2: hour and boroughs; 3: day and boroughs;
    4: month and boroughs; NULL: not at all. A step groups only what the steps
    before left over, and ``period_start`` is the hour, day or month of the step.

    Trips of one hour and route stay together through all steps. So the trips are
    counted once, and the later steps work on counts per hour and boroughs.
    """
    pickup = F.col("pickup_datetime").cast("timestamp_ntz")
    periods = {p: F.date_trunc(p, pickup).cast("timestamp_ntz") for p in PERIODS}
    trips = stored(distinct_trips(fct, *BOROUGHS).withColumns(periods).select(*PERIODS, *PLACE, *BOROUGHS, "fare_amount", "tip_amount", "total_amount"), "distinct-trips")
    routes = trips.groupBy(*PERIODS, *BOROUGHS, *PLACE).agg(F.count("*").alias("n"))
    left = routes.where(F.col("n") < least).groupBy(*PERIODS, *BOROUGHS).agg(F.sum("n").alias("n"))
    left = left.withColumn("daily", F.sum(F.when(F.col("n") < least, F.col("n"))).over(Window.partitionBy("day", *BOROUGHS)))
    monthly = F.sum(F.when((F.col("n") < least) & (F.col("daily") < least), F.col("n"))).over(Window.partitionBy("month", *BOROUGHS))
    step = F.when(F.col("n") >= least, 2).when(F.col("daily") >= least, 3).when(monthly >= least, 4)
    steps = left.select("hour", *BOROUGHS, step.alias("later"))
    busy = routes.where(F.col("n") >= least).select("hour", *PLACE, *BOROUGHS, F.lit(1).alias("first"))
    found = _left_join(_left_join(trips, busy, ["hour", *PLACE, *BOROUGHS]), steps, ["hour", *BOROUGHS])
    detail = F.coalesce("first", "later")
    start = F.when(detail <= 2, F.col("hour")).when(detail == 3, F.col("day")).when(detail == 4, F.col("month"))
    return found.select(
        detail.cast("int").alias("detail"),
        start.alias("period_start"),
        *[F.when(detail == 1, F.col(c)).alias(c) for c in PLACE],
        *BOROUGHS,
        "fare_amount",
        "tip_amount",
        "total_amount",
        "month",
    )


def release_trips(fct: DataFrame, folder: str, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Store the trips that can be shown, and how many were withheld per month; return both tables."""
    trips = stored(generalised_trips(fct, least), "generalised-trips")
    spark = fct.sparkSession
    trips.where("detail IS NOT NULL").drop("month").write.mode("overwrite").parquet(f"{folder}/trips")
    withheld = trips.groupBy("month").agg(F.count_if(F.col("detail").isNull()).alias("withheld_trips"), F.count("*").alias("trips"))
    withheld.write.mode("overwrite").parquet(f"{folder}/withheld")
    return spark.read.parquet(f"{folder}/trips"), spark.read.parquet(f"{folder}/withheld")
