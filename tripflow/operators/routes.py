"""Distinct routes over any span of days, from one stored summary per day.

A day's summary is a sketch of the directed zone pairs that were travelled.
Sketches of several days add up to that of all these days, so no trip is read
again, and only the days of a replaced month are summarised anew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import with_partition_columns
from tripflow.sources.storage import read_table, replace_months

#: Binary logarithm of a sketch's size; 14 gives a standard error of 0.8 percent.
SIZE = 14


def renew_days(fct: DataFrame, folder: str, months: Iterable[tuple[int, int]] = ()) -> None:
    """Summarise the days of the given trips and replace their months, and ``months``, in the stored table."""
    trips = fct.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    days = with_partition_columns(trips).groupBy("year", "month", F.col("pickup_datetime").cast("date").alias("trip_date"))
    route = F.xxhash64("pu_location_id", "do_location_id")
    replace_months(days.agg(F.count("*").alias("trips"), F.hll_sketch_agg(route, SIZE).alias("routes")), folder, months)


def distinct_routes(spark: SparkSession, folder: str, first: str, last: str) -> int:
    """Estimated number of distinct routes from one day to another, both included."""
    days = read_table(spark, folder).where(F.col("trip_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("routes")), F.lit(0))).first()[0]


def rolling_distinct_routes(spark: SparkSession, folder: str, weeks: tuple[int, ...] = (1, 4, 13)) -> DataFrame:
    """Per day with trips: exact trips, and estimated distinct routes over the weeks that end with it.

    Days are first brought together to the weeks that end on each date; longer
    spans add up whole weeks.
    """
    days = read_table(spark, folder)
    ends = days.select("routes", F.explode(F.sequence("trip_date", F.date_add("trip_date", 6))).alias("week_end"))
    whole_weeks = ends.groupBy("week_end").agg(F.hll_union_agg("routes").alias("routes"))
    later = whole_weeks.select("routes", "week_end", F.explode(F.sequence(F.lit(0), F.lit(max(weeks) - 1))).alias("weeks_ago"))
    spans = later.groupBy(F.date_add("week_end", F.col("weeks_ago") * 7).alias("trip_date")).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("weeks_ago") < n, F.col("routes")))).alias(f"routes_{7 * n}d") for n in weeks]
    )
    return days.select("trip_date", "trips").join(spans, "trip_date")
