"""What a republished drop changes: fares to settle with riders, and the monthly summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import round2
from tripflow.operators.loading import cleaned_drops
from tripflow.operators.models import fact, monthly_summary, stage, summary_measures
from tripflow.schema import PUBLISHER_COLUMNS, SUMMARY_KEYS
from tripflow.sources.storage import stored
from tripflow.sources.tables import TripSources, broadcast_checked, drop_row_counts

AMOUNTS = ["fare_amount", "total_amount"]
#: What tells one trip from another when its amounts may have been amended.
TRIP_COLUMNS = [c for c in PUBLISHER_COLUMNS if c not in AMOUNTS]
#: Measures that are 0 for a group without trips; averages have no value there.
TOTALS = ["trip_count", "total_passengers", "total_revenue"]


def fare_corrections(raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Trips whose fare or total a republished drop amended, with the amounts before and after.

    A drop is compared with the one landed just before it for the same month.
    A trip is everything in a record but its fare and total; records without
    either amount are left out. Trips that the two drops hold equally often
    count as the same ones. One aggregation sees both drops, so no join on
    seventeen columns is needed.
    """
    landing = Window.partitionBy("data_month").orderBy("landed_at", "drop_id")
    pairs = drops.withColumn("previous_drop_id", F.lag("drop_id").over(landing)).where("previous_drop_id IS NOT NULL")
    side = F.explode(F.array(F.struct(F.col("drop_id").alias("id"), F.lit(True).alias("is_new")),
                             F.struct(F.col("previous_drop_id").alias("id"), F.lit(False).alias("is_new"))))
    sides = pairs.select(F.struct("drop_id", "previous_drop_id", "data_month").alias("pair"), side.alias("side"))
    sides = broadcast_checked(sides.select("pair", "side.is_new", F.col("side.id").alias("drop_id")))

    amounts = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in AMOUNTS])
    rows = raw.where(amounts).select("drop_id", *PUBLISHER_COLUMNS).join(sides, "drop_id")
    new, old = F.col("is_new"), ~F.col("is_new")
    trips = rows.groupBy("pair", *TRIP_COLUMNS).agg(
        F.count_if(new).alias("copies"),
        F.count_if(old).alias("old_copies"),
        round2(F.sum(F.when(old, F.col("fare_amount")))).alias("old_fare"),
        round2(F.sum(F.when(new, F.col("fare_amount")))).alias("new_fare"),
        round2(F.sum(F.when(old, F.col("total_amount")))).alias("old_total"),
        round2(F.sum(F.when(new, F.col("total_amount")))).alias("new_total"),
    )
    amended = trips.where("copies = old_copies AND (old_fare <> new_fare OR old_total <> new_total)")
    return amended.select(
        "pair.*",
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "copies",
        "old_fare",
        "new_fare",
        "old_total",
        "new_total",
        round2(F.col("new_total") - F.col("old_total")).alias("correction"),
    )


def republished_versions(drops: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The superseded and the current drop of every month that has two or more drops with rows."""
    newest = Window.partitionBy("data_month").orderBy(F.desc("landed_at"), F.desc("drop_id"))
    ranked = drops.join(counts, "drop_id", "left_semi").select(
        "*", F.row_number().over(newest).alias("age"), F.count("*").over(Window.partitionBy("data_month")).alias("versions")
    )
    ranked = ranked.where("versions > 1")
    return tuple(ranked.where(F.col("age") == age).select(drops.columns) for age in (2, 1))


def summary_changes(superseded: DataFrame, current: DataFrame, zones: DataFrame) -> DataFrame:
    """Every measure of the monthly summary over two versions of the loaded rows, and its change.

    Groups that only one version has count as zero trips in the other.
    """
    parts = []
    for version, loaded in (("old", superseded), ("new", current)):
        summary = monthly_summary(fact(stage(loaded, zones)))
        measures = [c for c in summary.columns if c not in SUMMARY_KEYS]
        doubles = summary.select(*SUMMARY_KEYS, *[F.col(c).cast("double") for c in measures])
        parts.append(doubles.unpivot(SUMMARY_KEYS, measures, "measure", "value").withColumn("version", F.lit(version)))
    found = parts[0].unionByName(parts[1]).groupBy(*SUMMARY_KEYS, "measure")

    def value(version: str):
        own = F.col("version") == version
        absent = (F.count_if(own) == 0) & F.col("measure").isin(TOTALS)
        return F.when(absent, F.lit(0.0)).otherwise(F.max(F.when(own, F.col("value"))))

    both = found.agg(value("old").alias("old_value"), value("new").alias("new_value"))
    return both.withColumn("change", round2(F.col("new_value") - F.col("old_value")))


def known_drops(drops: DataFrame, counts: DataFrame) -> DataFrame:
    """For the end of every month (``as_of_month``): the drops that were then the newest of the months they cover.

    Months run from the first landing to the last one. Drops without rows count
    for this span only. A drop that was replaced in the month it landed in never shows.
    """
    landed = F.trunc(F.col("landed_at").cast("date"), "month")
    last = drops.agg(F.max(landed).alias("last_month"))  # one row
    landing = Window.partitionBy("data_month").orderBy("landed_at", "drop_id")
    held = drops.join(counts, "drop_id", "left_semi").select("*", landed.alias("since"), F.lead(landed).over(landing).alias("replaced"))
    upto = F.coalesce(F.add_months("replaced", -1), "last_month")
    held = held.join(F.broadcast(last)).where(F.col("since") <= upto)
    months = F.sequence(F.col("since").cast("timestamp_ntz"), upto.cast("timestamp_ntz"), F.expr("INTERVAL 1 MONTH"))
    return held.select(*drops.columns, F.explode(months).alias("as_of_month"))


def restated_summary(src: TripSources) -> DataFrame:
    """The monthly summary as it was known at the end of each month since the first drop landed.

    Every drop is summarised once, however many months it was the newest for.
    """
    known = stored(known_drops(src.trip_drops, drop_row_counts(src)), "known-drops")
    drops = known.select(*src.trip_drops.columns).distinct()
    own = ("drop_id",)
    trips = fact(stage(cleaned_drops(src, drops, extra=own), src.taxi_zones, extra=own), extra=own)
    by_drop = trips.groupBy("drop_id", *SUMMARY_KEYS).agg(*summary_measures())
    return by_drop.join(broadcast_checked(known.select("drop_id", "as_of_month")), "drop_id").select(
        "as_of_month", *[c for c in by_drop.columns if c != "drop_id"]
    )
