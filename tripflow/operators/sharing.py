"""Trips that one cab could have served together, to size what shared rides would save."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.models import distinct_trips
from tripflow.sources.storage import stored

ROUTE = ["pu_location_id", "do_location_id"]
#: Seconds of pickups that one task looks at together on a route.
SLOT = 3600


def _nearest(trips: DataFrame, seconds: int, seats: int, counts: list[float]) -> DataFrame:
    """Each trip that has one with its closest possible ``partner``, and whether it ``leads`` the pair.

    Routes are cut into slots of time, so a busy route is spread over many tasks.
    A trip near an edge is also shown to the next slot.
    """
    reach = seconds * 1_000_000
    slot = F.floor(F.col("at") / (SLOT * 1_000_000))
    slots = F.array(*[F.floor((F.col("at") + shift) / (SLOT * 1_000_000)) for shift in (-reach, 0, reach)])
    shown = trips.select("*", slot.alias("own"), F.explode(F.array_distinct(slots)).alias("slot"))
    # Of equally close trips the smallest counts, so among earlier ones all that follows the pickup is turned around.
    earlier = F.struct("at", *[(-F.col(c)).alias(c) for c in ("end", "passenger_count", "trip")], "pickup", "dropoff")
    later = F.struct("at", "end", "passenger_count", "trip", "pickup", "dropoff")
    order = ["at", "end", "passenger_count", "trip"]
    place = Window.partitionBy(*ROUTE, "slot")
    past = place.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    future = place.orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)

    def of_own(pick) -> F.Column:
        """``pick(room)`` with the room that is left beside each trip's own passengers."""
        return F.coalesce(*[F.when(F.col("passenger_count") == n, pick(seats - n)) for n in counts])

    fits = F.col("passenger_count")
    found = shown.select(
        "*",
        of_own(lambda room: F.max(F.when(fits <= room, earlier)).over(past)).alias("before"),
        of_own(lambda room: F.min(F.when(fits <= room, later)).over(future)).alias("after"),
    ).where("slot = own")
    before, after = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    leads = after < F.coalesce(before, after + 1)
    partner = F.when(leads, F.col("after")).otherwise(F.col("before").withField("trip", -F.col("before.trip")))
    gap = F.when(leads, after).otherwise(before)
    return found.select(*trips.columns, leads.alias("leads"), partner.alias("partner"), gap.alias("gap")).where(F.col("gap") <= reach).drop("gap")


def shareable_trips(fct: DataFrame, seconds: int = 300, seats: int = 4) -> DataFrame:
    """Pairs of trips between the same zones that could have shared a cab; no trip is in two pairs.

    Their pickups lie at most ``seconds`` apart and their passengers fit into
    ``seats``. The closest pair is formed first, then the closest of what is left,
    and so on; of equally close pairs the one with the smaller first trip, then the
    smaller second trip (by pickup, dropoff, passengers).

    Two trips that are each other's closest partner are a pair in any case. So all
    such pairs form at once; the others look again among those left. A trip without
    a partner never gets one later, so rounds shrink quickly.
    """
    trips = distinct_trips(fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull() & (F.col("passenger_count") < seats)))
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    pickup, dropoff = (F.col(f"{c}_datetime").cast("timestamp_ntz") for c in ("pickup", "dropoff"))
    at, end = (F.timestamp_diff("MICROSECOND", start, c) for c in (pickup, dropoff))
    waiting = trips.select(*ROUTE, "passenger_count", pickup.alias("pickup"), dropoff.alias("dropoff"), at.alias("at"), end.alias("end"))
    waiting = stored(waiting.withColumn("trip", F.monotonically_increasing_id()), "rides")
    counts = [r[0] for r in waiting.select("passenger_count").distinct().collect()]  # a handful: fewer than the seats
    pairs = []
    while not pairs or not waiting.isEmpty():
        pair = Window.partitionBy(F.least("trip", "partner.trip"), F.greatest("trip", "partner.trip"))
        choices = _nearest(waiting, seconds, seats, counts or [1.0]).withColumn("agreed", F.count("*").over(pair) == 2)
        choices = stored(choices, "ride-choices")
        pairs.append(choices.where("agreed AND leads"))
        waiting = choices.where("NOT agreed").select(*waiting.columns)
    passengers = F.col("passenger_count") + F.abs("partner.passenger_count")
    return reduce(DataFrame.union, pairs).select(
        *ROUTE,
        F.col("pickup").alias("first_pickup"),
        F.col("dropoff").alias("first_dropoff"),
        F.col("partner.pickup").alias("second_pickup"),
        F.col("partner.dropoff").alias("second_dropoff"),
        passengers.alias("passengers"),
    )
