"""Demand per pickup zone and hour of day, also where there are too few trips to count on."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.storage import stored


def zone_hour_counts(fct: DataFrame, held_out_share: int = 8) -> DataFrame:
    """Trips of every pickup zone in every hour of day over all dates, and whether the row is kept from learning."""
    counts = fct.where("pu_location_id IS NOT NULL").groupBy("pu_location_id", F.hour("pickup_datetime").alias("pickup_hour")).agg(F.count("*").alias("n"))
    grid = counts.select("pu_location_id").distinct().select("pu_location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    held_out = (F.col("pu_location_id") + F.col("pickup_hour")) % held_out_share == 0
    return grid.join(counts, ["pu_location_id", "pickup_hour"], "left").select(
        "pu_location_id", "pickup_hour", F.coalesce("n", F.lit(0)).alias("trips"), held_out.alias("held_out")
    )


def zone_hour_estimates(fct: DataFrame, folder: str, rank: int = 3, smoothing: float = 0.02) -> DataFrame:
    """Actual and estimated trips per pickup zone and hour of day; the model is saved under ``folder``.

    A matrix of zones and hours, each zone divided by its mean, is factored into a
    few shared daily rhythms and each zone's part in them. Held-out rows are not
    learned from, so they tell how good an estimate is for an hour without counts.
    """
    rows = stored(zone_hour_counts(fct), "zone-hour-counts")
    known = rows.where("NOT held_out")
    means = known.groupBy("pu_location_id").agg(F.avg("trips").alias("mean"))
    rows = rows.join(means, "pu_location_id", "left")
    learned = rows.where("NOT held_out AND mean > 0").select("pu_location_id", "pickup_hour", (F.col("trips") / F.col("mean")).cast("float").alias("share"))
    columns = ["pu_location_id", "pickup_hour", "trips", "held_out"]
    if learned.isEmpty():
        return rows.select(*columns, F.lit(0.0).alias("estimated_trips"))
    als = ALS(rank=rank, maxIter=20, regParam=smoothing, userCol="pu_location_id", itemCol="pickup_hour", ratingCol="share", nonnegative=True, seed=7)
    model = als.fit(learned)
    model.write().overwrite().save(f"{folder}/model")
    means.write.mode("overwrite").parquet(f"{folder}/zone-means")
    share = F.nanvl(F.coalesce(F.col("prediction").cast("double"), F.lit(1.0)), F.lit(1.0))
    estimate = F.greatest(F.lit(0.0), share * F.coalesce("mean", F.lit(0.0)))
    return model.transform(rows).select(*columns, estimate.alias("estimated_trips"))
