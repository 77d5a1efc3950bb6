"""Approximate and sampled reports with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches across tasks, so
memory per task stays fixed whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_routes_by_month(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact trips with both zone ids and an estimate of distinct directed zone pairs.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    estimate well inside a 5% relative error.
    """
    rows = fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    pair = F.xxhash64("pu_location_id", "do_location_id")
    return rows.groupBy("trip_month").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).cast("bigint").alias("distinct_routes")
    )


def approx_fare_quantiles_by_month(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: trips and approximate 50th, 90th and 99th percentile fares.

    Each result is an observed fare whose rank is within ``n / accuracy`` of
    the exact rank.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    g = fct.groupBy("trip_month").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return g.select(
        "trip_month",
        "trips",
        F.col("_q")[0].alias("fare_p50"),
        F.col("_q")[1].alias("fare_p90"),
        F.col("_q")[2].alias("fare_p99"),
    )


def top_zone_pairs(fct: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Directed zone pairs carrying at least ``min_share`` of trips with both ids, with counts.

    Pair counts aggregate partially in every task before the shuffle, and the
    number of pairs is bounded by the square of the zone count, so exact counts
    cost no more than a sketch; the estimate carries no error.
    """
    rows = fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).first()[0]
    pairs = rows.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("est_trips"))
    return pairs.where(F.col("est_trips") >= F.lit(min_share * total))


def sampled_revenue_by_borough(fct: DataFrame, fraction: float = 0.05, seed: int = 20240101) -> DataFrame:
    """Trips and revenue per pickup borough estimated from an independent per-row sample."""
    sample = fct.sample(withReplacement=False, fraction=fraction, seed=seed)
    g = sample.groupBy("pu_borough").agg(F.count(F.lit(1)).alias("sampled_rows"), F.sum("total_amount").alias("_rev"))
    return g.select(
        "pu_borough",
        "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).alias("est_trips"),
        (F.col("_rev") / F.lit(fraction)).alias("est_revenue"),
    )


# Reference SQL (DuckDB) over the model CTEs: the exact pair counts the
# heavy-hitter report returns.
TOP_ZONE_PAIRS_SQL = """
SELECT pu_location_id, do_location_id, count(*) AS est_trips
FROM fct WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fct WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)
"""
