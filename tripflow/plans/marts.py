"""Lasting names: the trip table, the marts and the standard reports as catalog tables.

Any session that shares the catalog can query them; with a Hive metastore,
so can later applications.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import round2
from tripflow.operators import models, reports
from tripflow.plans import runs

#: Where the marts and reports are found unless told otherwise.
DATABASE = "tripflow"

#: Report name -> (table it reads, how it is computed, column that its control total adds up).
REPORTS = {
    "report_trips_per_month": ("yellow_trips", reports.trips_per_month, "trips"),
    "report_revenue_by_payment": ("agg_trips_monthly", reports.revenue_by_payment, "total_revenue"),
    "report_busiest_zones": ("fct_trips", reports.busiest_zones, "trips"),
    "report_vendor_tips": ("agg_trips_monthly", reports.vendor_tips, "total_revenue"),
    "report_zone_pairs": ("fct_trips", reports.zone_pairs, "trips"),
    "report_borough_fares": ("fct_trips", reports.borough_fares, "trips"),
}


def publish_marts(spark: SparkSession, wh: runs.Warehouse, database: str = DATABASE) -> None:
    """Name the stored trip table, zones, fact and summary of a warehouse in ``database``, and staging as a view of them.

    The names point to the warehouse's own folders, so no row is copied. Publishing
    another warehouse moves them there.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, folder in {"yellow_trips": wh.loaded, "taxi_zones": wh.zones, "fct_trips": wh.fct, "agg_trips_monthly": wh.agg}.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", folder, "parquet")
        if name != "taxi_zones":
            spark.catalog.recoverPartitions(f"{database}.{name}")
    view = models.staging_sql(f"{database}.yellow_trips", f"{database}.taxi_zones")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.stg_yellow_trips AS {view}")


def publish_reports(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Compute the six standard reports from the published marts and store each under its name, with its rows in ``folder``.

    Returns each stored report's number of rows and the total of its main column.
    """
    controls = []
    for name, (source, report, column) in REPORTS.items():
        rows = report(spark.table(f"{database}.{source}"))
        rows.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
        total = round2(F.sum(column).cast("double")).alias("control_total")
        controls.append(spark.table(f"{database}.{name}").agg(F.lit(name).alias("report"), F.count("*").alias("row_count"), total))
    return reduce(DataFrame.unionByName, controls)
