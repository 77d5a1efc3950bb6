"""Readers for the landed trip drops, the drop catalog and the zone lookup.

Raw trips arrive as drops (one publisher file each). Current-layout drops live
in ``yellow_raw`` and older-layout drops in ``yellow_raw_legacy``; ``trip_drops``
lists every landed drop with its month, landing time and layout. Rows are
conformed by column name to the publisher's current layout before any rule
looks at them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import month_of_text
from tripflow.schema import PUBLISHER_SCHEMA

# Row bound under which a dimension or catalog table is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


@dataclass(frozen=True)
class TripSources:
    """The four input tables of the trip pipeline."""

    yellow_raw: DataFrame
    yellow_raw_legacy: DataFrame
    taxi_zones: DataFrame
    trip_drops: DataFrame


def read_sources(spark: SparkSession, root: str) -> TripSources:
    """Read ``{root}/{name}.parquet`` for the four trip tables."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

    return TripSources(
        yellow_raw=read("yellow_raw"),
        yellow_raw_legacy=read("yellow_raw_legacy"),
        taxi_zones=read("taxi_zones"),
        trip_drops=read("trip_drops"),
    )


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs keep a shuffle join.

    ``bound`` is a cheaper frame known to have at least as many rows as ``df``
    (for example the table ``df`` filters); counting it proves the same bound.
    """
    return F.broadcast(df) if (df if bound is None else bound).count() <= max_rows else df


def conform(df: DataFrame, schema: T.StructType = PUBLISHER_SCHEMA, keep: tuple[str, ...] = ("drop_id",)) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name, ignoring case.

    An exact spelling wins over a case-insensitive one; a column of another type
    is cast (integers become doubles with equal value); a missing column becomes
    a typed NULL; columns outside the schema are dropped except those in ``keep``.
    """
    exact = set(df.columns)
    by_lower: dict[str, str] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = field.name if field.name in exact else by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif types[src] != field.dataType:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).alias(field.name))
    cols += [F.col(k) for k in keep if k in exact]
    return df.select(cols)


def drop_catalog(drops: DataFrame) -> DataFrame:
    """The drop list with the covered month parsed to ``drop_year``/``drop_month``."""
    y, m = month_of_text("data_month")
    return drops.select(
        "drop_id", "data_month", "landed_at", "layout", "source_file", y.alias("drop_year"), m.alias("drop_month")
    )


def raw_records(src: TripSources, drops: DataFrame | None = None) -> DataFrame:
    """Conformed raw rows of the listed drops, each with its drop's month.

    A drop's rows are taken from the table of its layout. ``drops`` defaults to
    every landed drop; pass a subset to read only those drops. The drop list is
    small (one row per landed file) and is broadcast after a size check.
    """
    cat = drop_catalog(src.trip_drops if drops is None else drops)
    cat = broadcast_checked(cat.select("drop_id", "data_month", "layout", "drop_year", "drop_month"), bound=src.trip_drops)
    parts = []
    for layout, table in (("current", src.yellow_raw), ("legacy", src.yellow_raw_legacy)):
        # Both layouts join the same broadcast catalog, so it is built once and reused.
        rows = conform(table).join(cat, "drop_id").where(F.col("layout") == layout)
        parts.append(rows.drop("layout"))
    return parts[0].unionByName(parts[1])


def drop_row_counts(src: TripSources) -> DataFrame:
    """Rows per drop id across both layouts (reads only the ``drop_id`` column)."""
    ids = src.yellow_raw.select("drop_id").unionByName(src.yellow_raw_legacy.select("drop_id"))
    return ids.groupBy("drop_id").agg(F.count(F.lit(1)).alias("raw_rows"))


def latest_drops(src: TripSources, landed_until=None) -> DataFrame:
    """Per month, the drop that the trip table holds: the latest landed drop with rows.

    Landing order is ``landed_at`` then ``drop_id``. A drop without rows changes
    nothing, so the month keeps the previous drop with rows. ``landed_until``
    limits the drops to those landed at or before that time.
    """
    drops = src.trip_drops
    if landed_until is not None:
        drops = drops.where(F.col("landed_at") <= F.lit(landed_until).cast("timestamp_ntz"))
    with_rows = drops.join(drop_row_counts(src), "drop_id", "left_semi")
    w = Window.partitionBy("data_month").orderBy(F.col("landed_at").desc(), F.col("drop_id").desc())
    return with_rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_drops(src: TripSources) -> DataFrame:
    """Per month, the first landed drop that has rows."""
    with_rows = src.trip_drops.join(drop_row_counts(src), "drop_id", "left_semi")
    w = Window.partitionBy("data_month").orderBy(F.col("landed_at"), F.col("drop_id"))
    return with_rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def read_zone_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone lookup; a CSV must have a header and match the zone schema.

    Names are kept as stored: blanks around a name are not trimmed.
    """
    from tripflow.schema import ZONE_COLUMNS, ZONE_SCHEMA

    if fmt == "csv":
        return spark.read.csv(
            path,
            schema=ZONE_SCHEMA,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return conform(spark.read.parquet(path), ZONE_SCHEMA, keep=()).select(*ZONE_COLUMNS)
