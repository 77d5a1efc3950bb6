"""A streaming load that changes a month only once all declared rows of a drop have arrived.

Trip rows and the list of drops arrive in any order. Rows wait in a table of
their own until their drop is listed and complete; then they replace its month,
unless a drop that landed later fills it already, and their place is freed.

Each batch first writes what it got under its own number, then changes months,
then notes what it did, and frees rows last. A batch that is run again after a
stop finds that note, or else the waiting rows as they were; so nothing is lost
or loaded twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.columns import parse_month
from tripflow.operators.cleaning import clean_month, with_partition_columns
from tripflow.schema import LOADED_COLUMNS, LOADED_SCHEMA, PARTITION_COLUMNS, PUBLISHER_COLUMNS, PUBLISHER_SCHEMA
from tripflow.sources.storage import replace_months, stored

log = logging.getLogger(__name__)

TRIPS = T.StructType([*PUBLISHER_SCHEMA.fields, T.StructField("drop_id", T.LongType())])
DROPS = T.StructType([T.StructField("drop_id", T.LongType()), T.StructField("data_month", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])
WAITING = T.StructType([*TRIPS.fields, T.StructField("batch", T.LongType())])
LOADED = T.StructType([*LOADED_SCHEMA.fields, *[T.StructField(c, T.LongType()) for c in ("drop_id", "batch")], *[T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]])
NOTES = "batch long, drop_id long, data_month string, landed_at timestamp_ntz, fills boolean"


class CompleteDropsSink:
    """``foreachBatch`` sink; ``folder`` holds everything that it has to remember.

    ``manifests`` has the rows declared per ``drop_id`` in any number of lines; a
    line without a number leaves its drop incomplete. What is handled on the driver
    has one row for each drop.
    """

    def __init__(self, manifests: DataFrame, folder: str):
        self.manifests, self.folder = manifests, folder.rstrip("/")

    def _read(self, spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
        """What earlier batches wrote; the first batch of all finds an empty table there."""
        return spark.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def prepare(self, spark: SparkSession) -> None:
        """Lay down empty tables, so that a missing one later is an error and not a beginning."""
        tables = {"drops": DROPS, "arrivals": "drop_id long, n long", "notes": NOTES.removeprefix("batch long, ")}
        for name, schema in tables.items():
            self._write(spark.createDataFrame([], schema), name, -1)
        empty = spark.createDataFrame([], TRIPS)
        empty.drop("drop_id").write.mode("overwrite").parquet(f"{self.folder}/waiting/drop_id=-1/batch=-1")
        spark.createDataFrame([], LOADED).drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/trips/year=1/month=1")

    def status(self, spark: SparkSession) -> DataFrame:
        """Per drop that was listed or sent rows: what was declared, what arrived, and whether it is complete."""
        declared = self.manifests.groupBy("drop_id").agg(F.when(F.count("*") == F.count("declared_rows"), F.sum("declared_rows")).alias("declared_rows"))
        arrived = self._read(spark, "arrivals", "drop_id long, n long").groupBy("drop_id").agg(F.sum("n").alias("arrived_rows"))
        listed = self._read(spark, "drops", DROPS).dropDuplicates(["drop_id"])
        found = listed.join(arrived, "drop_id", "full").join(declared, "drop_id", "left")
        complete = F.col("data_month").isNotNull() & (F.col("arrived_rows") > 0) & (F.col("arrived_rows") >= F.col("declared_rows"))
        return found.withColumn("complete", F.coalesce(complete, F.lit(False)))

    def _clean(self, rows: DataFrame, months: dict[int, str]) -> DataFrame:
        catalog = rows.sparkSession.createDataFrame([(d, *parse_month(ym)) for d, ym in months.items()], "drop_id long, drop_year int, drop_month int")
        cleaned = clean_month(rows.join(F.broadcast(catalog), "drop_id"), "drop_year", "drop_month", extra=("drop_id", "batch"))
        return with_partition_columns(cleaned).select(LOADED.names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Not cached: all steps but the one that stores the rows read a column or two, and cached rows take many times their files' size.
        spark = batch.sparkSession
        notes = [r for r in self._read(spark, "notes", NOTES).collect() if r["drop_id"] is not None or r["batch"] == batch_id]
        if not any(r["batch"] == batch_id for r in notes):
            notes += self._load(batch, batch_id, notes)
        self._free([r["drop_id"] for r in notes if r["batch"] == batch_id and r["drop_id"] is not None], spark)

    def _load(self, batch: DataFrame, batch_id: int, notes: list) -> list:
        spark = batch.sparkSession
        rows = batch.where("trip IS NOT NULL").select("trip.*", F.lit(batch_id).cast("long").alias("batch"))
        self._write(batch.where("drop IS NOT NULL").select("drop.*"), "drops", batch_id)
        self._write(rows.groupBy("drop_id").agg(F.count("*").alias("n")), "arrivals", batch_id)
        done = {r["drop_id"] for r in notes}
        waits = rows.where(~F.col("drop_id").isin(list(done))) if done else rows
        waits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("drop_id", "batch").parquet(f"{self.folder}/waiting")

        holder: dict[str, tuple] = {}  # the last complete drop of each month, in landing order
        for r in notes:
            holder[r["data_month"]] = max(holder.get(r["data_month"], (r["landed_at"], r["drop_id"])), (r["landed_at"], r["drop_id"]))
        before = {drop: ym for ym, (_, drop) in holder.items()}
        status = self.status(spark).collect()
        new = [r for r in status if r["complete"] and r["drop_id"] not in done]
        log.info("incomplete after batch %d: %s", batch_id, sorted(r["drop_id"] for r in status if not r["complete"]))
        for r in new:
            holder[r["data_month"]] = max(holder.get(r["data_month"], (r["landed_at"], r["drop_id"])), (r["landed_at"], r["drop_id"]))
        filling = {drop: ym for ym, (_, drop) in holder.items()}
        fresh = {r["drop_id"]: r["data_month"] for r in new if r["drop_id"] in filling}
        if fresh:
            waiting = self._read(spark, "waiting", WAITING).where(F.col("drop_id").isin(list(fresh)))
            replace_months(self._clean(waiting, fresh), f"{self.folder}/trips", [parse_month(ym) for ym in fresh.values()])
        self._add_late(rows, batch_id, {drop: ym for drop, ym in before.items() if filling.get(drop) == ym})

        noted = [(r["drop_id"], r["data_month"], r["landed_at"], r["drop_id"] in filling) for r in new] or [(None, None, None, None)]
        noted = spark.createDataFrame(noted, NOTES.removeprefix("batch long, "))
        self._write(noted.coalesce(1), "notes", batch_id)
        return noted.withColumn("batch", F.lit(batch_id)).collect()

    def _add_late(self, rows: DataFrame, batch_id: int, filling: dict[int, str]) -> None:
        """Add rows that arrive after their drop was complete to the month that it fills."""
        late = rows.where(F.col("drop_id").isin(list(filling))) if filling else None
        ids = [r["drop_id"] for r in late.select("drop_id").distinct().collect()] if filling else []
        if not ids:
            return
        months = {d: filling[d] for d in ids}
        held = self._read(rows.sparkSession, "trips", LOADED).where(F.col("drop_id").isin(ids) & (F.col("batch") != batch_id))
        month = stored(held.select(LOADED.names).unionByName(self._clean(late, months)), "late-rows")
        replace_months(month, f"{self.folder}/trips", [parse_month(ym) for ym in months.values()])

    def _free(self, drops: list[int], spark: SparkSession) -> None:
        """Leave the places of finished drops empty."""
        for drop in drops:
            nothing = spark.createDataFrame([], WAITING).drop("drop_id")
            nothing.write.mode("overwrite").partitionBy("batch").parquet(f"{self.folder}/waiting/drop_id={drop}")


def start_complete_drops(spark: SparkSession, trips: str, drops: str, manifests: DataFrame, folder: str, files_per_trigger: int = 4, available_now: bool = True) -> StreamingQuery:
    """Start the load over two landing folders, of trip rows with their ``drop_id`` and of rows of the drop list."""
    sink = CompleteDropsSink(manifests, folder)
    sink.prepare(spark)
    read = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", "*.parquet")
    rows = read.schema(TRIPS).parquet(trips).select(F.struct(*PUBLISHER_COLUMNS, "drop_id").alias("trip"))
    listed = read.schema(DROPS).parquet(drops).select(F.struct(*DROPS.names).alias("drop"))
    arriving = rows.unionByName(listed, allowMissingColumns=True).writeStream.foreachBatch(sink)
    arriving = arriving.trigger(availableNow=True) if available_now else arriving.trigger(processingTime="30 seconds")
    return arriving.option("checkpointLocation", f"{sink.folder}/checkpoint").start()


def complete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table that the stream maintains."""
    return spark.read.schema(LOADED).parquet(f"{folder.rstrip('/')}/trips").select(*LOADED_COLUMNS, *PARTITION_COLUMNS)


def incomplete_drops(spark: SparkSession, manifests: DataFrame, folder: str) -> DataFrame:
    """Drops that still wait for rows, for their place in the drop list or for a declared number."""
    return CompleteDropsSink(manifests, folder).status(spark).where("NOT complete").drop("complete")
