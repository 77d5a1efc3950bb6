"""Loads that start from files or declared counts: landed month files, complete drops, stored partitions."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import parse_month, round2
from tripflow.operators import quality
from tripflow.operators.cleaning import clean_month, is_kept, with_partition_columns
from tripflow.operators.loading import cleaned_drops
from tripflow.plans import runs
from tripflow.schema import LOADED_COLUMNS, LOADED_SCHEMA, PARTITION_COLUMNS, REQUIRED_COLUMNS
from tripflow.sources.storage import clear_months, month_dir, read_drop_file, read_table, replace_months
from tripflow.sources.tables import TripSources, conform, drop_row_counts, latest_drops

log = logging.getLogger(__name__)


def _matches(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """The distinct parts that match ``pattern`` in the paths of the Parquet files under a folder; lists, but opens none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    parts = F.regexp_extract_all("path", F.lit(pattern), F.lit(0))
    found = files.select(F.explode(parts).alias("part")).distinct().collect()
    return sorted(r["part"] for r in found)


def landed_months(spark: SparkSession, landing_root: str) -> list[str]:
    """The months whose publisher file lies in the landing folder."""
    names = _matches(spark, landing_root, r"yellow_tripdata_\d{4}-\d{2}\.parquet")
    return [name.removeprefix("yellow_tripdata_").removesuffix(".parquet") for name in names]


def run_landed_files(
    spark: SparkSession, landing_root: str, zones: DataFrame, wh: runs.Warehouse, months: list[str] | None = None
) -> DataFrame:
    """Clean and load the landed month files, then rebuild and check the marts.

    ``months`` defaults to every file in the folder. Fails before any write if a
    requested file is missing, has no rows or lacks a required column. Returns
    rows read, kept and removed and the kept revenue of each file.
    """
    months = sorted(set(landed_months(spark, landing_root) if months is None else months))
    if not months:
        raise runs.DropError("no month file has landed")
    parts = []
    for ym in months:
        y, m = parse_month(ym)
        rows = read_drop_file(spark, landing_root, ym)
        present = {c.lower() for c in rows.columns}
        missing = [c for c in REQUIRED_COLUMNS if c.lower() not in present]
        if missing:
            raise runs.DropError(f"the file of {ym} lacks required columns {missing}")
        month = {"data_month": F.lit(ym), "drop_year": F.lit(y), "drop_month": F.lit(m)}
        parts.append(conform(rows, keep=()).withColumns(month))
    raw = reduce(DataFrame.unionByName, parts)

    kept = is_kept(F.col("drop_year"), F.col("drop_month"))
    counts = raw.groupBy("data_month").agg(
        F.count("*").alias("rows_read"), F.count_if(kept).alias("rows_kept"), round2(F.sum(F.when(kept, F.col("total_amount")))).alias("revenue")
    )
    counts = counts.collect()  # one row for each file
    empty = sorted(set(months) - {r["data_month"] for r in counts})
    if empty:
        raise runs.DropError(f"the files of {empty} have no rows")

    partitions = [parse_month(ym) for ym in months]
    replace_months(with_partition_columns(clean_month(raw, "drop_year", "drop_month")), wh.processed, partitions)
    processed = read_table(spark, wh.processed).where(F.concat_ws("-", "year", "month").isin([f"{y}-{m}" for y, m in partitions]))
    replace_months(processed.select(*LOADED_COLUMNS, *PARTITION_COLUMNS), wh.loaded, partitions)
    quality.raise_on_failure(runs.build_models(spark, wh, runs.seed_zone_lookup(spark, zones, wh)))
    report = spark.createDataFrame(counts, "data_month string, rows_read long, rows_kept long, revenue double")
    return report.select(
        F.format_string("yellow_tripdata_%s.parquet", "data_month").alias("source_file"),
        "data_month",
        "rows_read",
        "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
        "revenue",
    )


def drop_completeness(src: TripSources, manifests: DataFrame) -> DataFrame:
    """Per landed drop: rows that its publisher declared, rows that arrived, and whether that is all of them.

    A drop without a manifest line, or with one that gives no number, declares
    nothing and is never complete.
    """
    declared = manifests.groupBy("drop_id").agg(
        F.when(F.count("*") == F.count("declared_rows"), F.sum("declared_rows")).alias("declared_rows")
    )
    found = src.trip_drops.join(declared, "drop_id", "left").join(drop_row_counts(src), "drop_id", "left")
    arrived = F.coalesce("raw_rows", F.lit(0))
    complete = F.coalesce((arrived > 0) & (arrived >= F.col("declared_rows")), F.lit(False))
    return found.select("drop_id", "data_month", "landed_at", "layout", "declared_rows", arrived.alias("raw_rows"), complete.alias("complete"))


def load_verified_drops(spark: SparkSession, src: TripSources, manifests: DataFrame, wh: runs.Warehouse) -> DataFrame:
    """Bring every month to its last complete drop, and report what each drop declared, sent and holds.

    An incomplete drop is held back and changes nothing; a later run loads it
    once its rows have arrived. The progress log tells which drop, with how many
    raw rows, a month holds already, so a repeated run writes nothing.
    """
    drops = drop_completeness(src, manifests).orderBy("landed_at", "drop_id").collect()  # one row for each drop
    last = {r["data_month"]: r for r in drops if r["complete"]}
    history = runs.read_progress(spark, wh).orderBy("finished_at").collect()
    holds = {r["data_month"]: (r["drop_id"], r["reason"]) for r in history if r["status"] == "loaded"}
    due = [r for ym, r in last.items() if holds.get(ym) != (r["drop_id"], f"{r['raw_rows']} rows arrived")]
    batch: list[Row] = []
    for r in due:
        batch.append(r)
        if r is due[-1] or sum(b["raw_rows"] for b in batch) >= runs.BATCH_ROWS:
            runs.load_batch(spark, src, wh, batch)
            runs.record(spark, wh, [(b, "loaded", f"{b['raw_rows']} rows arrived") for b in batch])
            batch = []
    stale = [ym for ym in holds if ym not in last]
    if stale:
        clear_months(spark, wh.loaded, [parse_month(ym) for ym in stale], runs.read_loaded(spark, wh))
    held = [(r, "failed", f"{r['raw_rows']} rows arrived of {r['declared_rows'] or 'an unknown number'}") for r in drops if not r["complete"]]
    for r, _, reason in held:
        log.warning("drop %s (%s) held back: %s", r["drop_id"], r["data_month"], reason)
    known = {(r["drop_id"], r["status"], r["reason"]) for r in history}
    runs.record(spark, wh, [h for h in held if (h[0]["drop_id"], *h[1:]) not in known])

    rows = {}
    if last:
        table = runs.read_loaded(spark, wh).groupBy(*PARTITION_COLUMNS).count()
        rows = {(r["year"], r["month"]): r["count"] for r in table.collect()}  # one row for each month
    report = []
    for r in drops:
        loaded = last.get(r["data_month"]) == r
        count = rows.get(parse_month(r["data_month"]), 0) if loaded else 0
        report.append((r["drop_id"], r["data_month"], r["declared_rows"], r["raw_rows"], r["complete"], loaded, count))
    columns = "drop_id long, data_month string, declared_rows long, arrived_rows long, complete boolean, is_loaded boolean, loaded_rows long"
    return spark.createDataFrame(report, columns)


def restore_trip_table(spark: SparkSession, partitions_root: str, wh: runs.Warehouse) -> DataFrame:
    """Rebuild the loaded trip table from month partitions whose columns may be spelled, ordered or missing differently.

    Columns match by name whatever their case; a column that a partition lacks
    is NULL in its rows, and unknown ones are left out. Each month is replaced as
    a whole, so a second run changes nothing.
    """
    months = []
    for part in _matches(spark, partitions_root, r"year=\d+/month=\d+"):
        y, m = (int(x.split("=")[1]) for x in part.split("/"))
        rows = spark.read.option("pathGlobFilter", "*.parquet").parquet(month_dir(partitions_root, y, m))
        rows = conform(rows, LOADED_SCHEMA, keep=())
        months.append(((y, m), rows.withColumns({"year": F.lit(y).cast("int"), "month": F.lit(m).cast("int")})))
    if not months:
        raise runs.DropError("no month partition to restore")
    replace_months(reduce(DataFrame.unionByName, [rows for _, rows in months]), wh.loaded, [ym for ym, _ in months])
    restored = runs.read_loaded(spark, wh)
    sizes = restored.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows"), F.count_distinct("_metadata.file_path").alias("files"))
    for r in sizes.orderBy(*PARTITION_COLUMNS).collect():
        log.info("restored %d-%02d: %d rows in %d files", r["year"], r["month"], r["rows"], r["files"])
    return restored


def compare_with_drops(src: TripSources, found: DataFrame) -> DataFrame:
    """Per month of pickup: rows of ``found``, rows that it lacks and rows that it has too many against the latest drops.

    Every copy of a repeated row counts. Rows compare on all columns, NULL with
    NULL and NaN with NaN. Equal rows are summed before they are sent.
    """
    columns = [*LOADED_COLUMNS, *PARTITION_COLUMNS]
    both = found.select(*columns, F.lit(1).alias("held"), F.lit(0).alias("due")).unionByName(
        cleaned_drops(src, latest_drops(src)).select(*columns, F.lit(0).alias("held"), F.lit(1).alias("due"))
    )
    rows = both.groupBy(*columns).agg(F.sum("held").alias("held"), F.sum("due").alias("due"))
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("held").alias("rows_found"),
        F.sum(F.greatest(F.col("due") - F.col("held"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("held") - F.col("due"), F.lit(0))).alias("surplus_rows"),
    )


def repair_trip_table(spark: SparkSession, src: TripSources, wh: runs.Warehouse) -> DataFrame:
    """Find months of the stored trip table that differ from their latest drops, and reload only those.

    A damaged month is replaced as a whole; the files of the others stay as they
    are. Returns one row for each month that has a drop with rows.
    """
    drops = latest_drops(src).join(drop_row_counts(src), "drop_id").orderBy("data_month").collect()  # one row for each month
    before = {(r["year"], r["month"]): r for r in compare_with_drops(src, runs.read_loaded(spark, wh)).collect()}
    state = {r["data_month"]: before.get(parse_month(r["data_month"])) for r in drops}
    damaged = [r for r in drops if (s := state[r["data_month"]]) and (s["missing_rows"] or s["surplus_rows"])]
    batch: list[Row] = []
    for r in damaged:
        batch.append(r)
        if r is damaged[-1] or sum(b["raw_rows"] for b in batch) >= runs.BATCH_ROWS:
            runs.load_batch(spark, src, wh, batch)
            batch = []
    table = runs.read_loaded(spark, wh).groupBy(*PARTITION_COLUMNS).count()
    after = {(r["year"], r["month"]): r["count"] for r in table.collect()}
    report = []
    for r in drops:
        s = state[r["data_month"]]
        found = (s["rows_found"], s["missing_rows"], s["surplus_rows"]) if s else (0, 0, 0)
        report.append((r["data_month"], *found, r in damaged, after.get(parse_month(r["data_month"]), 0)))
    return spark.createDataFrame(report, "data_month string, rows_found long, missing_rows long, surplus_rows long, reloaded boolean, rows_after long")
