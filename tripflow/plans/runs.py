"""Multi-step runs: clean a month, reload it, backfill or ingest drops, build the marts.

A warehouse folder holds three areas, mirroring raw, staging and mart schemas:

* ``processed/yellow`` - cleaned month partitions written by the transform;
* ``raw/yellow_trips`` - the loaded trip table, one partition per month;
* ``raw/taxi_zone_lookup`` - the zone dimension, replaced on every run;
* ``mart/fct_trips`` and ``mart/agg_trips_monthly`` - the fact table and the
  monthly summary, partitioned by month so one month can be merged alone;
* ``state`` - the log of drops that backfills and ingests have handled.

Every write replaces whole months (or whole tables), so any step can be
rerun after a failure and ends in the same state.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import parse_month
from tripflow.operators import audits, models, quality
from tripflow.operators.cleaning import clean_month, is_kept, with_partition_columns
from tripflow.operators.loading import cleaned_drops
from tripflow.schema import (
    FACT_COLUMNS,
    LOADED_COLUMNS,
    LOADED_SCHEMA,
    PARTITION_COLUMNS,
    PUBLISHER_SCHEMA,
    REQUIRED_COLUMNS,
    SUMMARY_KEYS,
    ZONE_COLUMNS,
)
from tripflow.sources.storage import (
    month_dir,
    publish_table,
    publish_view,
    read_partition,
    read_table,
    replace_month,
    replace_months,
)
from tripflow.sources.tables import TripSources, conform, drop_row_counts

log = logging.getLogger(__name__)


class DropError(RuntimeError):
    """A drop cannot be loaded: it has no rows or lacks a required column."""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the trip warehouse under one root."""

    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def processed(self) -> str:
        """Cleaned month partitions written by the transform."""
        return self._path("processed", "yellow")

    @property
    def loaded(self) -> str:
        """The loaded trip table, one partition per month."""
        return self._path("raw", "yellow_trips")

    @property
    def zones(self) -> str:
        """The zone dimension table."""
        return self._path("raw", "taxi_zone_lookup")

    @property
    def quarantine(self) -> str:
        """Rejected raw rows, partitioned by data month."""
        return self._path("raw", "quarantine")

    @property
    def fct(self) -> str:
        """The fact table, partitioned by trip month."""
        return self._path("mart", "fct_trips")

    @property
    def agg(self) -> str:
        """The monthly summary table, partitioned by trip month."""
        return self._path("mart", "agg_trips_monthly")

    @property
    def progress(self) -> str:
        """The log of drops handled by backfills and ingests."""
        return self._path("state", "drop_progress")

    @property
    def models(self) -> str:
        """Saved models."""
        return self._path("models")


@dataclass(frozen=True)
class TransformResult:
    """Which drop a month was cleaned from and how many rows survived."""

    ym: str
    drop_id: int
    raw_rows: int
    kept_rows: int

    @property
    def removed_rows(self) -> int:
        return self.raw_rows - self.kept_rows


# ---------------------------------------------------------------- one month


def latest_drop(src: TripSources, ym: str) -> Row:
    """The month's most recently landed drop (ties: greater drop id)."""
    parse_month(ym)
    rows = (
        src.trip_drops.where(F.col("data_month") == ym)
        .orderBy(F.col("landed_at").desc(), F.col("drop_id").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise DropError(f"no drop has landed for {ym}")
    return rows[0]


def _drop_rows(src: TripSources, drop: Row) -> DataFrame:
    table = src.yellow_raw if drop["layout"] == "current" else src.yellow_raw_legacy
    present = {c.lower() for c in table.columns}
    missing = [c for c in REQUIRED_COLUMNS if c.lower() not in present]
    if missing:
        raise DropError(f"drop {drop['drop_id']} lacks required columns {missing}")
    return conform(table.where(F.col("drop_id") == F.lit(drop["drop_id"])))


def transform_month(spark: SparkSession, src: TripSources, ym: str, wh: Warehouse) -> TransformResult:
    """Clean the month's latest drop and overwrite its processed partition.

    Fails before writing if the drop has no rows or lacks a required column.
    Row counts before and after filtering come from one pass over the drop
    that reads only the columns the rules need.
    """
    y, m = parse_month(ym)
    drop = latest_drop(src, ym)
    raw = _drop_rows(src, drop)
    counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(is_kept(y, m)).alias("kept")).first()
    if counts["raw"] == 0:
        raise DropError(f"drop {drop['drop_id']} for {ym} has no rows")
    replace_month(with_partition_columns(clean_month(raw, y, m)), wh.processed, ym)
    result = TransformResult(ym, drop["drop_id"], int(counts["raw"]), int(counts["kept"]))
    log.info("cleaned %s from drop %s: %d rows in, %d kept, %d removed", ym, result.drop_id, result.raw_rows,
             result.kept_rows, result.removed_rows)
    return result


def reload_month(spark: SparkSession, ym: str, wh: Warehouse) -> tuple[int, int]:
    """Replace the month in the loaded table with its processed partition's files.

    Columns match by name, ignoring case; one that the files lack is NULL.
    Returns (rows loaded, files loaded).
    """
    y, m = parse_month(ym)
    part = read_partition(spark, wh.processed, ym)
    files = part.select(F.col("_metadata.file_path")).distinct().count()
    rows = replace_month(conform(part, LOADED_SCHEMA, keep=tuple(PARTITION_COLUMNS)), wh.loaded, ym)
    log.info("reloaded %s: %d rows from %d files", ym, rows, files)
    return rows, files


def read_loaded(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The loaded trip table with its year and month partition columns."""
    return read_table(spark, wh.loaded).select(*LOADED_COLUMNS, *PARTITION_COLUMNS)


# ---------------------------------------------------------------- many drops

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("data_month", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)


def drop_plan(src: TripSources, landed_after=None, landed_until=None) -> list[Row]:
    """Landed drops in landing order with row counts and whether a later drop supersedes them.

    One aggregation over the raw tables' ``drop_id`` column gives rows per
    drop; the result has one row per landed drop, so it is collected to plan
    the run. Only drops landed up to ``landed_until`` are known to the plan,
    and only those landed after ``landed_after`` are returned.
    """
    counts = drop_row_counts(src)
    drops = src.trip_drops.select("drop_id", "data_month", "landed_at", "layout").join(counts, "drop_id", "left")
    drops = drops.select(
        "drop_id",
        "data_month",
        "landed_at",
        "layout",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
    )
    if landed_until is not None:
        drops = drops.where(F.col("landed_at") <= F.lit(landed_until).cast("timestamp_ntz"))
    rows = drops.orderBy("landed_at", "drop_id").collect()
    last_with_rows: dict[str, int] = {}
    for r in rows:
        if r["raw_rows"] > 0:
            last_with_rows[r["data_month"]] = r["drop_id"]
    plan = []
    for r in rows:
        d = r.asDict()
        d["superseded"] = r["raw_rows"] > 0 and last_with_rows.get(r["data_month"]) != r["drop_id"]
        if landed_after is None or r["landed_at"] > landed_after:
            plan.append(Row(**d))
    return plan


def read_progress(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The latest outcome of every drop that a run has handled (empty when none ran)."""
    try:
        log_rows = spark.read.schema(PROGRESS_SCHEMA).parquet(wh.progress)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    latest = F.max(F.struct("finished_at", *[f for f in PROGRESS_SCHEMA.fieldNames() if f != "finished_at"])).alias("latest")
    return log_rows.groupBy("drop_id").agg(latest).select("latest.*").select(*PROGRESS_SCHEMA.fieldNames())


def pending_drops(
    spark: SparkSession, src: TripSources, wh: Warehouse, since=None, landed_until=None, max_drops: int | None = None
) -> list[Row]:
    """Landed drops that no run has finished, in landing order.

    A drop that failed for lack of rows is tried again. ``superseded`` tells that
    a later drop of the month is loaded already or is in the list too, so a limit
    or a stop never hides a month whose newer drop has yet to come. ``max_drops``
    counts drops with rows only.
    """
    done = {r["drop_id"] for r in read_progress(spark, wh).where("status <> 'failed'").collect()}
    landed = drop_plan(src, landed_until=landed_until)
    pending, with_rows = [], 0
    for r in landed:
        if r["drop_id"] in done or since is not None and r["landed_at"] < since:
            continue
        with_rows += r["raw_rows"] > 0
        if max_drops is not None and with_rows > max_drops:
            break
        pending.append(r)
    known = done | {r["drop_id"] for r in pending}
    last = {r["data_month"]: r["drop_id"] for r in landed if r["raw_rows"] > 0 and r["drop_id"] in known}
    return [Row(**{**r.asDict(), "superseded": r["raw_rows"] > 0 and last[r["data_month"]] != r["drop_id"]}) for r in pending]


def record(spark: SparkSession, wh: Warehouse, entries: list[tuple[Row, str, str | None]]) -> None:
    """Append the outcome of each drop (its plan row, status and reason) to the progress log."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    rows = [(r["drop_id"], r["data_month"], r["landed_at"], status, reason, now) for r, status, reason in entries]
    if rows:
        spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(wh.progress)


#: Raw rows cleaned at once, and per commit unless told otherwise. A stop costs at most these and one more drop, and each cleaning scans the raw tables once.
BATCH_ROWS = 50_000_000

# Rows per task and output file when a batch of months is written.
ROWS_PER_FILE = 500_000


def _month_files(df: DataFrame, batch: list[Row]) -> DataFrame:
    """Spread each month over ``ceil(rows / ROWS_PER_FILE)`` tasks of its own before a partitioned write.

    Without this, every task writes a small file into every month it meets;
    with a single task per month, a large month would land on one executor.
    Tasks are numbered, as hashed months would meet in some tasks and leave
    others idle. The raw row counts of the drop plan bound the cleaned rows, so
    no extra pass is needed.
    """
    months = sorted({y * 12 + m for y, m in (parse_month(r["data_month"]) for r in batch)})
    largest = max((r["raw_rows"] for r in batch), default=0)
    spread = max(1, -(-largest // ROWS_PER_FILE))
    place = F.array_position(F.lit(months), F.col("year") * 12 + F.col("month")) - 1
    return df.repartitionById(len(months) * spread, (place * spread + F.floor(F.rand(seed=1) * spread)).cast("int"))


def only_drops(src: TripSources, ids: list[int]) -> TripSources:
    """The sources cut down to some drops; the literal ids reach the scans of both raw tables."""
    own = F.col("drop_id").isin(ids)
    return replace(src, yellow_raw=src.yellow_raw.where(own), yellow_raw_legacy=src.yellow_raw_legacy.where(own), trip_drops=src.trip_drops.where(own))


def clean_batch(src: TripSources, wh: Warehouse, batch: list[Row]) -> None:
    """Clean a batch of drops into processed partitions, in one pass over the raw tables."""
    own = only_drops(src, [r["drop_id"] for r in batch])
    cleaned = cleaned_drops(own, own.trip_drops)
    replace_months(_month_files(cleaned, batch), wh.processed, {parse_month(r["data_month"]) for r in batch})


def reload_batch(spark: SparkSession, wh: Warehouse, batch: list[Row]) -> int:
    """Replace the months of a cleaned batch in the loaded table with their processed partitions."""
    months = sorted({parse_month(r["data_month"]) for r in batch})
    dirs = [month_dir(wh.processed, y, m) for y, m in months]
    processed = spark.read.option("basePath", wh.processed).option("pathGlobFilter", "*.parquet").parquet(*dirs)
    return replace_months(processed.select(*LOADED_COLUMNS, *PARTITION_COLUMNS), wh.loaded, months)


def load_batch(spark: SparkSession, src: TripSources, wh: Warehouse, batch: list[Row]) -> int:
    """Clean a batch of drops into processed partitions, then reload those months."""
    clean_batch(src, wh, batch)
    return reload_batch(spark, wh, batch)


def _cleaned_together(batch: list[Row], later: list[Row]) -> list[Row]:
    """The drops of a batch and those that follow it, of other months, up to ``BATCH_ROWS`` raw rows."""
    together = list(batch)
    for r in later:
        if sum(b["raw_rows"] for b in together) >= BATCH_ROWS or r["data_month"] in {b["data_month"] for b in together}:
            break
        together.append(r)
    return together


def load_drops(
    spark: SparkSession,
    src: TripSources,
    wh: Warehouse,
    plan: list[Row],
    batch_size: int | None = None,
) -> list[tuple[Row, str, str | None]]:
    """Load planned drops in order; each commit records its drops as done.

    A drop without rows fails and changes nothing. A drop superseded by a later
    landed drop of its month needs no write, and is recorded together with that
    drop. The rest are cleaned and reloaded in batches of ``batch_size`` drops
    or, when None, of as many as make up ``BATCH_ROWS`` raw rows, one commit per batch.
    Small batches are cleaned together up to that many rows, as every cleaning
    reads the raw tables; the loaded table still changes batch by batch.
    """
    due = [r for r in plan if r["raw_rows"] > 0 and not r["superseded"]]
    cleaned: set[int] = set()
    outcomes: list[tuple[Row, str, str | None]] = []
    pending: list[tuple[Row, str, str | None]] = []
    batch: list[Row] = []
    replaced: dict[str, list[tuple[Row, str, str | None]]] = {}

    def commit() -> None:
        if batch:
            if not cleaned.issuperset(r["drop_id"] for r in batch):
                together = _cleaned_together(batch, due[due.index(batch[-1]) + 1 :])
                clean_batch(src, wh, together)
                cleaned.update(r["drop_id"] for r in together)
            reload_batch(spark, wh, batch)
        record(spark, wh, pending)
        outcomes.extend(pending)
        pending.clear()
        batch.clear()

    for r in plan:
        if r["raw_rows"] == 0:
            pending.append((r, "failed", "drop has no rows"))
        elif r["superseded"]:
            replaced.setdefault(r["data_month"], []).append((r, "superseded", "a later drop of the month replaces it"))
        else:
            pending.extend([*replaced.pop(r["data_month"], []), (r, "loaded", None)])
            batch.append(r)
            if len(batch) == batch_size or sum(b["raw_rows"] for b in batch) >= BATCH_ROWS:
                commit()
    for rest in replaced.values():
        pending.extend(rest)
    commit()
    return outcomes


def backfill(
    spark: SparkSession,
    src: TripSources,
    wh: Warehouse,
    batch_size: int | None = None,
    max_drops: int | None = None,
    landed_until=None,
) -> DataFrame:
    """Load every landed drop in landing order, resuming after drops already recorded.

    ``max_drops`` bounds how many pending drops this run handles and
    ``landed_until`` ignores drops landed later. Returns the progress log: one
    row per handled drop with its status and, for failures, the reason.
    """
    load_drops(spark, src, wh, pending_drops(spark, src, wh, landed_until=landed_until, max_drops=max_drops), batch_size=batch_size)
    return read_progress(spark, wh)


def read_mark(spark: SparkSession, wh: Warehouse):
    """The landing time up to which every drop has been handled, or None.

    Follows from the progress log, which backfills and ingests share. There is
    one row per landed drop.
    """
    mark = None
    for r in sorted(read_progress(spark, wh).collect(), key=lambda r: (r["landed_at"], r["drop_id"])):
        if r["status"] == "failed":
            break
        mark = r["landed_at"]
    return mark


def ingest_new_drops(
    spark: SparkSession,
    src: TripSources,
    wh: Warehouse,
    since=None,
    max_drops: int | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Load landed drops that no earlier run has finished, then rebuild the marts and check them.

    Without any earlier run, ``since`` leaves out drops landed up to that time;
    later runs keep to that limit. Each drop commits alone. A drop without rows is
    reported and tried again by the next run. Returns the loaded trip table.
    """
    first = read_progress(spark, wh).agg(F.min("landed_at")).first()[0]
    if since is not None:
        since += dt.timedelta(microseconds=1)
    outcomes = load_drops(spark, src, wh, pending_drops(spark, src, wh, since=since or first, max_drops=max_drops), batch_size=1)
    for r, status, reason in outcomes:
        if status == "failed":
            log.warning("drop %s (%s) skipped: %s", r["drop_id"], r["data_month"], reason)
    if rebuild:
        results = build_models(spark, wh, src.taxi_zones)
        quality.raise_on_failure(results)
    return read_loaded(spark, wh)


# ---------------------------------------------------------------- marts


def seed_zone_lookup(spark: SparkSession, zones: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the zone dimension table with the lookup's rows, unchanged."""
    return publish_table(zones.select(*ZONE_COLUMNS), wh.zones, "taxi_zone_lookup")


def _with_month_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": F.year("trip_month").cast("int"), "month": F.month("trip_month").cast("int")}
    )


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored fact table without its partition columns."""
    return read_table(spark, wh.fct).select(*FACT_COLUMNS)


def read_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored monthly summary, sorted on its keys with NULLs last."""
    cols = [c for c in read_table(spark, wh.agg).columns if c not in PARTITION_COLUMNS]
    return read_table(spark, wh.agg).select(*cols).orderBy(*[F.col(k).asc_nulls_last() for k in SUMMARY_KEYS])


def build_models(spark: SparkSession, wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Publish staging as a view, replace fact and summary tables, and run the ten checks.

    The marts are written whether or not a check fails; the caller decides
    whether failures stop the run. Returns one row per check.
    """
    staged = publish_view(models.stage(read_loaded(spark, wh), zones), "stg_yellow_trips")
    publish_table(_with_month_partitions(models.fact(staged)), wh.fct, partition_by=PARTITION_COLUMNS)
    fct = publish_view(read_fact(spark, wh), "fct_trips")
    publish_table(_with_month_partitions(models.monthly_summary(fct)), wh.agg, partition_by=PARTITION_COLUMNS)
    summary = publish_view(read_summary(spark, wh), "agg_trips_monthly")
    return quality.run_checks(staged, fct, summary)


def monthly_run(spark: SparkSession, src: TripSources, ym: str, wh: Warehouse) -> DataFrame:
    """The whole run for one month: clean, reload, seed zones, rebuild marts, check.

    A drop without rows fails before any write. A failing check raises after
    the marts have been replaced. Returns the monthly summary.
    """
    transform_month(spark, src, ym, wh)
    reload_month(spark, ym, wh)
    zones = seed_zone_lookup(spark, src.taxi_zones, wh)
    quality.raise_on_failure(build_models(spark, wh, zones))
    return read_summary(spark, wh)


def merge_fact_month(spark: SparkSession, wh: Warehouse, zones: DataFrame, ym: str) -> DataFrame:
    """Replace only the month's fact rows with the fact rows of its loaded trips."""
    y, m = parse_month(ym)
    loaded = read_loaded(spark, wh).where((F.col("year") == y) & (F.col("month") == m))
    fresh = _with_month_partitions(models.fact(models.stage(loaded, zones)))
    replace_month(fresh, wh.fct, ym)
    return read_fact(spark, wh)


def refresh_monthly_summary(spark: SparkSession, wh: Warehouse, months: list[str]) -> DataFrame:
    """Recompute the summary rows of the given months from the fact table and merge them."""
    for ym in sorted(set(months)):
        y, m = parse_month(ym)
        fct = read_table(spark, wh.fct).where((F.col("year") == y) & (F.col("month") == m)).select(*FACT_COLUMNS)
        replace_month(_with_month_partitions(models.monthly_summary(fct)), wh.agg, ym)
    return read_summary(spark, wh)


def write_quarantine(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Write every rejected raw row to the quarantine table, partitioned by data month."""
    rejected = audits.quarantine(raw)
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("data_month").parquet(
        wh.quarantine
    )
    return read_quarantine(raw.sparkSession, wh)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The quarantine table, its partition column read back as text."""
    schema = T.StructType(
        [f for f in QUARANTINE_SCHEMA.fields if f.name != "data_month"]
        + [T.StructField("data_month", T.StringType())]
    )
    return spark.read.schema(schema).parquet(wh.quarantine).select(*QUARANTINE_SCHEMA.fieldNames())


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("drop_id", T.LongType()), T.StructField("data_month", T.StringType())]
    + list(PUBLISHER_SCHEMA.fields)
    + [T.StructField("reject_reason", T.StringType())]
)


# Reference SQL (DuckDB) over the model CTEs of
# ``tripflow.operators.loading.TRIP_MODEL_CTES_SQL``: the cleaned rows of the
# most recently landed drop that is its month's latest and has rows.
NEWEST_MONTH_CLEANED_SQL = f"""
SELECT {", ".join(LOADED_COLUMNS)} FROM cleaned
WHERE drop_id = (
  SELECT drop_id FROM (
    SELECT *, row_number() OVER (PARTITION BY data_month ORDER BY landed_at DESC, drop_id DESC) AS age FROM drops
  ) WHERE age = 1 AND drop_id IN (SELECT drop_id FROM drop_counts)
  ORDER BY landed_at DESC, drop_id DESC LIMIT 1
)
"""
