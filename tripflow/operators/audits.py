"""Audits of landed drops, the loaded table and the zone lookup.

Drop audits run over the conformed raw rows of every drop (superseded ones
included). Each is one aggregation keyed by drop (plus a rule, record or
column), so map-side partial aggregation absorbs hot drops, hot zones and
large groups of identical records before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import month_index, month_of_text, month_start
from tripflow.operators.cleaning import is_kept, reject_reason
from tripflow.schema import PUBLISHER_COLUMNS, PUBLISHER_FIELDS, PUBLISHER_SCHEMA, REQUIRED_COLUMNS
from tripflow.sources.tables import broadcast_checked, drop_catalog


def judged_records(raw: DataFrame) -> DataFrame:
    """Raw rows of :func:`raw_records` with ``reject_reason`` (NULL when kept)."""
    return raw.withColumn("reject_reason", reject_reason("drop_year", "drop_month"))


def drop_counts(raw: DataFrame) -> DataFrame:
    """Per drop id with rows: raw rows and rows the cleaning keeps for the drop's month."""
    return raw.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_kept("drop_year", "drop_month")).cast("bigint").alias("kept_rows"),
    )


def clean_audit(raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Per listed drop: raw rows, kept rows and removed rows (zeros for a drop without rows)."""
    counts = drop_counts(raw)
    out = drops.select("drop_id", "data_month").join(counts, "drop_id", "left")
    out = out.select(
        "drop_id",
        "data_month",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
    )
    return out.withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning removes, with the first rule it fails."""
    return (
        judged_records(raw)
        .where(F.col("reject_reason").isNotNull())
        .select("drop_id", "data_month", *PUBLISHER_COLUMNS, "reject_reason")
    )


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """Removed rows per drop and first failing rule, with their share of the drop's rows.

    One aggregation counts rows per drop and reason (kept rows under a NULL
    reason); the drop totals are a window over those few rows.
    """
    per_reason = judged_records(raw).groupBy("drop_id", "data_month", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    total = F.sum("rejected_rows").over(Window.partitionBy("drop_id"))
    return (
        per_reason.withColumn("share", F.col("rejected_rows") / total)
        .where(F.col("reject_reason").isNotNull())
        .select("drop_id", "data_month", "reject_reason", "rejected_rows", "share")
    )


# Raw rows per task while whole records are compared. A task keeps its distinct records in memory, and nearly all are distinct.
ROWS_PER_TASK = 500_000

# Columns that place a record. Those with decimals are left out, as grouping takes 0.0 and -0.0 for equal.
PLACING_COLUMNS = ["drop_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "payment_type"]


def spread_records(raw: DataFrame) -> DataFrame:
    """``raw`` in tasks of about ``ROWS_PER_TASK`` rows, however large its files are, with all copies of a record in one task."""
    return raw.repartition(max(1, -(-raw.count() // ROWS_PER_TASK)), *PLACING_COLUMNS)


def record_counts(raw: DataFrame, extra: tuple[str, ...] = ("drop_id",)) -> DataFrame:
    """Copies of each distinct record (all 19 publisher columns plus ``extra``).

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return raw.groupBy(*extra, *PUBLISHER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Per drop with rows: raw rows, distinct records, repeated records and extra copies."""
    recs = record_counts(spread_records(raw), ("drop_id", "data_month"))
    out = recs.groupBy("drop_id", "data_month").agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated_records"),
    )
    return out.withColumn("extra_copies", F.col("raw_rows") - F.col("distinct_records"))


VOID_MATCH_KEYS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def void_pairs(raw: DataFrame) -> DataFrame:
    """Per drop with rows: voids (negative fare and total), how many match an original, and their revenue.

    Voids are about one percent of rows, so originals are first narrowed to
    those sharing a void's match keys (a semi-join the optimizer can serve
    with a runtime filter), then reduced to distinct keys; a void then joins
    at most one key row, and large groups of identical originals cost one row.
    """
    keys = ["drop_id", *VOID_MATCH_KEYS, "fare_amount", "total_amount"]
    voids = raw.where((F.col("fare_amount") < 0) & (F.col("total_amount") < 0)).select(
        "drop_id",
        *VOID_MATCH_KEYS,
        (-F.col("fare_amount")).alias("fare_amount"),
        (-F.col("total_amount")).alias("total_amount"),
    )
    originals = (
        raw.where(F.col("fare_amount") > 0)
        .where(F.col("total_amount").isNotNull())
        .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in VOID_MATCH_KEYS]))
        .select(*keys)
        .join(voids.select(*keys), keys, "left_semi")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    matched = voids.join(originals, keys, "left")
    per_drop = matched.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("void_rows"),
        F.count_if(F.col("_matched")).cast("bigint").alias("matched_voids"),
        F.sum(F.when(F.col("_matched"), F.col("total_amount").cast("decimal(28,10)"))).cast("double").alias("_revenue"),
    )
    drops_with_rows = raw.groupBy("drop_id", "data_month").agg(F.count(F.lit(1)).alias("_n"))
    out = drops_with_rows.join(per_drop, "drop_id", "left").select(
        "drop_id",
        "data_month",
        F.coalesce("void_rows", F.lit(0)).cast("bigint").alias("void_rows"),
        F.coalesce("matched_voids", F.lit(0)).cast("bigint").alias("matched_voids"),
        F.coalesce("_revenue", F.lit(0.0)).alias("voided_revenue"),
    )
    return out.select(
        "drop_id",
        "data_month",
        "void_rows",
        "matched_voids",
        (F.col("void_rows") - F.col("matched_voids")).alias("unmatched_voids"),
        "voided_revenue",
    )


def stray_month_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup month differs from their drop's month, by drop and pickup month."""
    pm = month_start("tpep_pickup_datetime")
    dy, dm = month_of_text("data_month")
    rows = raw.where(F.col("tpep_pickup_datetime").isNotNull()).withColumn("pickup_month", pm)
    rows = rows.where(month_index("pickup_month") != dy * 12 + dm)
    out = rows.groupBy("drop_id", "data_month", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("months_off", (month_index("pickup_month") - (dy * 12 + dm)).cast("int"))


def unmatched_zone_ids(loaded: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by loaded trips with no lookup row, per pickup or dropoff role."""
    ids = broadcast_checked(zones.select(F.col("LocationID").alias("location_id")))
    parts = []
    for role, col in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        counts = loaded.groupBy(F.col(col).alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
        parts.append(counts.join(ids, "location_id", "left_anti").select(F.lit(role).alias("role"), "location_id", "trips"))
    return parts[0].unionByName(parts[1])


NUMERIC_PUBLISHER_COLUMNS = [n for n, t in PUBLISHER_FIELDS if isinstance(t, (T.LongType, T.DoubleType))]


def drop_column_profile(raw: DataFrame) -> DataFrame:
    """Per drop and numeric publisher column: rows, NULLs, NaNs, negatives, min and max.

    One pass computes every measure of every column per drop; the wide result
    (one row per drop) is then unpivoted into one row per column.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_PUBLISHER_COLUMNS:
        v = F.col(c)
        is_double = isinstance(PUBLISHER_SCHEMA[c].dataType, T.DoubleType)
        nan = F.isnan(v) if is_double else F.lit(False)
        finite = F.when(v.isNotNull() & ~nan, v.cast("double"))
        measures += [
            F.count_if(v.isNull()).cast("bigint").alias(f"{c}__null"),
            F.count_if(v.isNotNull() & nan).cast("bigint").alias(f"{c}__nan"),
            F.count_if(v < 0).cast("bigint").alias(f"{c}__neg"),
            F.min(finite).alias(f"{c}__min"),
            F.max(finite).alias(f"{c}__max"),
        ]
    wide = raw.groupBy("drop_id").agg(*measures)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_count"),
                    F.col(f"{c}__nan").alias("nan_count"),
                    F.col(f"{c}__neg").alias("negative_count"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                )
                for c in NUMERIC_PUBLISHER_COLUMNS
            ]
        )
    ).alias("p")
    return wide.select("drop_id", "rows", stacked).select(
        "drop_id", "p.column_name", "rows", "p.null_count", "p.nan_count", "p.negative_count", "p.min_value", "p.max_value"
    )


def layout_findings(layout: str, schema: T.StructType) -> dict:
    """Schema findings of one layout's table against the publisher layout (metadata only)."""
    target = {f.name: f.dataType for f in PUBLISHER_SCHEMA.fields}
    lower_target = {n.lower(): n for n in target}
    cols = [f for f in schema.fields if f.name != "drop_id"]
    lower_names = {f.name.lower() for f in cols}
    missing = sorted(r for r in REQUIRED_COLUMNS if r.lower() not in lower_names)
    renamed = sorted(f.name for f in cols if f.name not in target and f.name.lower() in lower_target)
    retyped = sorted(
        f.name for f in cols if f.name.lower() in lower_target and target[lower_target[f.name.lower()]] != f.dataType
    )
    unknown = sorted(f.name for f in cols if f.name.lower() not in lower_target)
    return {
        "layout": layout,
        "missing_required": missing,
        "renamed_columns": renamed,
        "retyped_columns": retyped,
        "unknown_columns": unknown,
    }


FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("layout", T.StringType()),
        T.StructField("missing_required", T.ArrayType(T.StringType())),
        T.StructField("renamed_columns", T.ArrayType(T.StringType())),
        T.StructField("retyped_columns", T.ArrayType(T.StringType())),
        T.StructField("unknown_columns", T.ArrayType(T.StringType())),
    ]
)


def validate_drop_schema(spark, drops: DataFrame, layouts: dict[str, DataFrame], row_counts: DataFrame) -> DataFrame:
    """Per listed drop: rows present, and its layout's missing, renamed, retyped and unknown columns."""
    findings = spark.createDataFrame([layout_findings(k, v.schema) for k, v in layouts.items()], FINDINGS_SCHEMA)
    out = drops.select("drop_id", "data_month", "layout").join(F.broadcast(findings), "layout", "left")
    out = out.join(row_counts.select("drop_id", F.lit(True).alias("_has")), "drop_id", "left")
    out = out.withColumn("has_rows", F.coalesce("_has", F.lit(False)))
    empty = F.array().cast("array<string>")
    for c in ("missing_required", "renamed_columns", "retyped_columns", "unknown_columns"):
        out = out.withColumn(c, F.coalesce(F.col(c), empty))
    out = out.withColumn("passed", F.col("has_rows") & (F.size("missing_required") == 0))
    return out.select(
        "drop_id",
        "data_month",
        "layout",
        "has_rows",
        "missing_required",
        "renamed_columns",
        "retyped_columns",
        "unknown_columns",
        "passed",
    )


def drop_version_history(drops: DataFrame, counts: DataFrame) -> DataFrame:
    """Per drop: version within its month, validity interval and raw and cleaned row counts."""
    w = Window.partitionBy("data_month").orderBy("landed_at", "drop_id")
    out = drops.select("drop_id", "data_month", "landed_at").withColumns(
        {"version": F.row_number().over(w).cast("int"), "valid_to": F.lead("landed_at").over(w)}
    )
    out = out.join(counts, "drop_id", "left")
    return out.select(
        "drop_id",
        "data_month",
        "version",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
    )


def drop_revision_diff(raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Records a republished drop added or withdrew against the drop landed just before it.

    Each side's rows are counted per record with a sign (+ for the later drop,
    - for the previous one) and summed in one aggregation; a non-zero sum is a
    changed record. No join on the 19 columns is needed, and NULLs and NaNs
    group as equal values.
    """
    w = Window.partitionBy("data_month").orderBy("landed_at", "drop_id")
    pairs = (
        drops.select("drop_id", "data_month", "landed_at")
        .withColumn("previous_drop_id", F.lag("drop_id").over(w))
        .where(F.col("previous_drop_id").isNotNull())
        .select("drop_id", "previous_drop_id", "data_month")
    )
    pairs = broadcast_checked(pairs)
    later = raw.drop("data_month").join(pairs, "drop_id").withColumn("_sign", F.lit(1))
    earlier = (
        raw.drop("data_month")
        .withColumnRenamed("drop_id", "previous_drop_id")
        .join(pairs, "previous_drop_id")
        .withColumn("_sign", F.lit(-1))
    )
    cols = ["drop_id", "previous_drop_id", "data_month", *PUBLISHER_COLUMNS]
    both = later.select(*cols, "_sign").unionByName(earlier.select(*cols, "_sign"))
    diff = both.groupBy(*cols).agg(F.sum("_sign").alias("_delta")).where(F.col("_delta") != 0)
    return diff.select(
        "drop_id",
        "previous_drop_id",
        "data_month",
        F.when(F.col("_delta") > 0, F.lit("added")).otherwise(F.lit("withdrawn")).alias("change"),
        F.abs("_delta").cast("bigint").alias("copies"),
        *PUBLISHER_COLUMNS,
    )


def staging_filter_audit(loaded: DataFrame) -> DataFrame:
    """Per loaded month: rows, rows failing the duration rule, then the cost rule, and rows staged."""
    d = F.col("trip_duration_minutes")
    bad_duration = ~((d > 0) & (d < 480))
    bad_cost = ~bad_duration & (F.col("cost_per_mile").isNull() | (F.col("cost_per_mile") >= 100))
    out = loaded.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(bad_duration).cast("bigint").alias("bad_duration"),
        F.count_if(bad_cost).cast("bigint").alias("bad_cost"),
    )
    return out.withColumn("staged_rows", F.col("loaded_rows") - F.col("bad_duration") - F.col("bad_cost"))


def load_audit(table: DataFrame) -> DataFrame:
    """Per month of a stored trip table: rows, and data files in the month's partition."""
    return table.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files_loaded"),
    )


def zone_lookup_audit(zones: DataFrame) -> DataFrame:
    """Lookup entries whose borough or name makes zone joins or name grouping misleading."""
    shared = Window.partitionBy("Zone")
    z = zones.withColumn(
        "shared_with",
        F.when(F.col("Zone").isNull(), F.lit(0)).otherwise(F.count(F.lit(1)).over(shared) - 1).cast("int"),
    )
    issues = F.array(
        F.when(F.col("Borough").isNull(), F.lit("null_borough")),
        F.when(F.col("Borough") == "Unknown", F.lit("unknown_borough")),
        F.when(F.col("Zone").isNull(), F.lit("null_zone")),
        F.when(F.col("Zone") != F.trim(F.col("Zone")), F.lit("padded_name")),
        F.when(F.col("shared_with") > 0, F.lit("shared_name")),
        F.when(F.col("Zone").rlike("[^\\x00-\\x7F]"), F.lit("non_ascii")),
        F.when(F.length("Zone") > 60, F.lit("long_name")),
    )
    z = z.withColumn("issues", F.array_sort(F.filter(issues, lambda x: x.isNotNull())))
    return z.where(F.size("issues") > 0).select("LocationID", "Borough", "Zone", "issues", "shared_with")


def conform_legacy(legacy_conformed: DataFrame, drops: DataFrame) -> DataFrame:
    """Older-layout rows in the current 19-column layout, with drop id and the drop's month."""
    cat = broadcast_checked(drop_catalog(drops).select("drop_id", "data_month"))
    return legacy_conformed.join(cat, "drop_id", "left").select(*PUBLISHER_COLUMNS, "drop_id", "data_month")


def revision_impact(cleaned: DataFrame, drops: DataFrame) -> DataFrame:
    """For each republished drop: cleaned rows and revenue against the drop it supersedes.

    Revenue sums cents exactly (decimal) so deltas carry no rounding noise.
    """
    w = Window.partitionBy("data_month").orderBy("landed_at", "drop_id")
    pairs = (
        drops.select("drop_id", "data_month", "landed_at")
        .withColumn("previous_drop_id", F.lag("drop_id").over(w))
        .where(F.col("previous_drop_id").isNotNull())
        .select("drop_id", "previous_drop_id", "data_month")
    )
    per_drop = cleaned.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("total_amount").cast("decimal(28,10)")).alias("revenue")
    )
    prev = per_drop.select(
        F.col("drop_id").alias("previous_drop_id"),
        F.col("rows").alias("previous_rows"),
        F.col("revenue").alias("previous_revenue"),
    )
    out = broadcast_checked(pairs).join(per_drop, "drop_id", "left").join(prev, "previous_drop_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    prev_rows = F.coalesce("previous_rows", F.lit(0)).cast("bigint")
    revenue = F.coalesce("revenue", F.lit(0)).cast("double")
    prev_revenue = F.coalesce("previous_revenue", F.lit(0)).cast("double")
    return out.select(
        "drop_id",
        "previous_drop_id",
        "data_month",
        rows.alias("clean_rows"),
        prev_rows.alias("previous_clean_rows"),
        (rows - prev_rows).alias("rows_change"),
        revenue.alias("clean_revenue"),
        prev_revenue.alias("previous_clean_revenue"),
        (F.coalesce("revenue", F.lit(0)) - F.coalesce("previous_revenue", F.lit(0))).cast("double").alias("revenue_change"),
    )


# Reference SQL (DuckDB) for the audits, as SELECTs over the model CTEs of
# ``tripflow.operators.loading.TRIP_MODEL_CTES_SQL``.
_PUB = ", ".join(PUBLISHER_COLUMNS)

CLEAN_AUDIT_SQL = """
SELECT d.drop_id, d.data_month, coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.kept_rows, 0) AS kept_rows,
       coalesce(c.raw_rows, 0) - coalesce(c.kept_rows, 0) AS removed_rows
FROM drops d LEFT JOIN drop_counts c ON d.drop_id = c.drop_id
"""

QUARANTINE_SQL = f"""
SELECT drop_id, data_month, {_PUB}, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

REJECTION_REASONS_SQL = """
SELECT j.drop_id, j.data_month, j.reject_reason, count(*) AS rejected_rows, count(*) / max(c.raw_rows) AS share
FROM judged j JOIN drop_counts c ON j.drop_id = c.drop_id
WHERE j.reject_reason IS NOT NULL GROUP BY 1, 2, 3
"""

DUPLICATE_RECORDS_SQL = f"""
SELECT drop_id, data_month, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS distinct_records,
       count(*) FILTER (WHERE copies > 1) AS repeated_records, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT drop_id, data_month, count(*) AS copies FROM raw GROUP BY drop_id, data_month, {_PUB})
GROUP BY 1, 2
"""

VOID_PAIRS_SQL = """
SELECT d.drop_id, d.data_month, coalesce(v.void_rows, 0) AS void_rows, coalesce(v.matched, 0) AS matched_voids,
       coalesce(v.void_rows, 0) - coalesce(v.matched, 0) AS unmatched_voids, coalesce(v.rev, 0.0) AS voided_revenue
FROM (SELECT DISTINCT drop_id, data_month FROM raw) d
LEFT JOIN (
  SELECT drop_id, count(*) AS void_rows, count(*) FILTER (WHERE m) AS matched,
         CAST(sum(-CAST(total_amount AS DECIMAL(18, 2))) FILTER (WHERE m) AS DOUBLE) AS rev
  FROM (
    SELECT v.drop_id, v.total_amount, EXISTS (
      SELECT 1 FROM raw o
      WHERE o.drop_id = v.drop_id AND o.fare_amount > 0 AND o.VendorID = v.VendorID
        AND o.tpep_pickup_datetime = v.tpep_pickup_datetime AND o.tpep_dropoff_datetime = v.tpep_dropoff_datetime
        AND o.PULocationID = v.PULocationID AND o.DOLocationID = v.DOLocationID
        AND o.trip_distance = v.trip_distance AND o.fare_amount = -v.fare_amount AND o.total_amount = -v.total_amount
    ) AS m
    FROM raw v WHERE v.fare_amount < 0 AND v.total_amount < 0
  ) GROUP BY drop_id
) v ON d.drop_id = v.drop_id
"""

STRAY_MONTH_ROWS_SQL = """
SELECT drop_id, data_month, pickup_month, count(*) AS rows,
       CAST(year(pickup_month) * 12 + month(pickup_month) - (drop_year * 12 + drop_month) AS INTEGER) AS months_off
FROM (SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS pickup_month FROM raw
      WHERE tpep_pickup_datetime IS NOT NULL)
WHERE pickup_month <> month_lo
GROUP BY drop_id, data_month, pickup_month, drop_year, drop_month
"""

UNMATCHED_ZONE_IDS_SQL = """
SELECT 'pickup' AS role, pu_location_id AS location_id, count(*) AS trips FROM loaded
WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
UNION ALL
SELECT 'dropoff', do_location_id, count(*) FROM loaded
WHERE do_location_id IS NULL OR do_location_id NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
"""


def _profile_sql(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    nan = f"isnan({v})" if isinstance(PUBLISHER_SCHEMA[c].dataType, T.DoubleType) else "false"
    return (
        f"SELECT drop_id, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {nan}) AS nan_count, "
        f"count(*) FILTER (WHERE {c} < 0) AS negative_count, "
        f"min(CASE WHEN NOT {nan} THEN {v} END) AS min_value, max(CASE WHEN NOT {nan} THEN {v} END) AS max_value "
        f"FROM raw GROUP BY drop_id"
    )


DROP_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in NUMERIC_PUBLISHER_COLUMNS)

DROP_VERSION_HISTORY_SQL = """
SELECT d.drop_id, d.data_month,
       CAST(row_number() OVER w AS INTEGER) AS version, d.landed_at AS valid_from,
       lead(d.landed_at) OVER w AS valid_to, lead(d.landed_at) OVER w IS NULL AS is_current,
       coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.kept_rows, 0) AS clean_rows
FROM drops d LEFT JOIN drop_counts c ON d.drop_id = c.drop_id
WINDOW w AS (PARTITION BY d.data_month ORDER BY d.landed_at, d.drop_id)
"""

DROP_REVISION_DIFF_SQL = f"""
SELECT drop_id, previous_drop_id, data_month,
       CASE WHEN sum(s) > 0 THEN 'added' ELSE 'withdrawn' END AS change, CAST(abs(sum(s)) AS BIGINT) AS copies, {_PUB}
FROM (
  SELECT p.drop_id, p.previous_drop_id, p.data_month, {", ".join("r." + c for c in PUBLISHER_COLUMNS)}, 1 AS s
  FROM (SELECT drop_id, data_month,
               lag(drop_id) OVER (PARTITION BY data_month ORDER BY landed_at, drop_id) AS previous_drop_id
        FROM drops) p JOIN raw r ON r.drop_id = p.drop_id
  WHERE p.previous_drop_id IS NOT NULL
  UNION ALL
  SELECT p.drop_id, p.previous_drop_id, p.data_month, {", ".join("r." + c for c in PUBLISHER_COLUMNS)}, -1
  FROM (SELECT drop_id, data_month,
               lag(drop_id) OVER (PARTITION BY data_month ORDER BY landed_at, drop_id) AS previous_drop_id
        FROM drops) p JOIN raw r ON r.drop_id = p.previous_drop_id
  WHERE p.previous_drop_id IS NOT NULL
)
GROUP BY drop_id, previous_drop_id, data_month, {_PUB}
HAVING sum(s) <> 0
"""

STAGING_FILTER_AUDIT_SQL = """
SELECT year, month, count(*) AS loaded_rows,
       count(*) FILTER (WHERE NOT (trip_duration_minutes > 0 AND trip_duration_minutes < 480)) AS bad_duration,
       count(*) FILTER (WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 480
                          AND (cost_per_mile IS NULL OR cost_per_mile >= 100)) AS bad_cost,
       count(*) FILTER (WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 480
                          AND cost_per_mile < 100) AS staged_rows
FROM loaded GROUP BY 1, 2
"""

ZONE_LOOKUP_AUDIT_SQL = """
SELECT LocationID, Borough, Zone, issues, shared_with FROM (
  SELECT LocationID, Borough, Zone, shared_with,
         list_sort(list_filter([
           CASE WHEN Borough IS NULL THEN 'null_borough' END,
           CASE WHEN Borough = 'Unknown' THEN 'unknown_borough' END,
           CASE WHEN Zone IS NULL THEN 'null_zone' END,
           CASE WHEN Zone <> trim(Zone) THEN 'padded_name' END,
           CASE WHEN shared_with > 0 THEN 'shared_name' END,
           CASE WHEN regexp_matches(Zone, '[^\\x00-\\x7F]') THEN 'non_ascii' END,
           CASE WHEN length(Zone) > 60 THEN 'long_name' END
         ], lambda x: x IS NOT NULL)) AS issues
  FROM (SELECT *, CAST(CASE WHEN Zone IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY Zone) - 1 END AS INTEGER)
                    AS shared_with FROM taxi_zones)
) WHERE len(issues) > 0
"""

CONFORM_LEGACY_SQL = """
SELECT l.VendorID, l.tpep_pickup_datetime, l.tpep_dropoff_datetime, CAST(l.passenger_count AS DOUBLE) AS passenger_count,
       l.trip_distance, CAST(l.RatecodeID AS DOUBLE) AS RatecodeID, l.store_and_fwd_flag, l.PULocationID,
       l.DOLocationID, l.payment_type, l.fare_amount, l.extra, l.mta_tax, l.tip_amount, l.tolls_amount,
       l.improvement_surcharge, l.total_amount, CAST(NULL AS DOUBLE) AS congestion_surcharge,
       l.airport_fee AS Airport_fee, l.drop_id, d.data_month
FROM yellow_raw_legacy l LEFT JOIN trip_drops d ON l.drop_id = d.drop_id
"""

ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

CLEAN_TRIPS_SQL = "SELECT * EXCLUDE (data_month) FROM cleaned"

REVISION_IMPACT_SQL = """
SELECT p.drop_id, p.previous_drop_id, p.data_month,
       coalesce(a.n, 0) AS clean_rows, coalesce(b.n, 0) AS previous_clean_rows,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS rows_change,
       CAST(coalesce(a.rev, 0) AS DOUBLE) AS clean_revenue, CAST(coalesce(b.rev, 0) AS DOUBLE) AS previous_clean_revenue,
       CAST(coalesce(a.rev, 0) - coalesce(b.rev, 0) AS DOUBLE) AS revenue_change
FROM (SELECT drop_id, data_month,
             lag(drop_id) OVER (PARTITION BY data_month ORDER BY landed_at, drop_id) AS previous_drop_id
      FROM drops) p
LEFT JOIN (SELECT drop_id, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev FROM cleaned GROUP BY 1) a
  ON a.drop_id = p.drop_id
LEFT JOIN (SELECT drop_id, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev FROM cleaned GROUP BY 1) b
  ON b.drop_id = p.previous_drop_id
WHERE p.previous_drop_id IS NOT NULL
"""
