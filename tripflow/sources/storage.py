"""Partitioned Parquet tables with whole-month replacement.

Tables are folders of Hive-style partitions ``year=Y/month=M`` (month not
zero-padded). Replacing months uses Spark's dynamic partition overwrite: new
files are staged and swapped in per partition when the job commits, so a
failed or retried task never leaves half a month behind and other months are
never touched. A month whose new content is empty is cleared explicitly,
since dynamic overwrite only replaces partitions that receive rows.

Replacement is not isolated from concurrent readers: a reader listing the
folder during a commit can see the old or the new files of a month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import parse_month
from tripflow.schema import PARTITION_COLUMNS
from tripflow.session import new_run_dir


def month_dir(root: str, year: int, month: int) -> str:
    """The partition folder of one month under a table root."""
    return f"{root.rstrip('/')}/year={year}/month={month}"


def read_drop_file(spark: SparkSession, landing_root: str, ym: str) -> DataFrame:
    """Read the publisher file named for the month, ``yellow_tripdata_YYYY-MM.parquet``."""
    parse_month(ym)
    return spark.read.parquet(f"{landing_root.rstrip('/')}/yellow_tripdata_{ym}.parquet")


def read_partition(spark: SparkSession, root: str, ym: str) -> DataFrame:
    """Rows of one month's partition folder, reading only its ``*.parquet`` files."""
    y, m = parse_month(ym)
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(month_dir(root, y, m))
    return df.withColumns({"year": F.lit(y).cast("int"), "month": F.lit(m).cast("int")})


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All partitions of a table; ``year`` and ``month`` come from the folder names."""
    reader = spark.read.option("basePath", root).option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def clear_months(spark: SparkSession, root: str, months: Iterable[tuple[int, int]], like: DataFrame) -> None:
    """Leave the given months present but empty (schema kept from ``like``)."""
    empty = like.drop(*[c for c in PARTITION_COLUMNS if c in like.columns]).limit(0)
    for y, m in months:
        empty.write.mode("overwrite").parquet(month_dir(root, y, m))


def replace_months(df: DataFrame, root: str, months: Iterable[tuple[int, int]] = ()) -> int:
    """Replace every month present in ``df`` (by its year/month columns) in one commit.

    ``months`` are those that must end up replaced even if ``df`` has no rows of
    them; such a month is cleared. Returns the number of rows written.
    """
    months = sorted(set(months))
    seen = F.bitmap_construct_agg(F.bitmap_bit_position(F.col("year") * 12 + F.col("month"))).alias("months")
    obs = Observation("replace_months")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), seen)
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )
    written = obs.get
    bits = [y * 12 + m - 1 for y, m in months]  # bits are counted from 1 on
    empty = [ym for ym, bit in zip(months, bits) if not written["months"][bit // 8] >> bit % 8 & 1]
    if empty:
        clear_months(df.sparkSession, root, empty, df)
    return int(written["rows"])


def replace_month(df: DataFrame, root: str, ym: str) -> int:
    """Replace exactly one month of a partitioned table with ``df``.

    A row whose year or month differs from ``ym`` fails the write before it is
    committed, so the table keeps its old state. Returns the number of rows.
    """
    y, m = parse_month(ym)
    own = F.coalesce((F.col("year") == y) & (F.col("month") == m), F.lit(False))
    checked = F.when(own, F.col("year")).otherwise(F.raise_error(F.lit(f"row of another month than {ym}")))
    return replace_months(df.withColumn("year", checked), root, [(y, m)])


def delete_month(spark: SparkSession, root: str, ym: str) -> None:
    """Remove every row of one month from a partitioned table; the month stays, empty.

    Rows of the following January are untouched at a year end, and a NULL
    pickup (which has no partition month) can never be in the month.
    """
    y, m = parse_month(ym)
    table = read_table(spark, root)
    clear_months(spark, root, [(y, m)], table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a view that is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, root: str, name: str | None = None, partition_by: Iterable[str] = ()) -> DataFrame:
    """Replace the whole table at ``root`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(root)
    out = df.sparkSession.read.parquet(root)
    if name:
        out.createOrReplaceTempView(name)
    return out


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that it ran, and
    several readers do not compute the same rows again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
