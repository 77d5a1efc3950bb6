"""Cleaning of raw trip records: plausibility filters, renames and derived measures.

The filters run on publisher column names. Each filter is a narrow
transformation, so the whole cleaning step runs without a shuffle and the
month-range predicate reaches the Parquet reader when the month is a literal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import duration_minutes, in_month, safe_ratio
from tripflow.schema import COLUMN_RENAMES, LOADED_COLUMNS, REJECT_REASONS, REQUIRED_COLUMNS


def standardize(df: DataFrame, mapping: Mapping[str, str] = COLUMN_RENAMES) -> DataFrame:
    """Rename publisher columns to snake_case, skipping names the frame lacks."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def with_derived(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes`` and ``cost_per_mile`` to renamed rows."""
    return df.withColumns(
        {
            "trip_duration_minutes": duration_minutes("pickup_datetime", "dropoff_datetime"),
            "cost_per_mile": safe_ratio("fare_amount", "trip_distance"),
        }
    )


def _present(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() if c.endswith("datetime") else col.isNotNull() & ~F.isnan(col)


def rules(year, month) -> dict[str, Column]:
    """What a publisher-layout row must fulfil to be kept, by the reason given if it does not, in order.

    ``year`` and ``month`` may be ints or columns.
    """
    present = reduce(and_, map(_present, REQUIRED_COLUMNS))
    kept = [
        present,
        F.col("fare_amount") >= 0,
        F.col("total_amount") >= 0,
        F.col("trip_distance").between(0, 500),
        F.col("passenger_count") > 0,
        in_month("tpep_pickup_datetime", year, month),
    ]
    return dict(zip(REJECT_REASONS, kept, strict=True))


def reject_reason(year, month) -> Column:
    """The first cleaning rule that a row fails, or NULL if it is kept."""
    return F.coalesce(*[F.when(~kept, F.lit(reason)) for reason, kept in rules(year, month).items()])


def is_kept(year, month) -> Column:
    """True for rows that cleaning keeps (never NULL)."""
    return reject_reason(year, month).isNull()


def keep_predicate(year, month) -> Column:
    """All rules as one predicate, so that Parquet receives every part it can check."""
    return reduce(and_, rules(year, month).values())


def clean_records(raw: DataFrame, year, month) -> DataFrame:
    """Apply the six plausibility rules to publisher-layout rows; columns unchanged.

    ``year``/``month`` are the month the drop covers, as ints for one month or
    as column names when one plan cleans drops of many months. The rules form
    one predicate, so the plan is analysed once and Parquet still receives
    every pushable conjunct.
    """
    return raw.where(keep_predicate(year, month))


def clean_month(raw: DataFrame, year, month, extra: Sequence[str] = ()) -> DataFrame:
    """Filter, rename and derive: publisher rows in, the 21 loaded columns out.

    Repeats are kept. ``extra`` names further columns to carry through.
    """
    df = with_derived(standardize(clean_records(raw, year, month)))
    return df.select(*LOADED_COLUMNS, *extra)


def with_partition_columns(loaded: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of pickup, the trip table's partition columns."""
    return loaded.withColumns(
        {"year": F.year("pickup_datetime").cast("int"), "month": F.month("pickup_datetime").cast("int")}
    )
