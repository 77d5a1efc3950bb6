"""Declared data checks on staging, fact and summary, as Spark aggregations.

Every check of one table is computed in a single pass (one global aggregate),
then unpivoted into one row per check: ``model, column_name, check_name,
failures, passed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schema import ACCEPTED_PAYMENT_LABELS

CHECK_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


class DataCheckError(RuntimeError):
    """Raised when at least one declared data check fails."""


def _rows(df: DataFrame, model: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(name).alias("check_name"),
                    F.col(f"c{i}").alias("failures"),
                    F.lit(i).alias("ordinal"),
                )
                for i, (col, name, _) in enumerate(checks)
            ]
        )
    ).alias("r")
    out = counts.select(stacked).select(F.lit(model).alias("model"), "r.*")
    return out.withColumn("passed", F.col("failures") == 0)


def not_null(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: failures are rows where the column is NULL."""
    return _rows(df, model, [(c, "not_null", F.col(c).isNull()) for c in cols]).select(*CHECK_COLUMNS)


def accepted_values(df: DataFrame, model: str, col: str, values: Sequence[str]) -> DataFrame:
    """Failures are rows whose non-NULL value is outside ``values``; NULL passes."""
    cond = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return _rows(df, model, [(col, "accepted_values", cond)]).select(*CHECK_COLUMNS)


STAGING_CHECKS = [
    ("pickup_datetime", "not_null"),
    ("dropoff_datetime", "not_null"),
    ("trip_distance", "not_null"),
    ("fare_amount", "not_null"),
    ("payment_type_desc", "accepted_values"),
]
FACT_CHECKS = [("pickup_datetime", "not_null"), ("trip_distance", "not_null"), ("total_amount", "not_null")]
SUMMARY_CHECKS = [("trip_month", "not_null"), ("trip_count", "not_null")]


def _condition(col: str, check: str) -> Column:
    if check == "accepted_values":
        return F.col(col).isNotNull() & ~F.col(col).isin(ACCEPTED_PAYMENT_LABELS)
    return F.col(col).isNull()


def run_checks(staged: DataFrame, fact_trips: DataFrame | None, summary: DataFrame) -> DataFrame:
    """The ten declared checks, one row each, in declaration order.

    Pass ``fact_trips=None`` when the fact table is the staging rows projected
    (as built by :func:`tripflow.operators.models.fact`): the staging and fact
    checks then share one pass over the staging rows.
    """
    stg_checks = [(c, k, _condition(c, k)) for c, k in STAGING_CHECKS]
    fct_checks = [(c, k, _condition(c, k)) for c, k in FACT_CHECKS]
    if fact_trips is None:
        both = _rows(staged, "", stg_checks + fct_checks)
        models = F.when(F.col("ordinal") < len(stg_checks), F.lit("stg_yellow_trips")).otherwise(F.lit("fct_trips"))
        first = both.withColumns(
            {
                "model": models,
                "_table": F.when(F.col("ordinal") < len(stg_checks), F.lit(0)).otherwise(F.lit(1)),
            }
        )
    else:
        first = (
            _rows(staged, "stg_yellow_trips", stg_checks)
            .withColumn("_table", F.lit(0))
            .unionByName(_rows(fact_trips, "fct_trips", fct_checks).withColumn("_table", F.lit(1)))
        )
    agg = _rows(summary, "agg_trips_monthly", [(c, k, _condition(c, k)) for c, k in SUMMARY_CHECKS]).withColumn(
        "_table", F.lit(2)
    )
    out = first.unionByName(agg)
    return out.orderBy("_table", "ordinal").select(*CHECK_COLUMNS)


def raise_on_failure(results: DataFrame) -> DataFrame:
    """Raise :class:`DataCheckError` naming each failed check; return the results otherwise.

    The result has one row per declared check, so collecting it is bounded.
    """
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']} rows)" for r in failed)
        raise DataCheckError(f"data checks failed: {detail}")
    return results


def _check_sql(model: str, table: str, column: str, check: str, condition: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, "
        f"count(*) FILTER (WHERE {condition}) AS failures, count(*) FILTER (WHERE {condition}) = 0 AS passed "
        f"FROM {table}"
    )


# Reference SQL (DuckDB) over the model CTEs: the ten declared checks.
DATA_CHECKS_SQL = "\nUNION ALL\n".join(
    [
        _check_sql("stg_yellow_trips", "stg", c, "not_null", f"{c} IS NULL")
        for c in ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")
    ]
    + [
        _check_sql(
            "stg_yellow_trips",
            "stg",
            "payment_type_desc",
            "accepted_values",
            "payment_type_desc IS NOT NULL AND payment_type_desc NOT IN ("
            + ", ".join(f"'{v}'" for v in ACCEPTED_PAYMENT_LABELS)
            + ")",
        )
    ]
    + [_check_sql("fct_trips", "fct", c, "not_null", f"{c} IS NULL") for c in ("pickup_datetime", "trip_distance", "total_amount")]
    + [_check_sql("agg_trips_monthly", "agg", c, "not_null", f"{c} IS NULL") for c in ("trip_month", "trip_count")]
)
