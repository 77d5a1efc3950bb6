"""Column expressions shared by every job.

All helpers return a ``Column`` built from Spark's built-in functions, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schema import UNKNOWN

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(ym: str) -> tuple[int, int]:
    """Split ``'YYYY-MM'`` into ``(year, month)``, rejecting anything else."""
    parts = ym.split("-")
    if len(parts) != 2 or len(parts[0]) != 4 or not parts[0].isdigit() or not parts[1].isdigit():
        raise ValueError(f"month must look like YYYY-MM, got {ym!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {ym!r}")
    return year, month


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes between two wall-clock timestamps, each cut to whole epoch seconds.

    Unrounded; zero or negative when the end is not after the start. Timestamps
    without zone are read as UTC wall clock, so the session zone does not matter.
    """
    secs = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return (secs.cast("double") / F.lit(60.0)).cast("double")


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` when ``den > 0``, else NULL (no division by zero under ANSI)."""
    return F.when(_col(den) > 0, _col(num) / _col(den)).cast("double")


def decode(code: ColumnOrName, labels: Mapping, default: str = UNKNOWN) -> Column:
    """Map a code to its label by exact equality; other codes and NULL give ``default``.

    Numeric codes compare numerically without casting, so a double 1.0 matches
    code 1 and 1.5 matches nothing. Strings compare exactly (case and blanks).
    """
    c = _col(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    return expr.otherwise(F.lit(default))


def month_start(ts: ColumnOrName) -> Column:
    """Midnight on the first day of the timestamp's month, as ``timestamp_ntz``."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def round2(c: ColumnOrName) -> Column:
    """Round to two decimals, halves away from zero, robust to binary representation.

    A nudge of 1e-9 toward the sign makes a value printed as an exact half
    (0.285) round up, whatever the order of the summation that produced it.
    """
    v = _col(c)
    return F.round(v + F.signum(v) * F.lit(1e-9), 2)


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``round2(part / whole * 100)`` when ``whole > 0``, else NULL; not capped."""
    return F.when(_col(whole) > 0, round2(_col(part) / _col(whole) * F.lit(100.0)))


def month_bounds(year, month) -> tuple[Column, Column]:
    """Start of the month and start of the next month as ``timestamp_ntz``.

    ``year`` and ``month`` may be ints or Columns, so one plan can clean drops
    of many months at once.
    """
    y = F.lit(year) if isinstance(year, int) else _col(year)
    m = F.lit(month) if isinstance(month, int) else _col(month)
    start = F.make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start, start + F.expr("INTERVAL 1 MONTH")


def in_month(ts: ColumnOrName, year, month) -> Column:
    """``start <= ts < next start``; a range the Parquet reader can push down."""
    start, end = month_bounds(year, month)
    return (_col(ts) >= start) & (_col(ts) < end)


def month_of_text(ym: ColumnOrName) -> tuple[Column, Column]:
    """Year and month columns parsed from a ``'YYYY-MM'`` text column."""
    c = _col(ym)
    return F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int")


def month_index(ts: ColumnOrName) -> Column:
    """Months since year zero, so differences count whole calendar months."""
    c = _col(ts)
    return F.year(c) * F.lit(12) + F.month(c)

