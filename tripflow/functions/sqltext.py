"""SQL text helpers for the reference queries that tests run on DuckDB."""

from __future__ import annotations


def r2(expr: str) -> str:
    """SQL text of the two-decimal rounding used throughout (halves away from zero)."""
    return f"round(({expr}) + sign({expr}) * 1e-9, 2)"
