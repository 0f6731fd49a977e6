"""Source freshness: is the newest load of each source recent enough?

Each source is graded by the age of its newest ``loaded_at`` against an
``as_of`` time: ``pass`` up to the warn limit, ``warn`` up to the error limit,
``error`` beyond it or when the source is empty.  Each source is one
``count``/``max`` aggregate; the graded rows are tiny.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["source", "row_count", "newest_loaded_at", "age_hours", "status"]


@dataclass(frozen=True)
class FreshnessRule:
    source: str
    warn_hours: float
    error_hours: float
    column: str = "loaded_at"


class StaleSourceError(RuntimeError):
    pass


def grade_freshness(tables: dict[str, DataFrame], rules: list[FreshnessRule], as_of: datetime) -> DataFrame:
    """One row per rule: row count, newest load, age in hours and grade.

    ``as_of`` is a timezone-aware datetime (or naive UTC).
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    out = None
    for rule in rules:
        df = tables[rule.source]
        newest = F.max(F.col(rule.column))
        graded = df.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("newest_loaded_at")).select(
            F.lit(rule.source).alias("source"),
            "row_count",
            "newest_loaded_at",
            (
                F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at"), as_of_lit).cast("double")
                / F.lit(3_600_000_000.0)
            ).alias("age_hours"),
        )
        graded = graded.withColumn(
            "status",
            F.when(F.col("age_hours").isNull(), "error")
            .when(F.col("age_hours") <= rule.warn_hours, "pass")
            .when(F.col("age_hours") <= rule.error_hours, "warn")
            .otherwise("error"),
        )
        out = graded if out is None else out.unionByName(graded)
    return out.select(*RESULT_COLUMNS)


def require_fresh(grades: DataFrame) -> None:
    """Raise ``StaleSourceError`` when any source is graded ``error``."""
    stale = [r["source"] for r in grades.where(F.col("status") == "error").select("source").collect()]
    if stale:
        raise StaleSourceError(f"stale or empty sources: {', '.join(sorted(stale))}")


def grade_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count, and ``pass`` when it has rows, else ``error``."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("row_count") > 0, "pass").otherwise("error"))


class EmptySourceError(RuntimeError):
    pass


def require_not_empty(grades: DataFrame) -> None:
    empty = [r["source"] for r in grades.where(F.col("status") == "error").select("source").collect()]
    if empty:
        raise EmptySourceError(f"empty sources: {', '.join(sorted(empty))}")
