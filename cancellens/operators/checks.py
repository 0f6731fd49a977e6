"""Declarative data tests, evaluated as Spark aggregates.

A rule names a column, a test and a severity.  ``run_checks`` evaluates all rules of a
table in **one** pass over its rows.  The pass counts rows within each combination of the
columns that have a list of accepted values; distinct values are then counted over those
few groups, not over the rows.  A column that must be ``unique`` is grouped by first, so a
table that is already partitioned by it is not shuffled again.  It returns one row per rule::

    column_name, check, severity, failures, status

``status`` is ``pass`` when ``failures`` is 0 and otherwise the rule's
severity (``warn`` or ``error``).  Only this small result reaches the driver.

Tests:

* ``not_empty``        failures 1 when the table has no rows;
* ``not_null``         rows where the column is NULL;
* ``unique``           distinct non-NULL values held by more than one row;
* ``accepted_values``  distinct non-NULL values outside the list (exact text);
* ``non_negative``     rows below zero (NULL and zero pass);
* ``positive``         rows at or below zero (NULL passes).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["column_name", "check", "severity", "failures", "status"]


@dataclass(frozen=True)
class Rule:
    column: str
    check: str
    severity: str = "error"
    values: tuple[str, ...] = field(default_factory=tuple)


def not_empty(severity: str = "error") -> Rule:
    return Rule("*", "not_empty", severity)


def not_null(column: str, severity: str = "error") -> Rule:
    return Rule(column, "not_null", severity)


def unique(column: str, severity: str = "error") -> Rule:
    return Rule(column, "unique", severity)


def accepted_values(column: str, values: list[str], severity: str = "error") -> Rule:
    return Rule(column, "accepted_values", severity, tuple(values))


def non_negative(column: str, severity: str = "error") -> Rule:
    return Rule(column, "non_negative", severity)


def positive(column: str, severity: str = "error") -> Rule:
    return Rule(column, "positive", severity)


def _in_group(rule: Rule) -> Column:
    """Rows of a group that count for ``rule``."""
    c = F.col(rule.column)
    if rule.check == "not_empty":
        return F.count(F.lit(1))
    if rule.check == "not_null":
        return F.count_if(c.isNull())
    if rule.check == "non_negative":
        return F.count_if(c < 0)
    if rule.check == "positive":
        return F.count_if(c <= 0)
    raise ValueError(f"unknown check {rule.check}")


def _failures(rule: Rule, counted: str) -> Column:
    """Failures of ``rule`` over all groups, from its column ``counted`` in each."""
    if rule.check == "accepted_values":
        c = F.col(rule.column)
        return F.count_distinct(F.when(~c.isin(*rule.values), c))
    rows = F.coalesce(F.sum(counted), F.lit(0))
    return F.when(rows == 0, 1).otherwise(0) if rule.check == "not_empty" else rows


def _graded(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def _repeated(groups: DataFrame, column: str, name: str) -> DataFrame:
    """Mark, as ``name``, one of the groups that hold each repeated non-NULL value of ``column``."""
    same = Window.partitionBy(column)
    first = F.row_number().over(same.orderBy(column)) == 1
    repeated = first & F.col(column).isNotNull() & (F.sum("_rows").over(same) > 1)
    return groups.withColumn(name, repeated.cast("bigint"))


def run_checks(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one result row per rule."""
    if not rules:
        return df.sparkSession.createDataFrame([], "column_name string, check string, severity string, failures bigint, status string")
    listed = sorted({r.column for r in rules if r.check == "accepted_values"})
    keys = sorted({r.column for r in rules if r.check == "unique"} - set(listed))
    counted = {f"n{i}": _in_group(r) for i, r in enumerate(rules) if r.check not in ("accepted_values", "unique")}
    groups = df.groupBy(*keys, *listed).agg(F.count(F.lit(1)).alias("_rows"), *[c.alias(n) for n, c in counted.items()])
    for i, r in enumerate(rules):
        if r.check == "unique":
            groups = _repeated(groups, r.column, f"n{i}")
            counted[f"n{i}"] = F.col(f"n{i}")
    if keys:
        groups = groups.groupBy(*listed).agg(F.sum("_rows").alias("_rows"), *[F.sum(n).alias(n) for n in counted])
    counts = groups.agg(*[_failures(r, f"n{i}").alias(f"f{i}") for i, r in enumerate(rules)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.check).alias("check"),
                    F.lit(r.severity).alias("severity"),
                    F.col(f"f{i}").cast("bigint").alias("failures"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    out = counts.select(rows.alias("r")).select("r.*")
    return out.withColumn("status", _graded(F.col("failures"), F.col("severity"))).select(*RESULT_COLUMNS)


def failed_tests(rules: list[Rule]) -> Column:
    """The error-level tests that a row fails, each as ``column:test``.

    Rules about a whole table (``not_empty``, ``unique``) are not a single row's to fail.
    """
    failing = []
    for r in rules:
        c = F.col(r.column) if r.column != "*" else None
        fails = {
            "not_null": lambda c: c.isNull(),
            "non_negative": lambda c: c < 0,
            "positive": lambda c: c <= 0,
            "accepted_values": lambda c, values=r.values: ~c.isin(*values),
        }.get(r.check)
        if r.severity == "error" and fails is not None:
            failing.append(F.when(fails(c), F.lit(f"{r.column}:{r.check}")))
    return F.array_compact(F.array(*failing))


def has_errors(results: DataFrame) -> bool:
    """True when any rule graded ``error`` (a one-row aggregate reaches the driver)."""
    return results.where(F.col("status") == "error").limit(1).count() > 0
