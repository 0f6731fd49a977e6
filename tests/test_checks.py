"""Data tests and freshness grading on made-up tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from cancellens.operators.checks import accepted_values, non_negative, not_empty, not_null, positive, run_checks, unique
from cancellens.operators.freshness import FreshnessRule, StaleSourceError, grade_freshness, require_fresh
from cancellens.plans import rules


def test_each_check_counts_its_failures(spark):
    df = spark.createDataFrame(
        [(1, "a", -1, 0), (1, "b", 0, 1), (2, None, None, None), (None, "z", 3, -2), (None, "z", 4, 5)],
        "k bigint, s string, m int, q int",
    )
    rules = [not_empty(), unique("k"), not_null("s"), accepted_values("s", ["a", "b"], "warn"),
             non_negative("m"), positive("q")]
    got = {(r["column_name"], r["check"]): (r["failures"], r["status"]) for r in run_checks(df, rules).collect()}
    assert got == {
        ("*", "not_empty"): (0, "pass"),
        ("k", "unique"): (1, "error"),
        ("s", "not_null"): (1, "error"),
        ("s", "accepted_values"): (1, "warn"),
        ("m", "non_negative"): (1, "error"),
        ("q", "positive"): (2, "error"),
    }


def test_empty_table_fails_not_empty(spark):
    df = spark.createDataFrame([], "k bigint")
    (row,) = run_checks(df, [not_empty()]).collect()
    assert (row["failures"], row["status"]) == (1, "error")


def test_declared_test_counts():
    assert len(rules.canceled_orders_rules()) == 31
    assert len(rules.report_rules()) == 59
    assert len(rules.fact_rules()) == 58


def test_freshness_limits_are_inclusive_and_empty_is_error(spark):
    as_of = datetime(2026, 1, 2, 12, 0, tzinfo=timezone.utc)
    tables = {
        "at_warn": spark.createDataFrame([(datetime(2026, 1, 2, 10, 0, tzinfo=timezone.utc),)], "loaded_at timestamp"),
        "warned": spark.createDataFrame([(datetime(2026, 1, 2, 9, 0, tzinfo=timezone.utc),)], "loaded_at timestamp"),
        "stale": spark.createDataFrame([(datetime(2026, 1, 1, 0, 0, tzinfo=timezone.utc),)], "loaded_at timestamp"),
        "empty": spark.createDataFrame([], "loaded_at timestamp"),
    }
    rules = [FreshnessRule(name, 2, 4) for name in tables]
    grades = grade_freshness(tables, rules, as_of)
    got = {r["source"]: r["status"] for r in grades.collect()}
    assert got == {"at_warn": "pass", "warned": "warn", "stale": "error", "empty": "error"}
    with pytest.raises(StaleSourceError):
        require_fresh(grades)


def test_file_freshness_reads_file_times(spark, tmp_path):
    import os

    from cancellens.plans import fact
    from tests.tables import write_tables

    root = write_tables(spark, {"sellers": [{"id": 1}]}, str(tmp_path / "tables"))
    fresh = datetime(2026, 8, 10, 2, 0, tzinfo=timezone.utc).timestamp()
    stale = datetime(2026, 8, 1, 0, 0, tzinfo=timezone.utc).timestamp()
    for name in os.listdir(root):
        stamp = stale if name == "brands.parquet" else fresh
        os.utime(os.path.join(root, name), (stamp, stamp))
    graded = {r["source"]: r for r in fact.source_file_freshness(spark, root).collect()}
    assert graded["sellers"]["status"] == "pass" and abs(graded["sellers"]["age_hours"] - 1.0) < 1e-6
    assert graded["sellers"]["files"] == 1
    assert graded["brands"]["status"] == "error"
    without = write_tables(spark, {}, str(tmp_path / "without"), no_files=("leads",))
    graded = {r["source"]: r for r in fact.source_file_freshness(spark, without).collect()}
    assert graded["leads"]["files"] == 0 and graded["leads"]["status"] == "error"


def test_rows_carry_their_file_time(spark, tmp_path):
    import os

    from cancellens.sources.tables import read_table, with_load_time
    from tests.tables import write_tables

    root = write_tables(spark, {"sellers": [{"id": 1}, {"id": 2}]}, str(tmp_path / "t"))
    stamp = datetime(2026, 8, 9, 12, 0, tzinfo=timezone.utc).timestamp()
    os.utime(os.path.join(root, "sellers.parquet"), (stamp, stamp))
    times = {r["file_loaded_at"] for r in with_load_time(read_table(spark, root, "sellers")).collect()}
    assert times == {datetime(2026, 8, 9, 12, 0)}
