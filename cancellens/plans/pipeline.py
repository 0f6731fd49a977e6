"""The daily chain: load new cancellations, rebuild the report and the fact,
test the fact and publish it, with gates before the load and the report.
Snapshots that fail a row rule are set aside before the load.

Stages and gates, in order:

1. every input table must hold rows;
2. raw snapshots are validated: rows that fail a rule go to the table
   ``validated_feed/quarantine`` with the rules' names, and only the others are loaded;
3. insert-only load of new canceled orders (token = the run date, so a rerun
   of the same day after a stop adds nothing twice);
4. the CRM, dealer and brand sources must not be stale (graded at ``as_of``);
5. rebuild the item report from the loaded table and today's lookups;
6. rebuild the fact, run its 58 tests on the written candidate, and serve it
   only when no test errs.

Each stage writes a committed table under ``warehouse``; a later stage reads
what the earlier one committed, which cuts the lineage between stages.  The
result is one row per stage with its status, rows and a short detail.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.operators.freshness import grade_freshness, grade_not_empty
from cancellens.plans.rules import FRESHNESS_RULES
from cancellens.plans.fact import FRESHNESS_AS_OF, build_fact, publish_fact
from cancellens.plans.history import store_validated
from cancellens.plans.orders import canceled_orders_table, incremental_load
from cancellens.plans.report import REPORT_INPUTS, build_report
from cancellens.schemas import INPUT_TABLES
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table

SUMMARY_SCHEMA = "stage string, status string, rows bigint, detail string"


def _errors(grades: DataFrame) -> list[str]:
    return sorted(r["source"] for r in grades.where(F.col("status") == "error").select("source").collect())


def run_daily_refresh(
    spark: SparkSession,
    root: str,
    warehouse: str,
    run_date: date,
    as_of: datetime,
    validate: bool = True,
) -> DataFrame:
    """Run the chain for ``run_date``; return one summary row per stage.

    Without ``validate`` every snapshot is loaded as delivered.
    """
    summary: list[tuple] = []

    def blocked_after(stage: str) -> DataFrame:
        for later in STAGES[STAGES.index(stage) + 1 :]:
            summary.append((later, "blocked", None, f"stopped by {stage}"))
        return spark.createDataFrame(summary, SUMMARY_SCHEMA)

    tables = {n: read_table(spark, root, n) for n in INPUT_TABLES}
    empty = _errors(grade_not_empty(tables))
    summary.append(("sources_not_empty", "error" if empty else "pass", None, ", ".join(empty)))
    if empty:
        return blocked_after("sources_not_empty")

    feed, aside = tables["order_feed"], 0
    if validate:
        _, quarantine, feed = store_validated(spark, feed, f"{warehouse}/validated_feed")
        aside = quarantine.count()
    summary.append(("validate_feed", "warn" if aside else "pass", aside, "rows set aside" if validate else "skipped"))

    orders_path = f"{warehouse}/canceled_orders"
    added = incremental_load(spark, feed, tables["order_extended"], orders_path, run_token=f"day-{run_date.isoformat()}")
    orders = canceled_orders_table(spark, orders_path).read()
    order_count = orders.count()
    summary.append(("load_canceled_orders", "pass", order_count, "appended" if added else "already loaded"))

    stale = _errors(grade_freshness(tables, FRESHNESS_RULES, as_of))
    summary.append(("sources_fresh", "error" if stale else "pass", None, ", ".join(stale)))
    if stale:
        return blocked_after("sources_fresh")

    report = build_report(orders, {n: tables[n] for n in REPORT_INPUTS}, order_count)
    report_store = CommittedTable(spark, f"{warehouse}/canceled_items_report", report.schema)
    report_store.write(report, kind="replace")
    report_rows = report_store.read()
    summary.append(("build_report", "pass", report_rows.count(), ""))

    fact = build_fact(report_rows)
    results = publish_fact(spark, fact, f"{warehouse}/canceled_orders_fact")
    published = results.select("published").first()["published"]
    failing = sorted(
        f"{r['column_name']}:{r['check']}" for r in results.where(F.col("status") == "error").select("column_name", "check").collect()
    )
    summary.append(
        ("publish_fact", "pass" if published else "error", fact.count() if published else 0,
         "published" if published else "kept previous version; failing: " + ", ".join(failing))
    )
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


STAGES = ["sources_not_empty", "validate_feed", "load_canceled_orders", "sources_fresh", "build_report", "publish_fact"]


def canceled_orders_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily chain once over ``root`` into a fresh warehouse folder."""
    warehouse = run_folder(spark, "daily-refresh")
    return run_daily_refresh(spark, root, warehouse, date(2026, 8, 10), FRESHNESS_AS_OF)
