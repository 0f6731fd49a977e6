"""Which tables of the chain may be rebuilt, given the state of their sources.

The chain is canceled orders, item report, fact, published fact.  A table that is empty, or
whose newest load is too old, blocks every member that reads it, directly or through others.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.operators.freshness import grade_freshness, grade_not_empty
from cancellens.plans.report import REPORT_INPUTS
from cancellens.plans.rules import FRESHNESS_RULES
from cancellens.schemas import INPUT_TABLES
from cancellens.sources.tables import read_table

FEEDS = ["order_feed", "order_extended"]
#: What each member of the chain reads, sources first, members in the order they run.
CHAIN = {
    "orders": FEEDS,
    "report": ["orders", *[name for name in REPORT_INPUTS if name not in FEEDS]],
    "fact": ["report"],
    "published": ["fact"],
}
GATE_AS_OF = datetime(2026, 8, 10, 5, 0, 0, tzinfo=timezone.utc)


class BlockedRefreshError(RuntimeError):
    pass


def sources_of(member: str, chain: dict[str, list[str]]) -> set[str]:
    """All source tables that ``member`` reads, directly or through other members."""
    return {s for name in chain[member] for s in (sources_of(name, chain) if name in chain else {name})}


def gate(tables: dict[str, DataFrame], as_of: datetime, chain: dict[str, list[str]] = CHAIN) -> DataFrame:
    """One row per member of ``chain``: whether it may run, and the bad tables that block it."""
    spark = next(iter(tables.values())).sparkSession
    grades = grade_not_empty(tables).select("source", "status").unionByName(
        grade_freshness(tables, FRESHNESS_RULES, as_of).select("source", "status")
    )
    bad = grades.where(F.col("status") == "error").select("source").distinct().withColumn("bad", F.col("source"))
    reads = spark.createDataFrame([(m, s) for m in chain for s in sorted(sources_of(m, chain))], "model string, source string")
    blocked = reads.join(bad, "source", "left").groupBy("model").agg(F.array_sort(F.collect_set("bad")).alias("blocked_by"))
    return blocked.select("model", (F.size("blocked_by") == 0).alias("may_run"), "blocked_by")


def require_runnable(decisions: DataFrame) -> None:
    """End the run with ``BlockedRefreshError`` when a member of the chain is blocked."""
    blocked = {r["model"]: r["blocked_by"] for r in decisions.where(~F.col("may_run")).collect()}
    if blocked:
        raise BlockedRefreshError("; ".join(f"{m} blocked by {', '.join(by)}" for m, by in sorted(blocked.items())))


def refresh_gate(spark: SparkSession, root: str, as_of: datetime = GATE_AS_OF) -> DataFrame:
    """Decide which tables of the chain may be rebuilt from the tables under ``root`` at ``as_of``."""
    return gate({n: read_table(spark, root, n) for n in INPUT_TABLES}, as_of)


# ---- reference SQL (DuckDB) ---------------------------------------------------


def _gate_sql() -> str:
    at = GATE_AS_OF.strftime("%Y-%m-%d %H:%M:%S+00")
    empty = [f"SELECT '{t}' AS source FROM {t} HAVING count(*) = 0" for t in INPUT_TABLES]
    stale = [
        f"SELECT '{r.source}' FROM {r.source} HAVING epoch_us(TIMESTAMPTZ '{at}') - epoch_us(max({r.column})) > {r.error_hours} * 3600000000"
        for r in FRESHNESS_RULES
    ]
    reads = [
        "SELECT 'orders' AS model, unnest(['order_feed', 'order_extended']) AS source",
        *[f"SELECT '{m}', unnest([{', '.join(repr(t) for t in INPUT_TABLES)}])" for m in ("report", "fact", "published")],
    ]
    return (
        f"WITH bad AS ({' UNION '.join(empty + stale)}), reads AS ({' UNION ALL '.join(reads)})\n"
        "SELECT model, count(b.source) = 0 AS may_run, coalesce(list(b.source ORDER BY b.source) FILTER (b.source IS NOT NULL), []) AS blocked_by\n"
        "FROM reads LEFT JOIN bad b USING (source) GROUP BY model"
    )


REFRESH_GATE_SQL = _gate_sql()
