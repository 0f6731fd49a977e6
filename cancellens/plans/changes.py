"""What changed between two versions of the fact, for consumers that keep a copy of it.

An item (an order and an item id) may have several fact rows.  It changed when its distinct
rows differ.  ``store_changes`` keeps the list of changed items and, beside it, all rows that
added and changed items now have; ``apply_changes`` brings a copy up to date from these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.session import shared_dir
from cancellens.sources.store import CommittedTable

ITEM = ["order_id", "item_id"]
BEFORE, AFTER = 1, 2


def _compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of both versions, with the versions that have them (1, 2 or both, 3)."""
    both = before.withColumn("_in", F.lit(BEFORE)).unionByName(after.withColumn("_in", F.lit(AFTER)))
    return both.groupBy(*before.columns).agg(F.bit_or("_in").alias("_in"))


def item_changes(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, new rows) from ``before`` to ``after``, two versions of the fact.

    A change names its item, whether it was ``added``, ``removed`` or ``changed``, and for the
    last the columns whose distinct values differ.  All columns are compared exactly, NULL
    equal to NULL; repeated rows do not matter.
    """
    item = Window.partitionBy(*ITEM)
    rows = _compared(before, after).withColumns(
        {"_all": F.bit_or("_in").over(item), "_same": F.min("_in").over(item) == BEFORE + AFTER}
    )
    # Both versions are compared once; what differs is then read several times.
    shared_dir(before.sparkSession)
    rows = rows.where(~F.col("_same")).checkpoint(eager=True)
    change = F.when(F.col("_all") == AFTER, "added").when(F.col("_all") == BEFORE, "removed").otherwise("changed")
    whole = rows.where(F.col("_all") != BEFORE + AFTER).groupBy(*ITEM).agg(F.first(change).alias("change"))
    # One row per column and value of a changed item; a value that one version lacks is a difference.
    values = F.explode(
        F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in before.columns if c not in ITEM])
    )
    differing = (
        rows.where(F.col("_all") == BEFORE + AFTER).select(*ITEM, "_in", values.alias("_v")).select(*ITEM, "_in", "_v.*")
        .groupBy(*ITEM, "name", "value").agg(F.bit_or("_in").alias("_in"))
        .groupBy(*ITEM).agg(F.array_sort(F.collect_set(F.when(F.col("_in") != BEFORE + AFTER, F.col("name")))).alias("changed_columns"))
        .withColumn("change", F.lit("changed"))
    )
    none = F.array().cast("array<string>")
    changes = whole.withColumn("changed_columns", none).unionByName(differing).select(*ITEM, "change", "changed_columns")
    return changes, rows.where(F.col("_in") >= AFTER).select(*before.columns)


def store_changes(spark: SparkSession, before: DataFrame, after: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store what ``item_changes`` finds as ``changes`` and ``rows`` under ``target``; return both."""
    stored = []
    for name, rows in zip(("changes", "rows"), item_changes(before, after), strict=True):
        table = CommittedTable(spark, f"{target}/{name}", rows.schema)
        table.write(rows, kind="replace")
        stored.append(table.read())
    return stored[0], stored[1]


def apply_changes(copy: DataFrame, changes: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct rows of the later version, from a copy of the earlier one and its changes."""
    return copy.join(changes.select(*ITEM), ITEM, "left_anti").select(*rows.columns).distinct().unionByName(rows)


# ---- reference SQL (DuckDB) ---------------------------------------------------


def item_changes_sql(before: str, after: str, columns: list[str]) -> str:
    """SQL for the changes between two tables of the fact."""
    compared = [c for c in columns if c not in ITEM]
    tests = ", ".join(
        f"CASE WHEN list_sort(list(DISTINCT coalesce('=' || CAST({c} AS VARCHAR), '')) FILTER (v = 1))"
        f" <> list_sort(list(DISTINCT coalesce('=' || CAST({c} AS VARCHAR), '')) FILTER (v = 2)) THEN '{c}' END"
        for c in compared
    )
    row = f"CAST(row({', '.join(columns)}) AS VARCHAR)"
    return f"""
SELECT order_id, item_id, CASE WHEN min(v) = 2 THEN 'added' WHEN max(v) = 1 THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN min(v) < max(v) THEN list_sort([c FOR c IN [{tests}] IF c IS NOT NULL]) ELSE [] END AS changed_columns
FROM (SELECT *, 1 AS v FROM {before} UNION ALL SELECT *, 2 FROM {after})
GROUP BY order_id, item_id
HAVING list_sort(list(DISTINCT {row}) FILTER (v = 1)) IS DISTINCT FROM list_sort(list(DISTINCT {row}) FILTER (v = 2))"""
