"""The canceled-orders fact table, its checks, and publishing it.

The fact is the report with reporting names, in reporting order, without the
two brand-owner columns.  It is *not* de-duplicated again, so two report rows
that differed only in the brand owner become identical fact rows.

Publishing writes the new fact next to the served version, runs the fact's
58 tests on what was written, and only when no test is graded ``error``
commits it as the served version; otherwise the previous version stays.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.operators.checks import Rule, failed_tests, has_errors, run_checks
from cancellens.operators.freshness import FreshnessRule, grade_freshness, grade_not_empty
from cancellens.plans.rules import FRESHNESS_RULES, canceled_orders_rules, fact_rules, report_rules
from cancellens.plans.orders import CANCELED_ORDERS_SQL, canceled_orders
from cancellens.plans.report import CANCELED_ITEMS_REPORT_SQL, canceled_items_report
from cancellens.schemas import FACT_COLUMNS, INPUT_TABLES
from cancellens.session import run_folder, shared_dir
from cancellens.sources.served import ServedTable
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table, table_path

FACT_VIEW = "canceled_orders_fact"


def build_fact(report: DataFrame) -> DataFrame:
    """Rename and reorder the report into the 64 fact columns (no distinct)."""
    return report.select(*[F.col(src).alias(dst) for src, dst in FACT_COLUMNS])


def canceled_orders_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 64-column canceled-orders fact over the tables under ``root`` (not written)."""
    return build_fact(canceled_items_report(spark, root))


# ---- checks ---------------------------------------------------------------------


def canceled_orders_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 31 tests of the canceled-orders table, graded."""
    return run_checks(canceled_orders(spark, root), canceled_orders_rules())


def canceled_items_report_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 59 tests of the item report, graded."""
    return run_checks(canceled_items_report(spark, root), report_rules())


def canceled_orders_fact_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 58 tests of the fact table, graded."""
    return run_checks(canceled_orders_fact(spark, root), fact_rules())


# ---- sources ----------------------------------------------------------------------

FRESHNESS_AS_OF = datetime(2026, 8, 10, 3, 0, 0, tzinfo=timezone.utc)


def source_freshness(spark: SparkSession, root: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Grade the loaded sources by the age of their newest load at ``as_of``."""
    tables = {r.source: read_table(spark, root, r.source) for r in FRESHNESS_RULES}
    return grade_freshness(tables, FRESHNESS_RULES, as_of)


# Freshness limits by file modification time (warn, error hours) per input table.
FILE_FRESHNESS_HOURS = {name: (24, 48) if name in ("brands", "part_costs") else (2, 4) for name in INPUT_TABLES}


def source_file_freshness(spark: SparkSession, root: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Grade every input table by the modification time of its newest file.

    This is how a table without a load-time column is graded.  Spark's
    ``binaryFile`` source lists the table's Parquet files with their
    modification times; only that column is selected, so no file content is
    read.  A table with no files is an error.
    """
    rules = [FreshnessRule(n, w, e, column="modificationTime") for n, (w, e) in FILE_FRESHNESS_HOURS.items()]
    tables = {
        n: spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(root, n)).select("modificationTime")
        for n in INPUT_TABLES
    }
    graded = grade_freshness(tables, rules, as_of)
    return graded.select(
        "source",
        F.col("row_count").alias("files"),
        F.col("newest_loaded_at").alias("newest_file_at"),
        "age_hours",
        "status",
    )


def source_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table, graded ``error`` when empty."""
    return grade_not_empty({n: read_table(spark, root, n) for n in INPUT_TABLES})


# ---- publishing --------------------------------------------------------------------


def fact_store(spark: SparkSession, path: str, fact_schema) -> CommittedTable:
    return CommittedTable(spark, path, fact_schema)


def publish_fact(spark: SparkSession, fact: DataFrame, serving_path: str, view: str = FACT_VIEW) -> DataFrame:
    """Write ``fact`` as a candidate version, test it, and serve it if no test errs.

    Returns the graded tests of the candidate with a ``published`` flag.  Every session reads
    the served version as ``view``, which keeps the previous one when a test errs.
    """
    served = ServedTable(spark, serving_path, view, fact.schema)
    write_id = served.stage(fact)
    graded = run_checks(served.store.read_staged(write_id), fact_rules())
    # One row per rule: a fixed, small result, kept on the driver.
    results = spark.createDataFrame(graded.collect(), graded.schema)
    published = not has_errors(results)
    if published:
        served.serve(write_id)
    return results.withColumn("published", F.lit(published))


def canceled_orders_fact_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact built from ``root`` under a name of this run; return its graded tests.

    ``published`` tells whether the new fact is served; with an error-level failure it is not.
    """
    serving = run_folder(spark, "canceled-orders-fact")
    return publish_fact(spark, canceled_orders_fact(spark, root), serving, view=serving.rsplit("/", 1)[1].replace("-", "_"))


# ---- rows set aside ---------------------------------------------------------------


def split_fact(spark: SparkSession, fact: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store the fact rows that fail an error-level test apart from the sound ones.

    Returns (clean, quarantine), stored as ``clean`` and ``quarantine`` under ``target``.  Clean
    rows are unchanged and can be published; quarantined ones also name their ``failed_tests``.
    """
    shared_dir(spark)
    # The fact is built once and then split.
    tested = fact.withColumn("failed_tests", failed_tests(fact_rules())).checkpoint(eager=True)
    sound = F.size("failed_tests") == 0
    parts = []
    for name, rows in (("clean", tested.where(sound).drop("failed_tests")), ("quarantine", tested.where(~sound))):
        table = CommittedTable(spark, f"{target}/{name}", rows.schema)
        table.write(rows, kind="replace")
        parts.append(table.read())
    return parts[0], parts[1]


def fact_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set failing fact rows aside; return each quarantined item with the tests that its rows fail."""
    _, quarantine = split_fact(spark, canceled_orders_fact(spark, root), run_folder(spark, "split-fact"))
    tests = F.array_sort(F.collect_set("test")).alias("failed_tests")
    return quarantine.select("order_id", "item_id", F.explode("failed_tests").alias("test")).groupBy("order_id", "item_id").agg(tests)


# ---- reference SQL (DuckDB) ---------------------------------------------------



def _rule_sql(rule: Rule, table: str) -> str:
    c = rule.column
    if rule.check == "not_empty":
        failures = f"CASE WHEN (SELECT count(*) FROM {table}) = 0 THEN 1 ELSE 0 END"
    elif rule.check == "not_null":
        failures = f"(SELECT count(*) FROM {table} WHERE {c} IS NULL)"
    elif rule.check == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
    elif rule.check == "accepted_values":
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in rule.values)
        failures = f"(SELECT count(DISTINCT {c}) FROM {table} WHERE {c} NOT IN ({values}))"
    elif rule.check == "non_negative":
        failures = f"(SELECT count(*) FROM {table} WHERE {c} < 0)"
    else:
        failures = f"(SELECT count(*) FROM {table} WHERE {c} <= 0)"
    return (
        f"SELECT '{c}' AS column_name, '{rule.check}' AS \"check\", '{rule.severity}' AS severity, "
        f"{failures} AS failures, CASE WHEN {failures} = 0 THEN 'pass' ELSE '{rule.severity}' END AS status"
    )


def checks_sql(table_sql: str, rules: list[Rule]) -> str:
    """SQL grading ``rules`` on the rows of ``table_sql``."""
    return f"WITH checked AS ({table_sql})\n" + "\nUNION ALL\n".join(_rule_sql(r, "checked") for r in rules)


CANCELED_ORDERS_FACT_SQL = (
    f"WITH report AS ({CANCELED_ITEMS_REPORT_SQL})\nSELECT "
    + ", ".join(f"{src} AS {dst}" for src, dst in FACT_COLUMNS)
    + " FROM report"
)
CANCELED_ORDERS_CHECKS_SQL = checks_sql(CANCELED_ORDERS_SQL, canceled_orders_rules())
CANCELED_ITEMS_REPORT_CHECKS_SQL = checks_sql(CANCELED_ITEMS_REPORT_SQL, report_rules())
CANCELED_ORDERS_FACT_CHECKS_SQL = checks_sql(CANCELED_ORDERS_FACT_SQL, fact_rules())


def _freshness_sql() -> str:
    as_of = FRESHNESS_AS_OF.strftime("%Y-%m-%d %H:%M:%S+00")
    parts = []
    for r in FRESHNESS_RULES:
        age = f"(epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(max({r.column}))) / 3600000000.0"
        parts.append(
            f"SELECT '{r.source}' AS source, count(*) AS row_count, max({r.column}) AS newest_loaded_at, {age} AS age_hours, "
            f"CASE WHEN max({r.column}) IS NULL THEN 'error' WHEN {age} <= {r.warn_hours} THEN 'pass' "
            f"WHEN {age} <= {r.error_hours} THEN 'warn' ELSE 'error' END AS status FROM {r.source}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_FRESHNESS_SQL = _freshness_sql()

SOURCE_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'error' END AS status FROM {t}"
    for t in INPUT_TABLES
)


def _failed_tests_sql(rules: list[Rule]) -> str:
    """DuckDB list of the error-level tests that a row fails, as ``column:test``."""
    fails = {"not_null": "{c} IS NULL", "non_negative": "{c} < 0", "positive": "{c} <= 0"}
    cases = []
    for r in rules:
        if r.severity != "error" or r.column == "*":
            continue
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in r.values)
        test = fails.get(r.check, "{c} NOT IN (" + values + ")").format(c=r.column)
        cases.append(f"CASE WHEN {test} THEN '{r.column}:{r.check}' END")
    return f"[x FOR x IN [{', '.join(cases)}] IF x IS NOT NULL]"


FACT_ROW_QUARANTINE_SQL = f"""WITH fact AS ({CANCELED_ORDERS_FACT_SQL}),
failed AS (SELECT order_id, item_id, unnest({_failed_tests_sql(fact_rules())}) AS test FROM fact)
SELECT order_id, item_id, list(DISTINCT test ORDER BY test) AS failed_tests FROM failed GROUP BY ALL"""
