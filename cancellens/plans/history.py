"""What the snapshot feed says about orders over time.

Latest state, status intervals and transitions, reinstatements after a
cancellation, revisions of totals, late deliveries, orders lost to the ERP
filter or missing fees, drift of the insert-only table from a rebuild, and
validation of raw snapshots before loading.  Windows here are partitioned by
order number; an order has a handful of snapshots, so no window partition
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.functions.columns import eligible_source, snapshot_ordinal
from cancellens.operators.dedup import first_per_key
from cancellens.plans.orders import (
    INCREMENTAL_CUTOFF,
    build_canceled_orders,
    canceled_orders_cte,
    canceled_snapshots,
    cancellations,
    fee_snapshots,
    read_feeds,
)
from cancellens.schemas import CANCELED_ORDER_COLUMNS, FEE_COLUMNS, FEED_MONEY, TIE_COLUMNS
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


# ---- latest state ------------------------------------------------------------------


def latest_states(feed: DataFrame) -> DataFrame:
    """Latest snapshot of every order (highest ordinal, then latest update)."""
    rows = feed.where(F.col("order_number").isNotNull()).withColumn("ordinal", snapshot_ordinal())
    payload = ["customer_id", "order_status", "cancel_reason", "updated_ts", "total_amount"]
    latest = F.max(F.struct(F.col("ordinal"), F.col("updated_ts").alias("_ts"), *[F.col(c) for c in payload]))
    return rows.groupBy("order_number").agg(latest.alias("_row"), F.count(F.lit(1)).alias("snapshot_rows")).select(
        "order_number", *[F.col(f"_row.{c}").alias(c) for c in payload], "snapshot_rows"
    )


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of every order in the feed, with its number of snapshots."""
    return latest_states(_feed(spark, root))


def post_cancel_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders whose total changed after the first cancellation."""
    first = cancellations(spark, root).where(F.col("order_number").isNotNull()).select(
        "order_number", F.col("total_amount").alias("first_cancel_total")
    )
    latest = latest_states(_feed(spark, root)).select(
        F.col("order_number").alias("l_on"), F.col("total_amount").alias("latest_total"), F.col("order_status").alias("latest_status")
    )
    rows = first.join(latest, F.col("order_number") == F.col("l_on"))
    return rows.where(~F.col("first_cancel_total").eqNullSafe(F.col("latest_total"))).select(
        "order_number",
        "first_cancel_total",
        "latest_total",
        "latest_status",
        (F.col("latest_total") - F.col("first_cancel_total")).alias("change"),
    )


# ---- status history -------------------------------------------------------------------


def status_intervals(feed: DataFrame) -> DataFrame:
    """One row per run of equal statuses of an order, with validity interval."""
    rows = (
        feed.where(F.col("order_number").isNotNull() & F.col("updated_ts").isNotNull() & F.col("order_status").isNotNull())
        .select("order_number", "updated_ts", "order_status", snapshot_ordinal().alias("ordinal"))
        .distinct()
    )
    w = Window.partitionBy("order_number").orderBy("updated_ts", "ordinal", "order_status")
    starts = rows.withColumn("_prev", F.lag("order_status").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("order_status"))
    )
    seq_w = Window.partitionBy("order_number").orderBy("updated_ts", "ordinal", "order_status")
    intervals = starts.select(
        "order_number",
        F.row_number().over(seq_w).alias("seq"),
        F.col("order_status").alias("status"),
        F.col("updated_ts").alias("valid_from"),
    )
    by_seq = Window.partitionBy("order_number").orderBy("seq")
    return intervals.withColumn("valid_to", F.lead("valid_from").over(by_seq)).select(
        "order_number", F.col("seq").cast("int").alias("seq"), "status", "valid_from", "valid_to"
    )


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status intervals per order: one row per run of equal statuses, valid until the next."""
    return status_intervals(_feed(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often orders move from one status to the next, including back from Canceled."""
    intervals = status_intervals(_feed(spark, root))
    w = Window.partitionBy("order_number").orderBy("seq")
    pairs = intervals.select(
        "order_number", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status")
    ).where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_number").alias("orders")
    )


def reinstated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders that a later snapshot shows active again."""
    first = cancellations(spark, root).where(F.col("order_number").isNotNull()).select(
        "order_number", F.col("updated_ts").alias("canceled_at"), F.col("ordinal").alias("c_ordinal")
    )
    feed = _feed(spark, root).where(F.col("updated_ts").isNotNull() & F.col("order_number").isNotNull()).select(
        F.col("order_number").alias("f_on"), "updated_ts", "order_status", snapshot_ordinal().alias("ordinal")
    )
    folded = F.lower(F.regexp_replace(F.col("order_status"), r"(?U)^\s+|\s+$", ""))
    later = (F.col("ordinal") > F.col("c_ordinal")) | (
        (F.col("ordinal") == F.col("c_ordinal")) & (F.col("updated_ts") > F.col("canceled_at"))
    )
    active = F.col("order_status").isNotNull() & ~folded.isin("canceled", "cancelled")
    rows = first.join(feed, F.col("order_number") == F.col("f_on")).where(later & active)
    return first_per_key(
        rows, ["order_number"], [F.col("ordinal"), F.col("updated_ts"), F.col("order_status")],
        ["canceled_at", "updated_ts", "order_status"],
    ).select(
        "order_number", "canceled_at", F.col("updated_ts").alias("reinstated_at"), F.col("order_status").alias("reinstated_status")
    )


# ---- deliveries and filters ----------------------------------------------------------------


def folder_date() -> F.Column:
    """Calendar date of a snapshot's delivery folder; NULL when not a valid date."""
    y, m, d = (F.col(c).try_cast("int") for c in ("partition_0", "partition_1", "partition_2"))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    valid = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery folder: rows, rows describing an earlier day, and the largest lag."""
    rows = _feed(spark, root).select(folder_date().alias("folder_date"), F.to_date("updated_ts").alias("_d")).where(
        F.col("folder_date").isNotNull()
    )
    late = F.col("_d").isNotNull() & (F.col("_d") < F.col("folder_date"))
    return rows.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff(F.col("folder_date"), F.col("_d")))).cast("int").alias("max_lag_days"),
    )


def erp_excluded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders canceled in the feed but left out only because of the ERP filter."""
    candidates = _feed(spark, root).where(
        F.col("order_number").isNotNull()
        & (F.col("order_status") == "Canceled")
        & F.col("placed_ts").isNotNull()
        & F.col("updated_ts").isNotNull()
    )
    per_order = candidates.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("canceled_rows"),
        F.min("customer_id").alias("customer_id"),
        F.max(F.coalesce(eligible_source(), F.lit(False)).cast("int")).alias("_eligible"),
    )
    return per_order.where(F.col("_eligible") == 0).select("order_number", "customer_id", "canceled_rows")


def orders_missing_fees(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders with a NULL delivery fee or insurance, and why."""
    feed, extended = read_feeds(spark, root)
    orders = build_canceled_orders(feed, extended).where(
        F.col("order_number").isNotNull()
        & (F.col("retail_delivery_fee").isNull() | F.col("shipping_insurance_amount").isNull())
    )
    with_fee_rows = (
        fee_snapshots(extended)
        .where(F.col("order_number").isNotNull())
        .select(F.col("order_number").alias("e_on"))
        .distinct()
        .withColumn("_has", F.lit(True))
    )
    rows = orders.join(with_fee_rows, F.col("order_number") == F.col("e_on"), "left")
    return rows.select(
        "order_number",
        F.when(F.col("_has").isNull(), "no_extended_row").otherwise("null_fee").alias("reason"),
        F.col("retail_delivery_fee").isNull().alias("fee_missing"),
        F.col("shipping_insurance_amount").isNull().alias("insurance_missing"),
    )


def _both_picks(snapshots: DataFrame, payload: list[str], cutoff: int) -> DataFrame:
    """Each order's first row before ``cutoff`` (``early``) and of all rows (``late``), in one grouping."""
    row = F.struct("ordinal", F.col("updated_ts").isNull().alias("_unknown"), F.col("updated_ts").alias("_at"), *payload)
    return snapshots.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.min(F.when(F.col("ordinal") < cutoff, row)).alias("early"), F.min(row).alias("late")
    )


def incremental_vs_full_drift(spark: SparkSession, root: str, cutoff: int = INCREMENTAL_CUTOFF) -> DataFrame:
    """Orders whose insert-only row differs from a full rebuild, and in which columns.

    Only orders that were loaded before ``cutoff`` can differ: later ones are picked from all rows.
    """
    feed, extended = read_feeds(spark, root)
    orders = _both_picks(canceled_snapshots(feed), TIE_COLUMNS, cutoff).where(F.col("early").isNotNull())
    fees = _both_picks(fee_snapshots(extended), FEE_COLUMNS, cutoff).withColumnsRenamed({"early": "early_fees", "late": "late_fees"})
    joined = orders.join(fees, "order_number", "left")
    sides = {c: ("early_fees", "late_fees") if c in FEE_COLUMNS else ("early", "late") for c in CANCELED_ORDER_COLUMNS[1:]}
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")), F.lit(c)) for c, (a, b) in sides.items()])
    )
    return joined.select("order_number", diffs.alias("differs_in")).where(F.size("differs_in") > 0)


# ---- validation before loading ------------------------------------------------------------

FEED_STATUSES = ["Placed", "Processing", "Shipped", "Canceled"]
ROW_RULES = ["null_order_number", "null_placed_ts", "null_updated_ts", "bad_folder", "unknown_status", "negative_amount"]


def _rule_flags() -> dict[str, F.Column]:
    digits = {
        "partition_0": r"^[0-9]{4}$",
        "partition_1": r"^[0-9]{2}$",
        "partition_2": r"^[0-9]{2}$",
    }
    shape_ok = None
    for c, pattern in digits.items():
        ok = F.coalesce(F.col(c).rlike(pattern), F.lit(False))
        shape_ok = ok if shape_ok is None else shape_ok & ok
    negative = None
    for c in FEED_MONEY:
        neg = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = neg if negative is None else negative | neg
    return {
        "null_order_number": F.col("order_number").isNull(),
        "null_placed_ts": F.col("placed_ts").isNull(),
        "null_updated_ts": F.col("updated_ts").isNull(),
        "bad_folder": ~shape_ok | folder_date().isNull(),
        "unknown_status": F.col("order_status").isNull() | ~F.col("order_status").isin(*FEED_STATUSES),
        "negative_amount": negative,
    }


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check raw snapshots; return (summary per rule, quarantined rows, passed rows).

    Quarantined rows fail any rule other than ``repeated_row`` and carry the
    names of the rules they fail in ``failed_rules``; passed rows are the
    other rows, unchanged.
    """
    flags = _rule_flags()
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    tagged = feed.withColumn("failed_rules", failed)
    quarantine = tagged.where(F.size("failed_rules") > 0)
    passed = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    # One pass: group identical rows (map-side combined), then weigh each
    # distinct row's rule flags by its number of copies.
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    both = copies.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("table_rows"),
        *[F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).alias(name) for name, cond in flags.items()],
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("failing_rows"))
                for name in [*ROW_RULES, "repeated_row"]
            ]
        )
    )
    summary = both.select(rows.alias("r"), F.col("table_rows").cast("bigint").alias("table_rows")).select(
        "r.rule", "r.failing_rows", "table_rows"
    )
    return summary, quarantine, passed


def store_validated(spark: SparkSession, feed: DataFrame, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``feed`` into committed tables ``quarantine`` and ``passed`` under ``target``.

    Returns the rule summary and both tables as written.  Loads then read ``passed``,
    whose rows and columns are those of the feed.
    """
    summary, *parts = validate_feed(feed)
    tables = [CommittedTable(spark, f"{target}/{name}", rows.schema) for name, rows in zip(("quarantine", "passed"), parts)]
    for table, rows in zip(tables, parts):
        table.write(rows, kind="replace")
    return summary, *(table.read() for table in tables)


def feed_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed, write its passed and quarantined rows as tables, and return the rule summary."""
    summary, _, _ = store_validated(spark, _feed(spark, root), run_folder(spark, "validated-feed"))
    return summary


# ---- reference SQL (DuckDB) ---------------------------------------------------

_ORDINAL = "CAST(partition_0 || partition_1 || partition_2 AS BIGINT)"

_LATEST_CTE = f"""
latest AS (
    SELECT order_number, customer_id, order_status, cancel_reason, updated_ts, total_amount, snapshot_rows FROM (
        SELECT *, count(*) OVER (PARTITION BY order_number) AS snapshot_rows,
               row_number() OVER (PARTITION BY order_number ORDER BY {_ORDINAL} DESC, updated_ts DESC NULLS LAST,
                   customer_id DESC NULLS LAST, order_status DESC NULLS LAST, cancel_reason DESC NULLS LAST,
                   total_amount DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_number IS NOT NULL
    ) WHERE rn = 1
)"""

ORDER_CURRENT_STATE_SQL = "WITH " + _LATEST_CTE + "\nSELECT * FROM latest"

POST_CANCEL_REVISIONS_SQL = "WITH " + canceled_orders_cte() + "," + _LATEST_CTE + """
SELECT c.order_number, c.total_amount AS first_cancel_total, l.total_amount AS latest_total,
       l.order_status AS latest_status, l.total_amount - c.total_amount AS change
FROM canceled_orders c JOIN latest l USING (order_number)
WHERE c.total_amount IS DISTINCT FROM l.total_amount"""

_INTERVALS_CTE = f"""
snaps AS (
    SELECT DISTINCT order_number, updated_ts, order_status, {_ORDINAL} AS ordinal FROM order_feed
    WHERE order_number IS NOT NULL AND updated_ts IS NOT NULL AND order_status IS NOT NULL
),
marked AS (
    SELECT *, lag(order_status) OVER (PARTITION BY order_number ORDER BY updated_ts, ordinal, order_status) AS prev FROM snaps
),
starts AS (
    SELECT order_number, order_status AS status, updated_ts AS valid_from,
           row_number() OVER (PARTITION BY order_number ORDER BY updated_ts, ordinal, order_status) AS seq
    FROM marked WHERE prev IS NULL OR prev <> order_status
),
intervals AS (
    SELECT order_number, seq, status, valid_from,
           lead(valid_from) OVER (PARTITION BY order_number ORDER BY seq) AS valid_to
    FROM starts
)"""

ORDER_STATUS_HISTORY_SQL = "WITH " + _INTERVALS_CTE + "\nSELECT order_number, seq, status, valid_from, valid_to FROM intervals"

STATUS_TRANSITION_COUNTS_SQL = "WITH " + _INTERVALS_CTE + """,
pairs AS (
    SELECT order_number, lag(status) OVER (PARTITION BY order_number ORDER BY seq) AS from_status, status AS to_status
    FROM intervals
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_number) AS orders
FROM pairs WHERE from_status IS NOT NULL GROUP BY ALL"""

REINSTATED_ORDERS_SQL = "WITH " + canceled_orders_cte() + f""",
chosen AS (
    SELECT order_number, updated_ts AS canceled_at, CAST(partition_0 || partition_1 || partition_2 AS BIGINT) AS c_ordinal
    FROM canceled_orders_feed WHERE rn = 1 AND order_number IS NOT NULL
),
later AS (
    SELECT c.order_number, c.canceled_at, f.updated_ts, f.order_status, {_ORDINAL} AS ordinal
    FROM chosen c JOIN order_feed f ON f.order_number = c.order_number
    WHERE f.updated_ts IS NOT NULL
      AND ({_ORDINAL} > c.c_ordinal OR ({_ORDINAL} = c.c_ordinal AND f.updated_ts > c.canceled_at))
      AND f.order_status IS NOT NULL
      AND lower(regexp_replace(f.order_status, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) NOT IN ('canceled', 'cancelled')
)
SELECT order_number, canceled_at, updated_ts AS reinstated_at, order_status AS reinstated_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY ordinal, updated_ts, order_status) AS rn FROM later
) WHERE rn = 1"""

_FOLDER_DATE = """CASE WHEN try_cast(partition_0 AS INTEGER) BETWEEN 1 AND 9999 AND try_cast(partition_1 AS INTEGER) IS NOT NULL
      AND try_cast(partition_2 AS INTEGER) IS NOT NULL
    THEN CAST(try_strptime(printf('%04d-%02d-%02d', try_cast(partition_0 AS INTEGER), try_cast(partition_1 AS INTEGER),
                                  try_cast(partition_2 AS INTEGER)), '%Y-%m-%d') AS DATE) END"""

LATE_SNAPSHOTS_SQL = f"""
WITH f AS (SELECT {_FOLDER_DATE} AS folder_date, CAST(updated_ts AS DATE) AS d FROM order_feed)
SELECT folder_date, count(*) AS rows,
       count(*) FILTER (WHERE d IS NOT NULL AND d < folder_date) AS late_rows,
       max(CASE WHEN d IS NOT NULL AND d < folder_date THEN date_diff('day', d, folder_date) END) AS max_lag_days
FROM f WHERE folder_date IS NOT NULL GROUP BY folder_date"""

ERP_EXCLUDED_ORDERS_SQL = """
SELECT order_number, min(customer_id) AS customer_id, count(*) AS canceled_rows
FROM order_feed
WHERE order_number IS NOT NULL AND order_status = 'Canceled' AND placed_ts IS NOT NULL AND updated_ts IS NOT NULL
GROUP BY order_number
HAVING count(*) FILTER (WHERE order_initial_source <> 'ERP' OR order_final_source <> 'ERP') = 0"""

ORDERS_MISSING_FEES_SQL = "WITH " + canceled_orders_cte() + """
SELECT c.order_number,
       CASE WHEN EXISTS (SELECT 1 FROM canceled_orders_fees e WHERE e.order_number = c.order_number)
            THEN 'null_fee' ELSE 'no_extended_row' END AS reason,
       c.retail_delivery_fee IS NULL AS fee_missing, c.shipping_insurance_amount IS NULL AS insurance_missing
FROM canceled_orders c
WHERE c.order_number IS NOT NULL AND (c.retail_delivery_fee IS NULL OR c.shipping_insurance_amount IS NULL)"""


def _drift_sql() -> str:
    from cancellens.plans.orders import INCREMENTAL_CTE

    checks = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in CANCELED_ORDER_COLUMNS[1:])
    return "WITH " + INCREMENTAL_CTE + f""",
diffs AS (
    SELECT a.order_number, list_filter([{checks}], lambda x: x IS NOT NULL) AS differs_in
    FROM incremental a JOIN canceled_orders b ON a.order_number = b.order_number
)
SELECT * FROM diffs WHERE len(differs_in) > 0"""


INCREMENTAL_VS_FULL_DRIFT_SQL = _drift_sql()

_NEGATIVE = " OR ".join(f"COALESCE({c} < 0, FALSE)" for c in FEED_MONEY)

FEED_SNAPSHOT_VALIDATION_SQL = f"""
WITH flags AS (
    SELECT order_number IS NULL AS null_order_number, placed_ts IS NULL AS null_placed_ts,
           updated_ts IS NULL AS null_updated_ts,
           NOT (COALESCE(regexp_full_match(partition_0, '[0-9]{{4}}'), FALSE)
                AND COALESCE(regexp_full_match(partition_1, '[0-9]{{2}}'), FALSE)
                AND COALESCE(regexp_full_match(partition_2, '[0-9]{{2}}'), FALSE))
             OR ({_FOLDER_DATE}) IS NULL AS bad_folder,
           order_status IS NULL OR order_status NOT IN ('Placed', 'Processing', 'Shipped', 'Canceled') AS unknown_status,
           {_NEGATIVE} AS negative_amount
    FROM order_feed
),
repeats AS (SELECT (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS extra),
total AS (SELECT count(*) AS table_rows FROM order_feed)
SELECT rule, failing_rows, (SELECT table_rows FROM total) AS table_rows FROM (
    SELECT 'null_order_number' AS rule, count(*) FILTER (WHERE null_order_number) AS failing_rows FROM flags
    UNION ALL SELECT 'null_placed_ts', count(*) FILTER (WHERE null_placed_ts) FROM flags
    UNION ALL SELECT 'null_updated_ts', count(*) FILTER (WHERE null_updated_ts) FROM flags
    UNION ALL SELECT 'bad_folder', count(*) FILTER (WHERE bad_folder) FROM flags
    UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE unknown_status) FROM flags
    UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE negative_amount) FROM flags
    UNION ALL SELECT 'repeated_row', COALESCE((SELECT extra FROM repeats), 0)
)"""
