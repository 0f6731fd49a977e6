"""Seller trends over time: rolling and cumulative cancellations, ranks, spikes.

Windows here run over per-seller *daily or monthly aggregates*, never over
raw rows, so a window partition holds at most one row per calendar day or
month of one seller, however many orders the seller has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.functions.columns import normalize_code
from cancellens.operators.order_stats import dense_rank_within
from cancellens.plans.attribution import _reported
from cancellens.plans.metrics import SELLER_MONTH_SQL, canceled_value_by_seller_month
from cancellens.plans.report import REPORTED_CTE
from cancellens.sources.tables import read_table


def seller_days(reported: DataFrame) -> DataFrame:
    """Canceled orders and their total per seller and cancel date."""
    return reported.groupBy("customer_id", F.to_date("updated_ts").alias("cancel_date")).agg(
        F.count(F.lit(1)).alias("day_orders"), F.sum("total_amount").alias("day_total")
    )


def _day_number(c: str = "cancel_date") -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def seller_rolling_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Daily canceled orders per seller with trailing seven-calendar-day totals."""
    days = seller_days(_reported(spark, root)).withColumn("_day", _day_number())
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "customer_id",
        "cancel_date",
        "day_orders",
        F.sum("day_orders").over(w).cast("bigint").alias("rolling_7d_orders"),
        F.sum("day_total").over(w).cast("decimal(29,2)").alias("rolling_7d_total"),
    )


def seller_cumulative_canceled_value(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each seller's canceled order value, month by month."""
    months = canceled_value_by_seller_month(spark, root)
    w = Window.partitionBy("customer_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "customer_id",
        "month",
        F.row_number().over(w).alias("month_index"),
        "canceled_total",
        F.sum("canceled_total").over(upto).cast("decimal(38,2)").alias("cumulative_total"),
        F.sum("canceled_orders").over(upto).cast("bigint").alias("cumulative_orders"),
    )


def seller_rank_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked within their CRM country by canceled order value.

    The dense rank is computed by distributed ranking of the distinct totals
    of each country, so one large country is not ranked by a single task.
    """
    reported = _reported(spark, root)
    per_seller = reported.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("canceled_orders"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast("decimal(29,2)").alias("canceled_total"),
    )
    countries = read_table(spark, root, "accounts").select(
        F.col("cid").alias("a_cid"), normalize_code("country_code").alias("country")
    ).distinct()
    rows = per_seller.join(countries, F.col("customer_id") == F.col("a_cid"), "left").select(
        "country", "customer_id", "canceled_orders", "canceled_total"
    ).distinct()
    ranked = dense_rank_within(rows, ["country"], "canceled_total", descending=True, name="value_rank")
    return ranked.select("country", "customer_id", "canceled_orders", "canceled_total", "value_rank")


def seller_cancellation_spikes(spark: SparkSession, root: str, window_days: int = 28) -> DataFrame:
    """Seller-days far above the seller's own trailing daily average.

    The baseline covers the ``window_days`` calendar days before the day,
    missing days counting as zero.  Mean and population variance come from
    integer sums over the sparse daily rows: mean = S / N and
    variance = (N Q - S^2) / N^2, so a zero variance is detected exactly.
    """
    days = seller_days(_reported(spark, root)).withColumn("_day", _day_number())
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-window_days, -1)
    n = F.lit(window_days)
    s = F.coalesce(F.sum("day_orders").over(w), F.lit(0))
    q = F.coalesce(F.sum(F.col("day_orders") * F.col("day_orders")).over(w), F.lit(0))
    rows = days.select("customer_id", "cancel_date", "day_orders", s.alias("_s"), q.alias("_q"))
    var_num = n * F.col("_q") - F.col("_s") * F.col("_s")
    mean = F.col("_s").cast("double") / n.cast("double")
    std = F.sqrt(var_num.cast("double")) / n.cast("double")
    z = F.when(var_num != 0, (F.col("day_orders").cast("double") - mean) / std)
    graded = rows.select(
        "customer_id",
        "cancel_date",
        F.col("day_orders").cast("bigint").alias("day_orders"),
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        z.alias("z"),
    )
    return graded.where((F.col("z") >= 3) | (F.col("z").isNull() & (F.col("day_orders") >= 5)))


# ---- reference SQL (DuckDB) ---------------------------------------------------


_DAYS_CTE = """,
days AS (
    SELECT customer_id, CAST(updated_ts AS DATE) AS cancel_date, count(*) AS day_orders, sum(total_amount) AS day_total
    FROM reported GROUP BY ALL
)"""

SELLER_ROLLING_CANCELLATIONS_SQL = "WITH " + REPORTED_CTE + _DAYS_CTE + """
SELECT d.customer_id, d.cancel_date, d.day_orders,
       (SELECT sum(e.day_orders) FROM days e WHERE e.customer_id = d.customer_id
            AND e.cancel_date BETWEEN d.cancel_date - INTERVAL 6 DAY AND d.cancel_date) AS rolling_7d_orders,
       (SELECT sum(e.day_total) FROM days e WHERE e.customer_id = d.customer_id
            AND e.cancel_date BETWEEN d.cancel_date - INTERVAL 6 DAY AND d.cancel_date) AS rolling_7d_total
FROM days d"""

SELLER_CUMULATIVE_CANCELED_VALUE_SQL = "WITH " + REPORTED_CTE + ", months AS (" + SELLER_MONTH_SQL + """)
SELECT customer_id, month, row_number() OVER w AS month_index, canceled_total,
       sum(canceled_total) OVER w AS cumulative_total, sum(canceled_orders) OVER w AS cumulative_orders
FROM months WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SELLER_RANK_BY_COUNTRY_SQL = "WITH " + REPORTED_CTE + r""",
per_seller AS (
    SELECT customer_id, count(*) AS canceled_orders, sum(COALESCE(total_amount, 0)) AS canceled_total
    FROM reported GROUP BY customer_id
),
countries AS (
    SELECT DISTINCT cid, NULLIF(upper(regexp_replace(country_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS country
    FROM accounts
),
rows AS (SELECT DISTINCT c.country, s.customer_id, s.canceled_orders, s.canceled_total
         FROM per_seller s LEFT JOIN countries c ON c.cid = s.customer_id)
SELECT country, customer_id, canceled_orders, canceled_total,
       dense_rank() OVER (PARTITION BY country ORDER BY canceled_total DESC) AS value_rank
FROM rows"""

SELLER_CANCELLATION_SPIKES_SQL = "WITH " + REPORTED_CTE + _DAYS_CTE + """,
base AS (
    SELECT d.customer_id, d.cancel_date, d.day_orders,
        COALESCE((SELECT sum(e.day_orders) FROM days e WHERE e.customer_id = d.customer_id
            AND e.cancel_date BETWEEN d.cancel_date - INTERVAL 28 DAY AND d.cancel_date - INTERVAL 1 DAY), 0) AS s,
        COALESCE((SELECT sum(e.day_orders * e.day_orders) FROM days e WHERE e.customer_id = d.customer_id
            AND e.cancel_date BETWEEN d.cancel_date - INTERVAL 28 DAY AND d.cancel_date - INTERVAL 1 DAY), 0) AS q
    FROM days d
),
graded AS (
    SELECT customer_id, cancel_date, day_orders, s / 28.0 AS baseline_mean,
           sqrt(q / 28.0 - (s / 28.0) * (s / 28.0)) AS baseline_std,
           CASE WHEN 28 * q - s * s <> 0 THEN (day_orders - s / 28.0) / sqrt(q / 28.0 - (s / 28.0) * (s / 28.0)) END AS z
    FROM base
)
SELECT * FROM graded WHERE z >= 3 OR (z IS NULL AND day_orders >= 5)"""
