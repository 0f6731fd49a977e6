"""What became of every order, canceled or not, and what that tells about buyers and channels.

``order_outcomes`` reduces the snapshot feed to one narrow row per order in a single pass.
The jobs built on it answer: what was known about an order's seller and buyer when it was
placed; did a canceled sale come back; how long do orders stay uncanceled; and why did the
cancellation rate change.  A buyer is known by the shipping address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.functions.columns import hours_between, month_start, snapshot_ordinal
from cancellens.operators.timeline import hour_number, next_event, totals_before
from cancellens.plans.orders import canceled_orders_cte, is_cancellation
from cancellens.plans.report import items_with_id, reported_orders
from cancellens.session import shared_dir
from cancellens.sources.tables import read_table

LARGEST = 2**63 - 1


def order_outcomes(feed: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """One row per order with a known number and placement time.

    ``placed_ts`` is its earliest placement time, ``seller`` and ``address`` its smallest
    known seller and shipping address.  ``canceled_ts`` and ``canceled_seller`` come from its
    first eligible cancellation and are NULL for an order that is not canceled;
    ``last_seen_ts`` is its latest update.  With ``channels`` each row also has
    ``channel_product``, the smallest known product among the order's own channels.
    """
    rows = feed.where(F.col("order_number").isNotNull())
    product = []
    if channels is not None:
        products = channels.groupBy(F.col("hash").alias("_hash")).agg(F.min("product").alias("_product"))
        rows = rows.join(products, F.col("product_hash") == F.col("_hash"), "left")
        product = [F.min("_product").alias("channel_product")]
    first_cancel = F.struct(snapshot_ordinal(), F.col("updated_ts").alias("at"), F.col("customer_id").alias("seller"))
    return (
        rows.groupBy("order_number")
        .agg(
            F.min("placed_ts").alias("placed_ts"),
            F.min("customer_id").alias("seller"),
            F.min("shipping_address_id").alias("address"),
            F.max("updated_ts").alias("last_seen_ts"),
            F.min(F.when(is_cancellation(), first_cancel)).alias("cancel"),
            *product,
        )
        .where(F.col("placed_ts").isNotNull())
        .withColumns({"canceled_ts": F.col("cancel.at"), "canceled_seller": F.col("cancel.seller")})
        .drop("cancel")
    )


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared folder, for jobs that read them several times."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


# ---- what was known at placement ------------------------------------------------


def history_at_placement(outcomes: DataFrame) -> DataFrame:
    """Earlier orders and cancellations of each order's seller and address, at its placement."""
    orders = _kept(outcomes.select("order_number", "placed_ts", "seller", "address", "canceled_ts"))
    sides = F.explode(
        F.array(
            F.struct(F.lit("seller").alias("side"), F.col("seller").alias("id")),
            F.struct(F.lit("address").alias("side"), F.col("address").alias("id")),
        )
    ).alias("_s")
    owned = orders.select("order_number", "placed_ts", "canceled_ts", sides).select("*", "_s.*").drop("_s")
    owned = owned.where(F.col("id").isNotNull())
    placed = owned.select("side", "id", "placed_ts", F.lit(1).alias("orders"), F.lit(0).alias("cancellations"))
    # A cancellation counts once its order was placed and canceled.
    canceled = owned.where(F.col("canceled_ts").isNotNull()).select(
        "side", "id", F.greatest("placed_ts", "canceled_ts").alias("placed_ts"),
        F.lit(0).alias("orders"), F.lit(1).alias("cancellations"),
    )
    known = totals_before(
        owned.select("side", "id", "placed_ts", "order_number"),
        placed.unionByName(canceled), ["side", "id"], "placed_ts", ["orders", "cancellations"],
    )
    def of(side: str, value: str):
        return F.max(F.when(F.col("side") == side, F.col(value))).alias(f"{side}_{value}")

    # Orders without seller and address keep their row.
    alone = orders.where(F.col("seller").isNull() & F.col("address").isNull()).select("order_number", "placed_ts")
    return (
        known.unionByName(alone, allowMissingColumns=True)
        .groupBy("order_number", "placed_ts")
        .agg(*[of(side, value) for side in ("seller", "address") for value in ("orders", "cancellations")])
    )


def order_history_at_placement(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each order's seller and shipping address when it was placed."""
    return history_at_placement(order_outcomes(read_table(spark, root, "order_feed")))


# ---- sales that came back ----------------------------------------------------------


def next_orders(outcomes: DataFrame, sellers: DataFrame, order_items: DataFrame) -> DataFrame:
    """The next order to the same address after each reported cancellation (NULLs when none)."""
    orders = _kept(outcomes.select("order_number", "placed_ts", "seller", "address", "canceled_ts", "canceled_seller"))
    canceled = reported_orders(
        orders.where(F.col("canceled_ts").isNotNull()).withColumn("customer_id", F.col("canceled_seller")), sellers, order_items
    ).select("order_number", "canceled_ts", "address", "seller", F.col("placed_ts").alias("own_placed_ts"))
    canceled = _kept(canceled)
    # An order placed after its own cancellation (by its data) could find itself, so it
    # also asks for the order after itself.
    places = F.array(F.struct(F.col("canceled_ts").alias("placed_ts"), F.lit(LARGEST).alias("tie")))
    own = F.array(F.struct(F.col("own_placed_ts").alias("placed_ts"), F.col("order_number").alias("tie")))
    places = F.when(F.col("own_placed_ts") > F.col("canceled_ts"), F.concat(places, own)).otherwise(places)
    questions = (
        canceled.where(F.col("address").isNotNull()).withColumn("_at", F.explode(places)).select("*", "_at.*")
        .drop("_at", "own_placed_ts")
    )
    events = orders.where(F.col("address").isNotNull()).select(
        "address", "placed_ts", F.col("order_number").alias("tie"), F.col("seller").alias("next_seller"),
        F.col("canceled_ts").isNotNull().alias("next_canceled"),
    )
    found = next_event(questions, events, ["address"], "placed_ts", "tie", ["next_seller", "next_canceled"])
    other = F.min(F.when(F.col("next.tie") != F.col("order_number"), F.col("next"))).alias("next")
    found = found.groupBy("order_number", "canceled_ts", "seller").agg(other)
    alone = canceled.where(F.col("address").isNull()).select("order_number", "canceled_ts", "seller")
    return found.unionByName(alone, allowMissingColumns=True).select(
        "order_number",
        "canceled_ts",
        F.col("next.tie").alias("next_order_number"),
        hours_between("canceled_ts", "next.placed_ts").alias("hours_to_next"),
        (F.col("seller") == F.col("next.next_seller")).alias("same_seller"),
        F.col("next.next_canceled").alias("next_canceled"),
    )


def reorders_after_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """The next order to the same shipping address after each reported cancellation."""
    return next_orders(
        order_outcomes(read_table(spark, root, "order_feed")),
        read_table(spark, root, "sellers"), read_table(spark, root, "order_items"),
    )


def replaced_parts(links: DataFrame, order_items: DataFrame) -> DataFrame:
    """Parts of the next order that stand in for canceled parts of the same category.

    ``links`` are rows of ``next_orders``.  A canceled part that the next order also holds
    was bought again and has no replacement.
    """
    items = items_with_id(order_items).select(
        "order_number", F.col("product_id_stripped").alias("part"), F.col("rp_category").alias("category")
    ).dropna().distinct()
    canceled = (
        links.where(F.col("next_order_number").isNotNull())
        .join(items, "order_number")
        .select("order_number", "next_order_number", "next_canceled", F.col("part").alias("canceled_part"), "category")
    )
    bought = items.withColumnRenamed("order_number", "next_order_number")
    again = bought.select("next_order_number", F.col("part").alias("canceled_part")).distinct()
    return (
        canceled.join(again, ["next_order_number", "canceled_part"], "left_anti")
        .join(bought.withColumnRenamed("part", "replacement_part"), ["next_order_number", "category"])
        # A part listed under two categories may pair with the same part twice.
        .groupBy("canceled_part", "replacement_part", "order_number").agg(F.max("next_canceled").alias("next_canceled"))
        .groupBy("canceled_part", "replacement_part")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(~F.col("next_canceled")).alias("kept_orders"))
    )


def part_substitutions(spark: SparkSession, root: str) -> DataFrame:
    """Which parts buyers order in place of canceled ones."""
    return replaced_parts(reorders_after_cancellation(spark, root), read_table(spark, root, "order_items"))


def returning_buyers(outcomes: DataFrame, days: int = 60) -> DataFrame:
    """How many buyers order again within ``days``, by whether their first order was canceled.

    Only buyers whose first order lies at least ``days`` before the latest placement of all
    orders are counted, so that every one had the same time to return.
    """
    orders = _kept(outcomes.select("order_number", "placed_ts", "address", F.col("canceled_ts").isNotNull().alias("canceled")))
    wait = F.expr(f"INTERVAL {days} DAYS")
    # One row per buyer and hour, so that a busy address is small before it meets in one task.
    hours = (
        orders.where(F.col("address").isNotNull())
        .groupBy("address", hour_number("placed_ts").alias("hour"))
        .agg(F.min(F.struct("placed_ts", "order_number", "canceled")).alias("first"), F.max("placed_ts").alias("last_ts"))
        .withColumn("start", F.min("first").over(Window.partitionBy("address")))
    )
    # Within the first hour any later order counts; of the other hours, the earliest order.
    start = F.col("start.placed_ts")
    again = (F.col("last_ts") > start) & (F.col("first.placed_ts") <= start + wait)
    buyers = hours.groupBy("address").agg(F.min("start").alias("start"), F.max(again).alias("returned"))
    end = orders.agg(F.max("placed_ts").alias("end_ts"))
    return (
        buyers.join(F.broadcast(end), start <= F.col("end_ts") - wait)
        .groupBy(month_start("start.placed_ts").alias("month"), F.col("start.canceled").alias("first_canceled"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("returned").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("buyers"))
    )


def buyer_return_by_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Buyers who order again within 60 days, after a canceled and an uncanceled first order."""
    return returning_buyers(order_outcomes(read_table(spark, root, "order_feed")))


# ---- how long orders stay uncanceled, and what moves the rate -------------------------


def survival(outcomes: DataFrame) -> DataFrame:
    """Share of orders still uncanceled at each age in days, per channel product.

    Orders that are not canceled count as at risk up to their latest update and then leave
    without an event (the Kaplan-Meier estimate).  Orders without any update are left out.
    """
    end = F.coalesce("canceled_ts", "last_seen_ts")
    age = F.greatest(F.floor(hours_between("placed_ts", end) / 24), F.lit(0)).cast("int")
    ages = (
        outcomes.where(end.isNotNull())
        .groupBy("channel_product", age.alias("age"))
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("canceled_ts").isNotNull()).alias("canceled"))
    )
    # One row per product and day of age: windows over them are bounded by the calendar.
    group = Window.partitionBy("channel_product")
    ages = ages.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.desc("age"))))
    kept = 1 - F.col("canceled") / F.col("at_risk")
    return (
        ages.withColumn("uncanceled_share", F.product(kept).over(group.orderBy("age")))
        .where("canceled > 0")
        .select("channel_product", "age", "at_risk", "canceled", "uncanceled_share")
    )


def _channel_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return order_outcomes(read_table(spark, root, "order_feed"), read_table(spark, root, "channels"))


def cancellation_survival_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of orders still uncanceled at each age, per own channel product."""
    return survival(_channel_outcomes(spark, root))


def rate_change_drivers(outcomes: DataFrame) -> DataFrame:
    """Split each month's change of the cancellation rate over channel products.

    ``rate_effect`` is what a product's own rate changed, at its average share of orders;
    ``mix_effect`` is what its share changed, by how far its rate lies from the overall rate.
    Each month is compared with the latest earlier month that has orders, and its effects add
    up to the change.
    """
    counts = outcomes.groupBy(month_start("placed_ts").alias("month"), "channel_product").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("canceled_ts").isNotNull()).alias("k")
    )
    # From here on there is one row per month and product.
    in_order = Window.orderBy("month")
    months = counts.groupBy("month").agg(F.sum("n").alias("total"), (F.sum("k") / F.sum("n")).alias("rate"))
    months = months.withColumns(
        {f"{c}_before": F.lag(c).over(in_order) for c in ("month", "total", "rate")}
    ).where(F.col("month_before").isNotNull())
    # Every product of either month, with its counts in both.
    after = months.join(counts, "month").withColumns({"n_before": F.lit(0), "k_before": F.lit(0)})
    before = counts.select(F.col("month").alias("month_before"), "channel_product", F.col("n").alias("n_before"), F.col("k").alias("k_before"))
    before = months.join(before, "month_before").withColumns({"n": F.lit(0), "k": F.lit(0)})
    both = after.unionByName(before).groupBy(*months.columns, "channel_product").agg(
        *[F.sum(c).alias(c) for c in ("n", "k", "n_before", "k_before")]
    )
    share, share_before = F.col("n") / F.col("total"), F.col("n_before") / F.col("total_before")
    # A product absent from one month keeps its rate of the other.
    rate, rate_before = F.try_divide("k", "n"), F.try_divide("k_before", "n_before")
    rate, rate_before = F.coalesce(rate, rate_before), F.coalesce(rate_before, rate)
    return both.select(
        "month",
        "channel_product",
        F.col("n").alias("orders"),
        F.col("k").alias("canceled"),
        ((rate - rate_before) * (share + share_before) / 2).alias("rate_effect"),
        ((share - share_before) * (rate + rate_before - F.col("rate") - F.col("rate_before")) / 2).alias("mix_effect"),
    )


def cancellation_rate_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change of the cancellation rate, by products' rates and shares."""
    return rate_change_drivers(_channel_outcomes(spark, root))


# ---- reference SQL (DuckDB) ---------------------------------------------------

OUTCOMES_CTE = canceled_orders_cte() + """,
products AS (SELECT hash, min(product) AS product FROM channels GROUP BY hash),
outcomes AS (
    SELECT f.order_number, min(f.placed_ts) AS placed_ts, min(f.customer_id) AS seller, min(f.shipping_address_id) AS address,
           max(f.updated_ts) AS last_seen_ts, min(p.product) AS channel_product,
           (SELECT c.updated_ts FROM canceled_orders c WHERE c.order_number = f.order_number) AS canceled_ts
    FROM order_feed f LEFT JOIN products p ON p.hash = f.product_hash
    WHERE f.order_number IS NOT NULL
    GROUP BY f.order_number
    HAVING min(f.placed_ts) IS NOT NULL
)"""

ORDER_HISTORY_AT_PLACEMENT_SQL = "WITH " + OUTCOMES_CTE + """
SELECT o.order_number, o.placed_ts,
       CASE WHEN o.seller IS NOT NULL THEN (
           SELECT count(*) FROM outcomes e WHERE e.seller = o.seller AND e.placed_ts < o.placed_ts) END AS seller_orders,
       CASE WHEN o.seller IS NOT NULL THEN (
           SELECT count(*) FROM outcomes e
           WHERE e.seller = o.seller AND e.placed_ts < o.placed_ts AND e.canceled_ts < o.placed_ts) END AS seller_cancellations,
       CASE WHEN o.address IS NOT NULL THEN (
           SELECT count(*) FROM outcomes e WHERE e.address = o.address AND e.placed_ts < o.placed_ts) END AS address_orders,
       CASE WHEN o.address IS NOT NULL THEN (
           SELECT count(*) FROM outcomes e
           WHERE e.address = o.address AND e.placed_ts < o.placed_ts AND e.canceled_ts < o.placed_ts) END AS address_cancellations
FROM outcomes o"""

REORDERS_CTE = OUTCOMES_CTE + """,
reported AS (
    SELECT c.order_number, c.updated_ts AS canceled_ts FROM canceled_orders c
    WHERE c.order_number IN (SELECT order_number FROM order_items WHERE id IS NOT NULL)
      AND c.customer_id IN (SELECT id FROM sellers WHERE is_test_account = 0)
),
reorders AS (
    SELECT r.order_number, r.canceled_ts, n.order_number AS next_order_number,
           (epoch_us(n.placed_ts) - epoch_us(r.canceled_ts)) / 3600000000.0 AS hours_to_next,
           o.seller = n.seller AS same_seller,
           CASE WHEN n.order_number IS NOT NULL THEN n.canceled_ts IS NOT NULL END AS next_canceled
    FROM reported r
    JOIN outcomes o ON o.order_number = r.order_number
    LEFT JOIN outcomes n ON n.address = o.address AND n.order_number <> o.order_number AND n.placed_ts > r.canceled_ts
    QUALIFY row_number() OVER (PARTITION BY r.order_number ORDER BY n.placed_ts NULLS LAST, n.order_number) = 1
)"""

REORDERS_AFTER_CANCELLATION_SQL = "WITH " + REORDERS_CTE + "\nSELECT * FROM reorders"

PART_SUBSTITUTIONS_SQL = "WITH " + REORDERS_CTE + """,
items AS (
    SELECT DISTINCT order_number, product_id_stripped AS part, rp_category AS category FROM order_items
    WHERE id IS NOT NULL AND product_id_stripped IS NOT NULL AND rp_category IS NOT NULL AND order_number IS NOT NULL
)
SELECT c.part AS canceled_part, n.part AS replacement_part, count(DISTINCT r.order_number) AS orders,
       count(DISTINCT r.order_number) FILTER (NOT r.next_canceled) AS kept_orders
FROM reorders r
JOIN items c ON c.order_number = r.order_number
JOIN items n ON n.order_number = r.next_order_number AND n.category = c.category AND n.part <> c.part
WHERE NOT EXISTS (SELECT 1 FROM items a WHERE a.order_number = r.next_order_number AND a.part = c.part)
GROUP BY ALL"""

BUYER_RETURN_BY_FIRST_ORDER_SQL = "WITH " + OUTCOMES_CTE + """,
firsts AS (
    SELECT * FROM outcomes WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY placed_ts, order_number) = 1
),
counted AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM outcomes o
        WHERE o.address = f.address AND o.placed_ts > f.placed_ts AND o.placed_ts <= f.placed_ts + INTERVAL 60 DAY) AS again
    FROM firsts f
    WHERE f.placed_ts <= (SELECT max(placed_ts) FROM outcomes) - INTERVAL 60 DAY
)
SELECT CAST(date_trunc('month', placed_ts) AS DATE) AS month, canceled_ts IS NOT NULL AS first_canceled, count(*) AS buyers,
       count(*) FILTER (again) AS returned, count(*) FILTER (again) / count(*) AS return_rate
FROM counted GROUP BY ALL"""

CANCELLATION_SURVIVAL_BY_CHANNEL_SQL = "WITH " + OUTCOMES_CTE + """,
ages AS (
    SELECT channel_product, canceled_ts IS NOT NULL AS is_canceled,
           CAST(greatest(0, floor((epoch_us(coalesce(canceled_ts, last_seen_ts)) - epoch_us(placed_ts)) / 86400000000.0)) AS INT) AS age
    FROM outcomes WHERE coalesce(canceled_ts, last_seen_ts) IS NOT NULL
),
steps AS (
    SELECT g.channel_product, g.age, count(*) AS at_risk, count(*) FILTER (a.is_canceled AND a.age = g.age) AS canceled
    FROM (SELECT DISTINCT channel_product, age FROM ages WHERE is_canceled) g
    JOIN ages a ON a.channel_product IS NOT DISTINCT FROM g.channel_product AND a.age >= g.age
    GROUP BY ALL
)
SELECT channel_product, age, at_risk, canceled,
       product(1 - canceled / at_risk) OVER (PARTITION BY channel_product ORDER BY age) AS uncanceled_share
FROM steps"""

CANCELLATION_RATE_CHANGE_DRIVERS_SQL = "WITH " + OUTCOMES_CTE + """,
monthly AS (
    SELECT CAST(date_trunc('month', placed_ts) AS DATE) AS month, channel_product, count(*) AS n, count(canceled_ts) AS k
    FROM outcomes GROUP BY ALL
),
overall AS (
    SELECT month, sum(n) AS n, sum(k) / sum(n) AS r, lag(month) OVER (ORDER BY month) AS before FROM monthly GROUP BY month
),
pairs AS (
    SELECT a.month, a.before, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0 FROM overall a JOIN overall b ON b.month = a.before
),
sides AS (
    SELECT p.month, p.n1 AS all1, p.r1 AS rate1, p.n0 AS all0, p.r0 AS rate0, k.channel_product,
           coalesce(sum(m.n) FILTER (m.month = p.month), 0) AS n1, coalesce(sum(m.k) FILTER (m.month = p.month), 0) AS k1,
           coalesce(sum(m.n) FILTER (m.month = p.before), 0) AS n0, coalesce(sum(m.k) FILTER (m.month = p.before), 0) AS k0
    FROM pairs p CROSS JOIN (SELECT DISTINCT channel_product FROM monthly) k
    JOIN monthly m ON m.channel_product IS NOT DISTINCT FROM k.channel_product AND m.month IN (p.month, p.before)
    GROUP BY ALL
),
rates AS (
    SELECT *, CASE WHEN n1 > 0 THEN k1 / n1 ELSE k0 / n0 END AS r1, CASE WHEN n0 > 0 THEN k0 / n0 ELSE k1 / n1 END AS r0,
           n1 / all1 AS s1, n0 / all0 AS s0
    FROM sides
)
SELECT month, channel_product, n1 AS orders, k1 AS canceled, (r1 - r0) * (s0 + s1) / 2 AS rate_effect,
       (s1 - s0) * (r0 + r1 - rate0 - rate1) / 2 AS mix_effect
FROM rates"""
