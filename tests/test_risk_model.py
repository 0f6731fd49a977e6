"""Risk model quality on held-out later orders."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cancellens.plans import orders, risk


def test_risk_model_scores_later_orders_and_ranks_them(spark, sf001):
    scored = risk.cancellation_risk_model(spark, sf001).cache()
    feats = risk.order_features(spark, sf001).select("order_number", "placed")
    assert scored.join(feats, "order_number").where(F.col("placed") < F.lit(risk.SPLIT.isoformat(sep=" ")).cast("timestamp_ntz")).count() == 0
    assert scored.count() == feats.where(F.col("placed") >= F.lit(risk.SPLIT.isoformat(sep=" ")).cast("timestamp_ntz")).count()
    labels = (
        orders.canceled_orders(spark, sf001)
        .where(F.col("order_number").isNotNull())
        .select("order_number", F.lit(1.0).alias("lab"))
    )
    rows = scored.join(labels, "order_number", "left").select("risk", F.coalesce("lab", F.lit(0.0)).alias("label"))
    assert rows.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC").evaluate(rows)
    assert auc >= 0.58, auc


def test_training_passes_have_as_many_tasks_as_the_cores_need(spark):
    rows = spark.range(1000).withColumnRenamed("id", "order_number").repartition(64)
    spread = risk.spread_over_cores(rows)
    assert spread.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert spread.count() == 1000
