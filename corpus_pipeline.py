"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns what the next one works on; all but
the last keep the columns of the documents table.  ``run`` writes every stage's result
to the shared folder and reads it again.

A document without an id is known by its text, so decisions reach it too; of several with
one text, the near-duplicate stage keeps one.  NULL texts count as empty and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm import jaccard, packing, pieces, quality, secrets
from cancellens.llm.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or for a document without one a negative hash of its text."""
    by_text = -F.abs(F.xxhash64("text") % F.lit(2**62)) - 1
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), by_text))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` of :func:`_keyed` but for those with one of ``keys`` (doc_id)."""
    return docs.join(keys.select(F.col("doc_id").alias("_key")), "_key", "left_anti").drop("_key")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality.keep_accepted(docs, labels.select("doc_id", F.col("quality").alias("label")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    nameless = F.col("doc_id").isNull()
    docs = _keyed(docs.where(~nameless).unionByName(docs.where(nameless).dropDuplicates(["text"])))
    found = jaccard.similar_documents(docs.select(F.col("_key").alias("doc_id"), "text"))
    return _without(docs, found.where("doc_id != component_id"))


def drop_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with credentials that look live; widely copied examples may stay."""
    docs = _keyed(docs)
    found = secrets.find_secrets(docs.withColumn("doc_id", F.col("_key")), F.concat_ws("/", "source", "lang"), F.col("source"))
    return _without(docs, found.where(F.exists("secrets", lambda s: s["live"])))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the rest and pack it into sequences, similar documents side by side."""
    return packing.pack(docs, pieces.tokenizer_text(pieces.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", drop_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
