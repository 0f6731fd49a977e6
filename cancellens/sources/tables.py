"""Input tables, read with declared schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Declaring the schema avoids a schema-inference pass over the data, keeps money
exact, and keeps the delivery-folder parts as text.  Column pruning and filter
pushdown reach the Parquet scan because every job selects and filters through
the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


TIER_SEED_SCHEMA = "hash string, category string"
#: How seed files are written and read.  No text is NULL but an empty field without quotes,
#: which the parser hands over as ``nullValue``.
SEED_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "nullValue": "\u0000",
}


def read_seed(spark: SparkSession, path: str, schema: str = TIER_SEED_SCHEMA) -> DataFrame:
    """Read a small static lookup kept as CSV with a header, every text exactly as written."""
    return spark.read.schema(schema).options(**SEED_OPTIONS).csv(path)


def with_load_time(df: DataFrame, name: str = "file_loaded_at") -> DataFrame:
    """Add the modification time of the file each row was read from."""
    return df.withColumn(name, F.col("_metadata.file_modification_time"))
