"""Small static lookups kept as CSV files: read, written and stored without changing a character.

Text is quoted, a quote inside it is doubled, and line breaks may stand inside quotes.  Spaces,
leading zeros and quoted empty text are kept; only an empty field without quotes is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import SEED_OPTIONS, read_seed


def write_seed(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with a header that ``read_seed`` reads back unchanged."""
    rows.write.mode("errorifexists").options(**SEED_OPTIONS, quoteAll=True).csv(path)


def load_seed(spark: SparkSession, csv: str, target: str) -> DataFrame:
    """Replace the seed table stored at ``target`` by the file ``csv``; return it.

    Readers find the old seed until the new one is complete, and never a mixture.
    """
    rows = read_seed(spark, csv)
    table = CommittedTable(spark, target, rows.schema)
    table.write(rows, kind="replace")
    return table.read()
