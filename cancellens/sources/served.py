"""A table served under a lasting name, one whole version at a time.

Every publish stores its rows as a new version beside the earlier ones.  Serving a version
adds one commit marker (see ``sources.store``) and then turns a view of Spark's catalog to
that version's files with ``ALTER VIEW``, which replaces the definition in one step.  Any
session reads ``spark.table(name)`` and finds one whole version at every moment: files of a
version never change, and earlier versions stay, so a query that is running when the name
moves on still ends on the version it began with.

With a metastore the name outlasts the application.  Without one, Spark's catalog ends with
the application; ``point_name`` then restores the name from the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cancellens.sources.store import CommittedTable


def _quoted(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


class ServedTable:
    """Versions of one table under ``path``, the current one served as ``name``.

    ``name`` is ``view`` or ``database.view``; without a database the session's current one
    is taken when the object is made.  One writer at a time, as for ``CommittedTable``.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, schema: StructType):
        self.spark = spark
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        self.store = CommittedTable(spark, path, schema)

    def versions(self) -> list[str]:
        """Ids of all versions that were ever served, in the order of their first publish."""
        return list(dict.fromkeys(c.write_id for c in self.store.commits()))

    def served(self) -> int | None:
        """Number of the version being served, from 1; None before the first publish."""
        commits = self.store.commits()
        return self.versions().index(commits[-1].write_id) + 1 if commits else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (the served one by default), whatever the name points at."""
        if version is None:
            return self.store.read()
        return self.store.read_staged(self._id(version))

    def stage(self, rows: DataFrame) -> str:
        """Store ``rows`` as a version that nobody sees yet, for example to test it first."""
        return self.store.stage(rows)

    def serve(self, write_id: str) -> int:
        """Serve a stored version from now on; return its number."""
        self.store.commit(write_id, kind="replace")
        self.point_name()
        return self.served()

    def publish(self, rows: DataFrame) -> int:
        """Store ``rows`` and serve them; return the new version's number."""
        return self.serve(self.stage(rows))

    def roll_back(self, version: int | None = None) -> int:
        """Serve an earlier version again: ``version``, or the one published before the served one."""
        current = self.served()
        target = version if version is not None else (current or 0) - 1
        return self.serve(self._id(target))

    def point_name(self) -> None:
        """Turn the name to the served version (also mends a name that a stopped run left behind)."""
        commits = self.store.commits()
        if not commits:
            return
        folder = f"{self.store.path}/data/{commits[-1].write_id}".replace("`", "``")
        query = f"SELECT * FROM parquet.`{folder}`"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {_quoted(self.name)} AS {query}")
        self.spark.sql(f"ALTER VIEW {_quoted(self.name)} AS {query}")

    def _id(self, version: int) -> str:
        versions = self.versions()
        if not 1 <= version <= len(versions):
            raise ValueError(f"{self.name} has no version {version}")
        return versions[version - 1]
