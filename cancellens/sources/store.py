"""A table whose changes become visible all at once.

Plain Parquet folders have no transactions: overwriting a folder that a job is
reading destroys its input, and a job stopped mid-write leaves part of its
files behind.  ``CommittedTable`` keeps every write in a folder of its own and
makes it visible only by adding a commit marker afterwards:

    <table>/data/<write id>/part-*.parquet      files written by Spark
    <table>/_commits/<seq>.<kind>.<write id>.<token>.commit

A commit is ``replace`` (the table becomes that write) or ``append`` (the write
is added).  Readers take the newest ``replace`` and every later ``append``;
files without a marker are invisible, so a reader sees the table before or
after a write, never part of one.  A write may carry a token (for example the
day being loaded, or a streaming batch id); a second write with a committed
token is skipped, which makes a stopped-and-restarted run add its rows once.
One writer at a time is assumed; a second writer that picks the same commit
number is refused.  File operations go through the Hadoop
FileSystem of the path, so the table may sit on any file system Spark reads.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class RunStopped(RuntimeError):
    """Raised by the fault-injection hook to stop a write at a chosen point."""


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    write_id: str
    token: str


def _token_key(token: str | None) -> str:
    if token is None:
        return "-"
    return hashlib.sha1(token.encode("utf-8")).hexdigest()[:20]


class CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    # ---- commit log -------------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.path}/_commits")

    def commits(self) -> list[Commit]:
        folder = self._commit_dir()
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            parts = name.split(".")
            if len(parts) != 5 or parts[-1] != "commit":
                continue
            found.append(Commit(int(parts[0]), parts[1], parts[2], parts[3]))
        return sorted(found, key=lambda c: c.seq)

    def live_commits(self) -> list[Commit]:
        """The commits whose data make up the current table."""
        commits = self.commits()
        start = 0
        for i, commit in enumerate(commits):
            if commit.kind == "replace":
                start = i
        return commits[start:]

    def exists(self) -> bool:
        return bool(self.commits())

    def has_token(self, token: str) -> bool:
        key = _token_key(token)
        return any(c.token == key for c in self.commits())

    # ---- reading ----------------------------------------------------------
    def data_paths(self) -> list[str]:
        return [f"{self.path}/data/{c.write_id}" for c in self.live_commits()]

    def read(self) -> DataFrame:
        paths = self.data_paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # ---- writing ----------------------------------------------------------
    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, not yet visible folder; return its write id."""
        write_id = uuid.uuid4().hex
        names = [f.name for f in self.schema.fields]
        df.select(*names).write.mode("errorifexists").parquet(f"{self.path}/data/{write_id}")
        return write_id

    def read_staged(self, write_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{write_id}")

    def next_commit(self) -> int:
        """The number that the next commit will have; numbers only grow."""
        folder = self._commit_dir()
        if not self._fs.exists(folder):
            return 0
        numbers = [int(s.getPath().getName().split(".")[0]) for s in self._fs.listStatus(folder)]
        return max(numbers) + 1 if numbers else 0

    def commit(self, write_id: str, kind: str = "append", token: str | None = None) -> int:
        """Make a staged write visible; return its commit number.

        The number is first claimed by creating ``<seq>.claim`` (an atomic
        create-if-absent), so a second writer that picked the same number is
        refused instead of committing beside the first.
        """
        if kind not in ("append", "replace"):
            raise ValueError(kind)
        self._fs.mkdirs(self._commit_dir())
        seq = self.next_commit()
        if not self._fs.createNewFile(self._Path(f"{self.path}/_commits/{seq:010d}.claim")):
            raise RuntimeError(f"commit {seq} of {self.path} was taken by another writer")
        marker = self._Path(
            f"{self.path}/_commits/{seq:010d}.{kind}.{write_id}.{_token_key(token)}.commit"
        )
        self._fs.createNewFile(marker)
        return seq

    def compact(self, rows: DataFrame | None = None, token: str | None = None) -> bool:
        """Rewrite the live commits as one ``replace`` commit.

        ``rows`` (default: the table as read) lets the caller fold the commits
        while compacting, for example keeping only the newest row per key.
        Readers see the table before or after, never in between.
        """
        if len(self.live_commits()) <= 1 and rows is None:
            return False
        return self.write(rows if rows is not None else self.read(), kind="replace", token=token)

    def write(
        self,
        df: DataFrame,
        kind: str = "append",
        token: str | None = None,
        stop_at: str | None = None,
    ) -> bool:
        """Write ``df`` and commit it; return False when ``token`` was committed.

        ``stop_at`` ("before_write", "after_write", "after_commit") raises
        ``RunStopped`` at that point, to rehearse an interrupted run.
        """
        if token is not None and self.has_token(token):
            return False
        if stop_at == "before_write":
            raise RunStopped(stop_at)
        write_id = self.stage(df)
        if stop_at == "after_write":
            raise RunStopped(stop_at)
        self.commit(write_id, kind, token)
        if stop_at == "after_commit":
            raise RunStopped(stop_at)
        return True
