"""The committed table store: visibility, replacement, tokens, writer conflicts."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from cancellens.sources.store import CommittedTable

SCHEMA = StructType([StructField("x", LongType())])


def _df(spark, *xs):
    return spark.createDataFrame([(x,) for x in xs], SCHEMA)


def _values(table):
    return sorted(r.x for r in table.read().collect())


def test_staged_writes_are_invisible_until_committed(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert _values(t) == [] and not t.exists()
    t.write(_df(spark, 1, 2))
    staged = t.stage(_df(spark, 3))
    assert _values(t) == [1, 2]
    t.commit(staged, kind="append")
    assert _values(t) == [1, 2, 3]


def test_replace_hides_earlier_commits_even_when_empty(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    t.write(_df(spark, 1))
    t.write(_df(spark), kind="replace")
    assert _values(t) == []
    t.write(_df(spark, 5))
    assert _values(t) == [5]
    assert [c.kind for c in t.commits()] == ["append", "replace", "append"]


def test_tokens_make_a_write_happen_once(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert t.write(_df(spark, 1), token="day-1")
    assert not t.write(_df(spark, 1), token="day-1")
    assert t.write(_df(spark, 2), token="day-2")
    assert _values(t) == [1, 2]


def test_a_second_writer_cannot_take_the_same_commit(spark, tmp_path):
    a = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    b = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    first, second = a.stage(_df(spark, 1)), b.stage(_df(spark, 2))
    a.commit(first)
    # b picked its commit number before a committed: simulate by forcing the same number.
    b.next_commit = lambda: 0
    with pytest.raises(RuntimeError):
        b.commit(second)
    assert _values(a) == [1]


def test_compaction_keeps_the_rows(spark, tmp_path):
    t = CommittedTable(spark, str(tmp_path / "t"), SCHEMA)
    for x in range(4):
        t.write(_df(spark, x))
    assert t.compact()
    assert len(t.live_commits()) == 1 and _values(t) == [0, 1, 2, 3]
