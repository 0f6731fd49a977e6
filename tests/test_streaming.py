"""Streaming load: late and out-of-order files, restarts, hourly counts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cancellens.plans import orders
from cancellens.streaming import hourly, upsert


def _split(source: str, folder: str, parts: int, seed: int) -> list[str]:
    """Cut one Parquet table into shuffled files, written out of order."""
    table = pq.read_table(source)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.take(idx[i::parts])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_upsert_ends_equal_to_full_refresh(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    feed_dir, ext_dir = f"{work}/feed", f"{work}/extended"
    _split(f"{odd}/order_feed.parquet", feed_dir, 5, seed=1)
    _split(f"{odd}/order_extended.parquet", ext_dir, 4, seed=2)
    query, log = upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    query.awaitTermination()
    assert len(log.commits()) >= 4
    want = orders.canceled_orders(spark, odd)
    assert _sorted(upsert.current_table(log)) == _sorted(want)


def test_stream_restart_picks_up_new_files_without_duplicates(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    feed_dir, ext_dir = f"{work}/feed", f"{work}/extended"
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    feed_parts = _split(f"{odd}/order_feed.parquet", staged + "/feed", 6, seed=3)
    ext_parts = _split(f"{odd}/order_extended.parquet", staged + "/ext", 3, seed=4)
    os.makedirs(feed_dir)
    os.makedirs(ext_dir)
    # First run sees half of the files; the rest (including earlier snapshots) land later.
    for p in feed_parts[:3]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    os.link(ext_parts[0], os.path.join(ext_dir, os.path.basename(ext_parts[0])))
    q, log = upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/ckpt")
    q.awaitTermination()
    for p in feed_parts[3:]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    for p in ext_parts[1:]:
        os.link(p, os.path.join(ext_dir, os.path.basename(p)))
    q, log = upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/ckpt")
    q.awaitTermination()
    got = upsert.current_table(log)
    assert got.where(F.col("order_number").isNotNull()).groupBy("order_number").count().where("count > 1").count() == 0
    assert _sorted(got) == _sorted(orders.canceled_orders(spark, odd))


def test_streams_recover_after_a_stop_between_both_commits(spark, odd):
    work = tempfile.mkdtemp(prefix="recover-")
    feed_dir, ext_dir = f"{work}/feed", f"{work}/extended"
    parts = _split(f"{odd}/order_feed.parquet", f"{work}/parts", 2, seed=8)
    _split(f"{odd}/order_extended.parquet", ext_dir, 1, seed=9)
    os.makedirs(feed_dir)
    starts = {
        "table": lambda: upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/table-ckpt"),
        "hours": lambda: hourly.start_hourly(spark, feed_dir, f"{work}/hours", f"{work}/hours-ckpt"),
    }
    logs = {}
    for part in parts:
        os.link(part, os.path.join(feed_dir, os.path.basename(part)))
        for name, start in starts.items():
            query, logs[name] = start()
            query.awaitTermination()
            # As if the process had ended before Spark marked its last batch as done.
            commits = f"{work}/{name}-ckpt/commits"
            last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
            os.remove(f"{commits}/{last}")
            os.remove(f"{commits}/.{last}.crc")
    want = orders.canceled_orders(spark, odd)
    assert _sorted(upsert.current_table(logs["table"])) == _sorted(want)
    hours = hourly.hourly_counts(logs["hours"]).agg(F.sum("canceled_orders")).first()[0]
    assert hours == want.where(F.col("order_number").isNotNull()).count()

    # A new checkpoint on the same tables reads the feed from its start.
    query, log = upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/new-ckpt")
    query.awaitTermination()
    assert _sorted(upsert.current_table(log)) == _sorted(want)
    query, log = hourly.start_hourly(spark, feed_dir, f"{work}/hours", f"{work}/new-hours-ckpt")
    query.awaitTermination()
    assert hourly.hourly_counts(log).agg(F.sum("canceled_orders")).first()[0] == hours


def test_hourly_stream_moves_orders_when_earlier_snapshots_arrive(spark, odd):
    work = tempfile.mkdtemp(prefix="hourly-")
    feed_dir = f"{work}/feed"
    _split(f"{odd}/order_feed.parquet", feed_dir, 6, seed=5)
    q, log = hourly.start_hourly(spark, feed_dir, f"{work}/hours", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = {r["hour_start"]: r["canceled_orders"] for r in hourly.hourly_counts(log).collect()}
    want = (
        orders.canceled_orders(spark, odd)
        .where(F.col("order_number").isNotNull())
        .groupBy(F.date_trunc("hour", "updated_ts").cast("timestamp_ntz").alias("h"))
        .agg(F.count_distinct("order_number").alias("n"))
    )
    assert got == {r["h"]: r["n"] for r in want.collect()}
    times = log.read().groupBy("order_number").agg(F.count_distinct("updated_ts").alias("n"))
    assert times.where("n > 1").count()  # some orders moved


def test_compaction_keeps_the_current_table(spark, odd, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)
    monkeypatch.setattr(hourly, "COMPACT_EVERY", 2)
    work = tempfile.mkdtemp(prefix="compact-")
    feed_dir, ext_dir = f"{work}/feed", f"{work}/extended"
    _split(f"{odd}/order_feed.parquet", feed_dir, 5, seed=6)
    _split(f"{odd}/order_extended.parquet", ext_dir, 5, seed=7)
    q, log = upsert.start_upsert(spark, feed_dir, ext_dir, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    assert any(c.kind == "replace" for c in log.commits())
    assert _sorted(upsert.current_table(log)) == _sorted(orders.canceled_orders(spark, odd))
    q, hlog = hourly.start_hourly(spark, feed_dir, f"{work}/hours", f"{work}/hckpt", max_files_per_trigger=1)
    q.awaitTermination()
    assert any(c.kind == "replace" for c in hlog.commits())
    want = (
        orders.canceled_orders(spark, odd)
        .where(F.col("order_number").isNotNull())
        .groupBy(F.date_trunc("hour", "updated_ts").cast("timestamp_ntz").alias("h"))
        .agg(F.count_distinct("order_number").alias("n"))
    )
    got = {r["hour_start"]: r["canceled_orders"] for r in hourly.hourly_counts(hlog).collect()}
    assert got == {r["h"]: r["n"] for r in want.collect()}
