"""Loading files once, compacting the feed, the refresh gate, seed files, and the served fact."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cancellens.plans import deliveries, fact, gate, orders, tier_seed
from cancellens.sources.seeds import load_seed, write_seed
from cancellens.sources.served import ServedTable
from cancellens.sources.tables import read_table
from tests.tables import money, snapshot, write_tables


def _folder() -> str:
    return tempfile.mkdtemp(prefix="cancellens-case-")


def test_each_file_is_loaded_once(spark):
    incoming, target = _folder(), f"{_folder()}/feed"

    def arrive(*numbers):
        rows = read_table(spark, write_tables(spark, {"order_feed": [snapshot(n) for n in numbers]}), "order_feed")
        rows.coalesce(1).write.mode("append").parquet(f"{incoming}/day=7")

    arrive(1, 1, 2)
    assert deliveries.load_new_files(spark, incoming, target) == 1
    arrive(2, 3)
    assert deliveries.load_new_files(spark, incoming, target) == 1
    assert deliveries.load_new_files(spark, incoming, target) == 0
    rows = deliveries.loaded_feed(spark, target).read()
    assert sorted((r.load_run, r.order_number) for r in rows.collect()) == [(1, 1), (1, 1), (1, 2), (2, 2), (2, 3)]
    times = rows.groupBy("source_file").agg(F.count_distinct("file_loaded_at"), F.max("file_loaded_at").alias("at"), F.max("load_run").alias("run"))
    first, second = sorted(times.collect(), key=lambda r: r.run)
    assert first[1] == second[1] == 1 and first["at"] <= second["at"]


def test_compact_feed_keeps_every_distinct_row(spark):
    rows = [snapshot(1), snapshot(1), snapshot(1, cancel_reason="x"), snapshot(1, cancel_reason="X"), snapshot(1, cancel_reason="x "),
            snapshot(1, folder=("2026", "3", "1")), snapshot(None), snapshot(None), snapshot(None, total_amount=None)]
    root = write_tables(spark, {"order_feed": rows})
    feed = read_table(spark, root, "order_feed")
    target = f"{_folder()}/compact"
    compact = deliveries.compact_feed(feed, target)
    assert compact.count() == 7 and compact.exceptAll(feed).count() == 0
    # Compacting the stored table onto itself changes nothing.
    again = deliveries.compact_feed(compact, target)
    assert again.exceptAll(compact).count() == 0 and again.count() == 7


def test_canceled_orders_are_the_same_over_the_compact_feed(spark, odd):
    feed, extended = orders.read_feeds(spark, odd)
    compact = deliveries.compact_feed(feed, f"{_folder()}/compact")
    before, after = (orders.build_canceled_orders(f, extended) for f in (feed, compact))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_gate_passes_bad_sources_on(spark):
    now = datetime(2026, 8, 10, 5, 0, tzinfo=timezone.utc)
    row = {"loaded_at": datetime(2026, 8, 10, 1, 0, tzinfo=timezone.utc)}
    stale = {"loaded_at": datetime(2026, 8, 10, 0, 59, tzinfo=timezone.utc)}
    some = {n: [{}] for n in ("order_feed", "order_extended", "order_items", "sellers", "leads", "channels", "part_costs",
                              "order_payments", "shipping_addresses")}
    fine = {**some, "accounts": [row], "dealers": [row], "brands": [row]}

    def decide(tables):
        return gate.refresh_gate(spark, write_tables(spark, tables), now)

    assert all(r.may_run and r.blocked_by == [] for r in decide(fine).collect())
    gate.require_runnable(decide(fine))

    decisions = decide({**fine, "dealers": [stale, stale], "leads": []})
    assert {r.model: (r.may_run, r.blocked_by) for r in decisions.collect()} == {
        "orders": (True, []), **{m: (False, ["dealers", "leads"]) for m in ("report", "fact", "published")}
    }
    with pytest.raises(gate.BlockedRefreshError, match="fact blocked by dealers, leads"):
        gate.require_runnable(decisions)
    assert {r.model for r in decide({**fine, "order_extended": []}).collect() if r.blocked_by == ["order_extended"]} == set(gate.CHAIN)


def test_seed_text_comes_back_as_written(spark):
    # Made-up texts that CSV files tend to change.
    odd_texts = [("", ""), (" x ", " y"), ('q"u""o"', "'z'"), ("007", "0"), ("a,b", "c\nd"), ("e\\", '\\"'), ("NULL", "null"),
                 ("#c", "\t"), ("ü", "日本"), ('"', '""'), ("cr\rlf", "x\r\ny")]
    base = _folder()
    for name, texts in (("old", [("old", "Tier 1")]), ("new", odd_texts)):
        write_seed(spark.createDataFrame(texts, "hash string, category string"), f"{base}/{name}.csv")
        stored = load_seed(spark, f"{base}/{name}.csv", f"{base}/seed")
        assert sorted(map(tuple, stored.collect())) == sorted(texts)


def test_referrals_of_seeded_channels(spark):
    root = write_tables(spark, {
        "order_feed": [snapshot(1, total_amount=money(5)), snapshot(2, total_amount=None), snapshot(3, customer_id=9)],
        "order_items": [{"id": n, "order_number": n} for n in (1, 2, 3)],
        "sellers": [{"id": 1, "is_test_account": 0}, {"id": 9, "is_test_account": 1}],
        "leads": [{"order_number": n, "source_hash": h} for n, h in ((1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"), (1, "A"))],
    })
    base = _folder()
    seed = [("a", "Tier 1"), ("a", "Tier 2"), ("b", "Tier 1"), ("c", "Tier 1"), ("c", "Tier 1")]
    write_seed(spark.createDataFrame(seed, "hash string, category string"), f"{base}/seed.csv")
    got = {tuple(r) for r in tier_seed.tier_seed_referrals(spark, root, f"{base}/seed.csv", f"{base}/seed").collect()}
    assert got == {("a", "Tier 1", True, 2, money(5)), ("a", "Tier 2", True, 2, money(5)),
                   ("b", "Tier 1", False, 1, None), ("c", "Tier 1", False, 0, None)}


def test_other_sessions_read_each_served_version_by_name(spark):
    folder = _folder()
    served = ServedTable(spark, f"{folder}/served", "served_numbers", spark.range(1).schema)
    reader = spark.newSession()

    def seen():
        return reader.table("served_numbers").count()

    assert served.publish(spark.range(3)) == 1 and seen() == 3
    running = reader.table("served_numbers")
    assert served.publish(spark.range(5)) == 2 and seen() == 5
    assert running.count() == 3  # a query begun earlier ends on its own version
    assert served.roll_back() == 1 and seen() == 3
    assert served.publish(spark.range(0)) == 3 and seen() == 0
    assert served.roll_back(2) == 2 and seen() == 5
    with pytest.raises(ValueError):
        served.roll_back(9)
    # A stop between the marker and the name leaves the earlier version, whole; the name is then mended.
    served.store.commit(served.stage(spark.range(7)), kind="replace")
    assert seen() == 5
    served.point_name()
    assert seen() == 7 and served.read(1).count() == 3


def test_sound_rows_are_set_apart_and_can_be_published(spark, odd):
    rows = fact.canceled_orders_fact(spark, odd)
    clean, quarantine = fact.split_fact(spark, rows, _folder())
    assert clean.count() + quarantine.count() == rows.count() and quarantine.count() > 0
    assert clean.unionByName(quarantine.drop("failed_tests")).exceptAll(rows).count() == 0
    results = fact.publish_fact(spark, clean, _folder(), view="clean_fact")
    assert results.first()["published"] and spark.table("clean_fact").count() == clean.count()
