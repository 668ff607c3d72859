"""Batch jobs: a committed batch is never redone, a failed one leaves nothing, a redelivered feed adds nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civreg import jobs
from civreg.plans import batch, feed_loads
from civreg.sources.storage import HistoryStore
from civreg.sources.tables import RegisterTables
from conftest import folder

HISTORIES = ["birth", "sex", "registration", "settlement", "death", "address"]


def _total(store, table):
    return store.read(table).count()


def test_feed_batch_retry_and_redelivery(spark):
    t = RegisterTables(spark, folder("odd"))
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-batch-"))
    first = batch.process_feed_batch(spark, store, t.change_feed, t.crosswalk, batch_id="b1").counts
    assert first["persons"] > 0 and all(first[h] > 0 for h in HISTORIES)
    totals = {h: _total(store, h) for h in [*HISTORIES, "crosswalk"]}
    retried = batch.process_feed_batch(spark, store, t.change_feed, t.crosswalk, batch_id="b1").counts
    assert retried == dict.fromkeys(first, 0)
    assert {h: _total(store, h) for h in totals} == totals
    again = batch.process_feed_batch(spark, store, t.change_feed, t.crosswalk, batch_id="b2").counts
    assert {h: again[h] for h in [*HISTORIES, "crosswalk", "persons"]} == {
        h: 0 for h in [*HISTORIES, "crosswalk", "persons"]}


def test_early_batch_repeated_after_a_later_one(spark):
    t = RegisterTables(spark, folder("odd"))
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-late-"))
    split = batch.median_message_ref(t.change_feed)
    early, late = t.change_feed.where(F.col("message_ref") < split), t.change_feed.where(F.col("message_ref") >= split)
    batch.process_feed_batch(spark, store, early, t.crosswalk, batch_id="b1")
    batch.process_feed_batch(spark, store, late, t.crosswalk, batch_id="b2")
    persons = sorted(r.person_id for r in store.read("persons").collect())
    assert set(batch.process_feed_batch(spark, store, early, t.crosswalk, batch_id="b1").counts.values()) == {0}
    assert sorted(r.person_id for r in store.read("persons").collect()) == persons


def test_failure_between_two_tables_leaves_nothing_visible(spark):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-half-"))
    with pytest.raises(RuntimeError), store.one_commit():
        store.append("one", spark.range(3), "b1")
        assert store.read("one").count() == 3
        raise RuntimeError("lost between two tables")
    assert not store.has_batch("b1") and store.committed("one") == []
    with store.one_commit():
        store.append("one", spark.range(3), "b1")
        store.append("two", spark.range(2), "b1")
    assert (store.read("one").count(), store.read("two").count()) == (3, 2)


def test_new_delivery_under_an_old_name_is_landed_beside_it(spark):
    inputs, kept = tempfile.mkdtemp(prefix="civreg-in-"), tempfile.mkdtemp(prefix="civreg-kept-")
    feed = RegisterTables(spark, folder("odd")).change_feed.toArrow()
    path = os.path.join(inputs, "change_feed.parquet")
    pq.write_table(feed.slice(0, 40), path)
    first = jobs.land_change_feed(spark, inputs, kept).count()
    assert jobs.land_change_feed(spark, inputs, kept).count() == first > 0
    pq.write_table(feed.slice(0, 60), path)
    assert jobs.land_change_feed(spark, inputs, kept).count() > first


def test_snapshot_year_rerun_adds_nothing(spark):
    t = RegisterTables(spark, folder("odd"))
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-snap-"))
    first = batch.process_snapshot_year(spark, store, t.snapshots, t.crosswalk, 2014, batch_id="y1").counts
    assert first["birth"] > 0
    again = batch.process_snapshot_year(spark, store, t.snapshots, t.crosswalk, 2014, batch_id="y2").counts
    assert all(v == 0 for v in again.values()), again


def test_rerun_adds_nothing_per_load(spark):
    t = RegisterTables(spark, folder("odd"))
    rows = batch.rerun_adds_nothing(spark, t.change_feed, t.crosswalk).collect()
    assert {r.target_table for r in rows} == set(HISTORIES)
    assert all(r.first_run_rows > 0 and r.second_run_rows == 0 for r in rows)


def test_a_rerun_of_all_loads_links_the_feed_once_per_run(spark, monkeypatch):
    t = RegisterTables(spark, folder("odd"))
    linked = []
    prepare = feed_loads.prepare_feed_images
    monkeypatch.setattr(feed_loads, "prepare_feed_images", lambda *args: linked.append(1) or prepare(*args))
    batch.rerun_adds_nothing(spark, t.change_feed.limit(200), t.crosswalk)
    assert len(linked) == 2
