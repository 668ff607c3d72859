"""Deliveries that grow, break off, come again or arrive in any order.  All CSV lines here are made up for the tests."""

from __future__ import annotations

import csv
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civreg import jobs
from civreg.plans import batch
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore
from civreg.sources.tables import RegisterTables
from civreg.streaming import feed_stream, late_merge
from conftest import folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _store(spark):
    return HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-store-"))


def _add_file(rows, table: Path, name: str) -> None:
    out = tempfile.mkdtemp(prefix="civreg-part-")
    rows.coalesce(1).write.mode("overwrite").parquet(out)
    table.mkdir(exist_ok=True)
    shutil.copy(next(Path(out).glob("part-*.parquet")), table / name)


def test_growing_folders_add_only_new_rows(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    here, kept = Path(tempfile.mkdtemp(prefix="civreg-in-")), tempfile.mkdtemp(prefix="civreg-store-")
    valid = t.change_feed.where(F.col("message_time").rlike("^[0-9]{16}$")).limit(110).collect()
    feed = [spark.createDataFrame(part, schemas.CHANGE_FEED) for part in (valid[:100], valid[100:])]
    _add_file(feed[0], here / "change_feed.parquet", "a.parquet")
    first = jobs.land_change_feed(spark, str(here), kept).count()
    _add_file(feed[1], here / "change_feed.parquet", "b.parquet")
    assert 95 <= first <= 100
    assert first < jobs.land_change_feed(spark, str(here), kept).count() <= 110
    assert jobs.land_change_feed(spark, str(here), kept).count() <= 110

    year = t.snapshots.where("snapshot_year = 2014 AND admin_no IS NOT NULL AND citizen_no IS NOT NULL").collect()
    store, crosswalk = _store(spark), t.crosswalk
    added = []
    for name, rows in (("a.parquet", year[:3]), ("b.parquet", year[3:])):
        _add_file(spark.createDataFrame(rows, schemas.SNAPSHOTS), here / "snapshots.parquet", name)
        snapshots = RegisterTables(spark, str(here)).snapshots
        added.append(batch.process_snapshot_year(spark, store, snapshots, crosswalk, 2014).counts["address"])
    assert added[0] > 0 and added[1] > 0
    assert set(batch.process_snapshot_year(spark, store, snapshots, crosswalk, 2014).counts.values()) == {0}


def _line(names, **values):
    texts = [str(values.get(n, "")) for n in names]
    return ",".join(f'"{x.replace(chr(34), chr(34) * 2)}"' if set(x) & {",", '"'} else x for x in texts)


def test_streamed_merge_in_any_order_with_restarts(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    split = batch.median_message_ref(t.change_feed)
    early, late = t.change_feed.where(F.col("message_ref") < split), t.change_feed.where(F.col("message_ref") >= split)
    stored = {name: r.rows for name, r in jobs.load_all(early, t.crosswalk, loads=["birth", "sex"]).items()}
    here, store = Path(tempfile.mkdtemp(prefix="civreg-in-")), _store(spark)
    for i in (2, 0, 1):
        _add_file(late.where(F.pmod(F.xxhash64("message_ref"), F.lit(3)) == i), here, f"change_feed_{i}.parquet")
        stream = feed_stream.read_feed_stream(spark, str(here), max_files_per_trigger=1)
        feed_stream.run_to_end(lambda: late_merge.merge_stream(stream, t.crosswalk, stored, store, store.path("_checkpoint")))
    for name, value in (("birth", "born_on"), ("sex", "type_id")):
        columns = ["person_id", "seq", value, "notified_at"]
        expected = batch.merge_late_messages(_store(spark), t.change_feed, t.crosswalk, name).select(columns)
        assert _rows(late_merge.added_rows(store, name).select(columns)) == _rows(expected)
    assert store.read("rejects").count() > 0


def test_filling_resumes_after_a_failure(spark, monkeypatch):
    path = folder("sf0.001")
    whole = _rows(jobs.fill_register_from_sources(spark, path))
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    append = HistoryStore.append
    for lost in ("persons", "sex", "death", "notice_rejects"):
        def broken(self, table, *args, **kwargs):
            if table == lost:
                raise RuntimeError("lost")
            return append(self, table, *args, **kwargs)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(HistoryStore, "append", broken)
            jobs.fill_register_from_sources(spark, path, kept)
    for _ in range(2):
        assert _rows(jobs.fill_register_from_sources(spark, path, kept)) == whole
    counts = {table: n for _, table, n, _ in whole if table == "death"}
    assert HistoryStore(spark, kept).read("death").count() == counts["death"]
