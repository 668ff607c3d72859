"""Loads of a single history write their rows and rejects, go on from what is stored, and add nothing twice."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest

from civreg import jobs
from civreg.plans.batch import LEDGER_SCHEMA
from civreg.sources.storage import HistoryStore
from civreg.sources.tables import RegisterTables
from conftest import folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job, history", [("load_birth_history", "birth"), ("load_address_history", "address"),
                                          ("load_snapshot_registration", "registration")])
def test_load_writes_history_and_rejects_once(spark, job, history):
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    first, again = (_rows(getattr(jobs, job)(spark, folder("odd"), kept)) for _ in range(2))
    assert first == again
    stored = HistoryStore(spark, kept).read(history)
    assert stored.count() == len(first) > 0 and stored.where("stored_at IS NULL").isEmpty()
    assert HistoryStore(spark, kept).read("rejects").where("reason IS NULL").isEmpty()


def test_second_file_adds_only_its_changes(spark):
    """The same messages in another file are a new batch, but no new rows."""
    here, kept = Path(tempfile.mkdtemp(prefix="civreg-in-")), tempfile.mkdtemp(prefix="civreg-store-")
    for table in ("change_feed", "crosswalk"):
        shutil.copy(Path(folder("odd")) / f"{table}.parquet", here)
    first = jobs.load_registration_history(spark, str(here), kept).count()
    t = RegisterTables(spark, str(here))
    t.change_feed.coalesce(1).write.parquet(str(here / "copy"))
    (here / "change_feed.parquet").unlink()
    (here / "copy").rename(here / "change_feed.parquet")
    assert jobs.load_registration_history(spark, str(here), kept).count() == 0
    assert HistoryStore(spark, kept).read("registration").count() == first > 0


def test_resolution_stores_persons_identifiers_and_ledger(spark):
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    first, again = (_rows(jobs.resolve_feed_persons(spark, folder("odd"), kept)) for _ in range(2))
    assert first == again
    store = HistoryStore(spark, kept)
    assert store.read("crosswalk").count() == len(first)
    assert store.read("persons").count() == len({r[0] for r in first if r[4]}) > 0
    assert store.read("ledger", LEDGER_SCHEMA).count() > 0
