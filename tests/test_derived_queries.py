"""Queries without reference SQL, checked against brute-force recomputation in Python or against
the batch building blocks they are made of."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from civreg import jobs
from civreg.plans import batch, readers
from civreg.plans.feed_loads import load_all
from civreg.sources.storage import HistoryStore
from civreg.sources.tables import RegisterTables
from civreg.streaming import feed_stream, ingest
from conftest import folder


def _histories(spark, data):
    t = RegisterTables(spark, folder(data))
    return t, {name: r.rows for name, r in load_all(t.change_feed, t.crosswalk).items()}


def test_timeline_positions_follow_canonical_order(spark):
    _, hist = _histories(spark, "odd")
    rows = readers.person_timeline(hist).collect()
    by_person = defaultdict(list)
    for r in rows:
        by_person[r.person_id].append(r)
    for items in by_person.values():
        ordered = sorted(items, key=lambda r: (r.notified_at, r.history, r.seq))
        assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))
    assert len(rows) == sum(h.count() for h in hist.values())


def test_changed_persons_between_matches_state_difference(spark):
    _, hist = _histories(spark, "sf0.001")
    a = {r.person_id: r.asDict() for r in readers.person_state_as_known(hist, "2014-01-01 00:00:00").collect()}
    b = {r.person_id: r.asDict() for r in readers.person_state_as_known(hist, "2015-01-01 00:00:00").collect()}
    expected = {}
    for p in set(a) | set(b):
        cols = sorted(c for c in readers.STATE_ORDER if (a.get(p) or {}).get(c) != (b.get(p) or {}).get(c))
        if cols:
            expected[p] = cols
    got = {r.person_id: list(r.changed_columns) for r in readers.changed_persons_between(hist).collect()}
    assert got == expected and expected


def test_neighbourhood_population_counts_each_person_once(spark):
    path = folder("sf0.001")
    t, hist = _histories(spark, "sf0.001")
    rows = jobs.population_by_neighbourhood_as_of(spark, path).collect()
    active = readers.active_persons(t.crosswalk, hist["death"], t.deletions)
    with_address = hist["address"].where("notified_at <= TIMESTAMP '2016-01-01 00:00:00'").select(
        "person_id").distinct().join(active, "person_id")
    assert sum(r.persons for r in rows) == with_address.count()
    assert len({r.neighbourhood_id for r in rows}) == len(rows)


def test_quality_summary_counts_each_audit(spark):
    path = folder("sf0.001")
    summary = {(r.audit, r.rule): r.violations for r in jobs.register_quality_report(spark, path).collect()}
    redundancy = defaultdict(int)
    for r in jobs.audit_redundancy(spark, path).collect():
        redundancy[r.history] += 1
    for history, n in redundancy.items():
        assert summary[("audit_redundancy", history)] == n
    assert summary.get(("audit_history_order", ""), 0) == jobs.audit_history_order(spark, path).count()


def test_stream_ingestion_in_one_batch_equals_batch_processing(spark):
    t = RegisterTables(spark, folder("odd"))
    batch_store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-b-"))
    counts = batch.process_feed_batch(spark, batch_store, t.change_feed, t.crosswalk, batch_id="all").counts
    stream_store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-s-"))
    stream = feed_stream.read_feed_stream(spark, folder("odd"))
    feed_stream.run_to_end(lambda: ingest.ingest_stream(stream, t.crosswalk, stream_store,
                                                        stream_store.path("_ck")))
    for name in ("crosswalk", "persons", "birth", "sex", "registration", "settlement", "death", "address"):
        a = sorted(tuple(r) for r in batch_store.read(name).drop("batch", "stored_at").collect())
        b = sorted(tuple(r) for r in stream_store.read(name).drop("batch", "stored_at").collect())
        assert a == b, name
        assert len(a) == counts[name]
