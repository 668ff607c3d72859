"""Heavy persons take the range-partitioned path and get exactly the rows of the ordinary path."""

from __future__ import annotations

import pytest

from civreg.plans import feed_loads
from civreg.plans.feed_loads import load_all, prepare_feed_images
from civreg.sources.tables import RegisterTables
from conftest import folder


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_heavy_path_equals_ordinary_path(spark, data):
    t = RegisterTables(spark, folder(data))
    split = prepare_feed_images(t.change_feed, t.crosswalk, heavy_rows=20)
    assert split.heavy is not None and split.heavy.select("person_id").distinct().count() >= 1
    ordinary = load_all(t.change_feed, t.crosswalk)
    heavy = load_all(t.change_feed, t.crosswalk, heavy_rows=20)
    for name in ordinary:
        a = sorted(tuple(r) for r in ordinary[name].rows.collect())
        b = sorted(tuple(r) for r in heavy[name].rows.collect())
        assert a == b, name


def test_heavy_path_with_stored_rows(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    first = load_all(t.change_feed, t.crosswalk)
    stored = {name: r.rows for name, r in first.items()}
    again = load_all(t.change_feed, t.crosswalk, stored=stored, heavy_rows=20)
    assert {name: r.rows.count() for name, r in again.items()} == {name: 0 for name in again}


def test_history_windows_split_heavy_persons(spark):
    from civreg.plans import audits, readers

    t = RegisterTables(spark, folder("sf0.001"))
    hist = {name: r.rows for name, r in load_all(t.change_feed, t.crosswalk).items()}
    plain_red = sorted(tuple(r) for r in audits.audit_redundancy(hist).collect())
    split_red = sorted(tuple(r) for r in audits.audit_redundancy(hist, heavy_rows=20).collect())
    assert plain_red == split_red
    plain_tl = sorted(tuple(r) for r in readers.person_timeline(hist).collect())
    split_tl = sorted(tuple(r) for r in readers.person_timeline(hist, heavy_rows=20).collect())
    assert plain_tl == split_tl


def test_heavy_persons_with_many_pairs(spark, monkeypatch):
    """Persons with too many identifier pairs to list are linked by a join, with the same images."""
    t = RegisterTables(spark, folder("sf0.001"))

    def images():
        found = prepare_feed_images(t.change_feed, t.crosswalk, ["death"], heavy_rows=20)
        return [sorted(map(repr, part.collect())) for part in (found.linked, found.heavy)]

    listed = images()
    monkeypatch.setattr(feed_loads, "FEW_PAIRS", 0)
    assert images() == listed and listed[1]


def test_message_times_are_decoded_once(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    images = prepare_feed_images(t.change_feed, t.crosswalk, ["registration", "death"])
    plan = images.linked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
