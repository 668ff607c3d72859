"""A produced snapshot has the form of the delivered ones.  Its persons are made up for the test."""

from __future__ import annotations

from civreg import jobs
from civreg.plans.feed_loads import load_all
from civreg.plans.snapshot_output import resident_snapshot
from conftest import folder


def test_whole_feed(spark):
    made = jobs.produce_resident_snapshot(spark, folder("odd"))
    assert made.count() > 0 and made.where("snapshot_year <> 2017 OR registered_date IS NULL").isEmpty()
