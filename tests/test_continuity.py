"""Messages that contradict the one before, and code tables that are stored once."""

from __future__ import annotations

import tempfile

from civreg import jobs
from civreg.plans.continuity import feed_continuity_breaks
from civreg.sources.storage import HistoryStore
from conftest import folder
from helpers import feed_frame, feed_row


def test_ties_and_other_keys(spark):
    rows = [
        feed_row(1, "W", "2015010110000000", {"admin_no": 1, "sex": "M"}, {"admin_no": 7, "sex": "M", "postcode": "1000 ab"}),
        feed_row(1, "W", "2015010110000000", {"admin_no": 1, "sex": "M"}, {"admin_no": 7, "sex": "V"}),
        # Under the new number, two days later: one of the tied messages agrees on each value but the house number.
        feed_row(2, "W", "2015010310000000", {"admin_no": 7, "sex": "V", "postcode": "1000AB", "house_no": 5}, {"admin_no": 7}),
        feed_row(3, "X", "2015010310000000", {"admin_no": 7, "sex": "O"}, {"admin_no": 8}),
        feed_row(3, "X", "2015010310000000", {"admin_no": 7, "sex": "O"}, {"admin_no": 8}),
        feed_row(4, "W", "2015990310000000", {"admin_no": 7, "sex": "V"}, {"admin_no": 7}),
        feed_row(5, "W", "2015010410000000", {"admin_no": 9, "sex": "V"}, {"admin_no": None}),
    ]
    found = sorted(tuple(r) for r in feed_continuity_breaks(feed_frame(spark, rows)).collect())
    assert found == [(7, 2, 1, "house_no", "5"), (7, 3, 2, "sex", "O")]


def test_codes_are_stored_once(spark):
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    first, again = (sorted(jobs.load_code_tables(spark, folder("odd"), kept).collect(), key=repr) for _ in range(2))
    assert first == again and HistoryStore(spark, kept).read("codes").count() == 6


def test_messages_are_shuffled_once(spark):
    rows = [feed_row(i, "W", "2015010110000000", {"admin_no": 1, "sex": "M"}, {"admin_no": 1, "sex": "V"}) for i in range(3)]
    found = feed_continuity_breaks(feed_frame(spark, rows))
    assert found.count() == 2 and len(found.collect()) == 2
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
