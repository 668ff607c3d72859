"""The order audit leaves out images that the address load rejects."""

from __future__ import annotations

from civreg.plans import audits
from civreg.plans.audits import audit_history_order
from civreg.plans.feed_loads import FEED_LOADS
from civreg.sources import schemas
from civreg.sources.tables import RegisterTables
from conftest import folder


def _feed(spark, *messages):
    names = schemas.CHANGE_FEED.fieldNames()
    return spark.createDataFrame([tuple(m.get(n) for n in names) for m in messages], schemas.CHANGE_FEED)


def test_rejected_old_image_is_no_violation(spark):
    # Made up for the test: the old image repeats the new address with a date that does not exist.
    both = {"message_time": "2012010112000000", "new_admin_no": 11, "old_admin_no": 11}
    feed = _feed(
        spark,
        both | {"message_ref": 1, "old_street_code": 5, "old_relation_date": 20109999, "new_street_code": 5},
        both | {"message_ref": 2, "new_street_code": 6, "new_relation_date": 20100101})
    names = schemas.CROSSWALK.fieldNames()
    row = {"person_id": 1, "seq": 1, "code": 11}
    crosswalk = spark.createDataFrame([tuple(row.get(n) for n in names)], schemas.CROSSWALK)
    addresses = FEED_LOADS["address"](feed, crosswalk).rows
    assert addresses.count() == 2
    assert audit_history_order(addresses, feed, crosswalk).count() == 0


def test_order_of_heavy_persons(spark, monkeypatch):
    """Persons in a large share of all messages are linked apart, with the same violations."""
    t = RegisterTables(spark, folder("odd"))
    addresses = FEED_LOADS["address"](t.change_feed, t.crosswalk).rows

    def found():
        return sorted(map(tuple, audit_history_order(addresses, t.change_feed, t.crosswalk).collect()))

    ordinary, parts = found(), []
    prepare = audits.prepare_feed_images

    def with_heavy(*args):
        parts.append(prepare(*args, heavy_rows=20))
        return parts[-1]

    monkeypatch.setattr(audits, "prepare_feed_images", with_heavy)
    assert found() == ordinary and parts[0].heavy is not None
