"""Loads that run together find their rejects in one pass, the same as each on its own."""

from __future__ import annotations

from civreg.plans.feed_loads import FEED_LOADS, load_all, rejects_of
from helpers import feed_frame, feed_row, person_crosswalk


def test_rejects_of_all_loads_in_one_pass(spark, tmp_path):
    # Made up for the test: a message without a usable time, and one whose values can't be decoded.
    known = {"admin_no": 11, "citizen_no": 21, "birth_date": 19800101, "sex": "M"}
    faulty = {"birth_date": 19801399, "sex": "X", "municipality": 363, "registered_date": 20109901, "death_date": 20110001,
              "immigration_country": 6030, "settled_date": 20101301, "street_code": 5, "postcode": "ABCDEF", "relation_date": 20101332}
    feed_frame(spark, [feed_row(1, "T", "no time", new=known), feed_row(2, "T", "2010010105121127", new=known | faulty)]).write.parquet(
        f"{tmp_path}/feed")
    feed, crosswalk = spark.read.parquet(f"{tmp_path}/feed"), person_crosswalk(spark, [(1, 11, 21)])
    together = rejects_of(load_all(feed, crosswalk))
    assert len(together) == 1
    assert together[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    found = sorted(map(tuple, together[0].collect()), key=repr)
    alone = [tuple(r) for load in FEED_LOADS.values() for r in load(feed, crosswalk).rejects.collect()]
    assert found == sorted(alone, key=repr)
    assert {r[0] for r in found if r[1] == 2 and r[2] == 1} == set(FEED_LOADS)
    assert ("settlement", 2, 1, "invalid_date", "settled_date", "20101301") in found
