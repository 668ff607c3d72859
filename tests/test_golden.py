"""Hand-traced cases for each load, the address lookup and the snapshot defaults.

All identifiers, dates and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from civreg.plans import audits
from civreg.plans.feed_loads import load_address, load_birth, load_death, load_registration, load_sex
from helpers import feed_frame, feed_row, person_crosswalk

PERSON = {"admin_no": 11, "citizen_no": 21}
D = dt.datetime


def times(n):
    return [f"201{i}010112000000" for i in range(n)]


def crosswalk(spark):
    return person_crosswalk(spark, [(1, 11, 21)])


def image(**fields):
    return {**PERSON, **fields}


def test_birth_changes_from_every_kind(spark):
    t = times(4)
    feed = feed_frame(spark, [
        feed_row(1, "T", t[0], new=image(birth_date=19800101)),
        feed_row(2, "W", t[1], old=image(birth_date=19800101), new=image(birth_date=19800101)),
        feed_row(3, "C", t[2], old=image(birth_date=19800101), new=image(birth_date=19800110)),
        feed_row(4, "X", t[3], old=image(birth_date=19800110), new=image(birth_date=19800101)),
        feed_row(4, "X", t[3], old=image(birth_date=19800110), new=image(birth_date=19800101)),  # repeated delivery
    ])
    rows = load_birth(feed, crosswalk(spark)).rows.orderBy("seq").collect()
    assert [(r.seq, r.born_on, r.notified_at) for r in rows] == [
        (1, D(1980, 1, 1), D(2010, 1, 1, 12)),
        (2, D(1980, 1, 10), D(2012, 1, 1, 12)),
        (3, D(1980, 1, 1), D(2013, 1, 1, 12)),
    ]


def test_sex_late_message_against_stored_baseline(spark):
    feed = feed_frame(spark, [
        feed_row(1, "T", "2010010112000000", new=image(sex="V")),
        feed_row(6, "W", "2016010112000000", old=image(sex="V"), new=image(sex="V")),
        feed_row(7, "W", "2017010112000000", old=image(sex="V"), new=image(sex="X")),
    ])
    stored = spark.createDataFrame(
        [(1, 1, 2, D(2015, 1, 1))], "person_id long, seq long, type_id int, notified_at timestamp_ntz")
    rows = load_sex(feed, crosswalk(spark), stored).rows.collect()
    assert [(r.seq, r.type_id, r.notified_at) for r in rows] == [(2, 2, D(2010, 1, 1, 12))]


def test_registration_relevance_and_change_rules(spark):
    t = times(5)
    feed = feed_frame(spark, [
        feed_row(1, "T", t[0], new=image(municipality=363, registered_date=20000101)),
        feed_row(2, "W", t[1], old=image(municipality=363, registered_date=20000101),
                 new=image(municipality=363, registered_date=20000101)),
        feed_row(3, "W", t[2], old=image(municipality=363, registered_date=20000101),
                 new=image(municipality=344, registered_date=20150601)),
        feed_row(4, "C", t[3], old=image(municipality=344, registered_date=20150601), new=image()),
        feed_row(5, "W", t[4], old=image(municipality=344, registered_date=20150601), new=image(municipality=599)),
    ])
    cw = crosswalk(spark)
    first = load_registration(feed, cw).rows
    rows = first.orderBy("seq").collect()
    assert [(r.seq, r.municipality, r.registered_on) for r in rows] == [
        (1, 363, D(2000, 1, 1)), (2, 344, D(2015, 6, 1)), (3, 599, None)]
    assert load_registration(feed, cw, first).rows.count() == 0


def _deaths(spark, rows):
    out = load_death(feed_frame(spark, rows), crosswalk(spark)).rows.orderBy("seq").collect()
    return [r.died_on for r in out]


def test_death_and_retraction(spark):
    base = [
        feed_row(1, "T", "2016010112000000", new=image()),
        feed_row(2, "W", "2016030512000000", old=image(), new=image(death_date=20160301)),
    ]
    assert _deaths(spark, base + [feed_row(3, "T", "2016040112000000", new=image())]) == [D(2016, 3, 1), None]
    correction = feed_row(3, "C", "2016040112000000", old=image(death_date=20160301), new=image())
    assert _deaths(spark, base + [correction]) == [D(2016, 3, 1)]
    hidden = [feed_row(3, "W", "2016032012000000", old=image(), new=image()),
              feed_row(4, "T", "2016040112000000", new=image())]
    assert _deaths(spark, base + hidden) == [D(2016, 3, 1)]
    lone = [feed_row(9, "T", "2016030512000000", new=image(death_date=20160301))]
    assert _deaths(spark, lone) == [D(2016, 3, 1)]


def test_address_history_keeps_each_message(spark):
    x = {"street_code": 100, "house_no": 10, "postcode": "1011AB", "country": 6030, "relation_date": 20100101}
    y = {"street_code": 200, "house_no": 5, "postcode": "1012 cd", "country": 6030, "relation_date": 20150101}
    feed = feed_frame(spark, [
        feed_row(1, "T", "2010010112000000", new=image(**x)),
        feed_row(2, "W", "2011010112000000", old=image(**x), new=image(**x)),
        feed_row(3, "W", "2012010112000000", old=image(**x), new=image(**y)),
    ])
    rows = load_address(feed, crosswalk(spark)).rows
    got = [(r.seq, r.street_code, r.postcode4, r.postcode2, r.notified_at.year) for r in rows.orderBy("seq").collect()]
    assert got == [(1, 100, 1011, "AB", 2010), (2, 100, 1011, "AB", 2011), (3, 100, 1011, "AB", 2012),
                   (4, 200, 1012, " c", 2012)]
    redundant = audits.audit_redundancy({"address": rows}).collect()
    assert sorted(r.seq for r in redundant) == [2, 3]
