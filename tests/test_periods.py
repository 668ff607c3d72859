"""Periods of belief, days lived and yearly accounts, on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt

from civreg import jobs
from civreg.plans.accounts import JOINERS, LEAVERS, population_accounts
from civreg.plans.bitemporal import bitemporal_registrations, successors
from civreg.plans.readers import registration_intervals
from civreg.plans.residence import residence_stays
from civreg.sources import schemas
from conftest import folder
from helpers import ts


def history(spark, name, rows):
    """Rows given as dictionaries; what they leave out is null."""
    schema = schemas.history_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def registration(seq, on, notified, municipality, person=1):
    return {"person_id": person, "seq": seq, "registered_on": on and ts(on), "notified_at": ts(notified), "municipality": municipality}


def test_successors_of_dates_that_come_late():
    # The third date is heard of first, then the first and the last together, then the second.
    assert successors([5, 9, 2, 5]) == [(2, 2, None), (0, 0, 2), (2, 0, 3), (3, 0, None), (0, 1, 1), (1, 1, 2)]
    assert successors([]) == []


def test_beliefs_equal_the_intervals_at_every_moment(spark):
    rows = history(spark, "registration", [
        registration(1, "2010-01-01", "2010-02-01", 10),
        registration(2, "2012-01-01", "2012-02-01", 20),
        registration(3, "2010-01-01", "2012-02-01", 30),  # at the same time as the one before
        registration(4, "2010-01-01", "2013-01-01", None),
        registration(5, "2010-01-01", "2014-01-01", 30),  # believed again
        registration(6, "2010-01-01", "2014-06-01", 30),  # changes nothing
        registration(7, "2011-01-01", "2015-01-01", 40),  # comes in between
        registration(8, None, "2015-06-01", 50),
        registration(1, "2011-01-01", "2011-01-01", None, person=2),
    ])
    found = [r.asDict() for r in bitemporal_registrations(rows).collect()]
    assert len([r for r in found if r["person_id"] == 1]) == 7
    columns = ["person_id", "valid_from", "valid_to", "municipality"]
    for moment in sorted({r["notified_at"] for r in rows.collect()}):
        believed = [tuple(r[c] for c in columns) for r in found
                    if r["known_from"] <= moment and (r["known_to"] is None or r["known_to"] > moment)]
        expected = [tuple(r[c] for c in columns) for r in registration_intervals(rows, moment).collect()]
        assert sorted(believed, key=repr) == sorted(expected, key=repr), moment


def test_stays_end_by_move_death_and_limit(spark):
    addresses = history(spark, "address", [
        {"person_id": p, "seq": i, "valid_at": ts(on), "notified_at": ts(on)}
        for p, i, on in [(1, 1, "2014-05-01"), (1, 2, "2015-05-01"), (1, 3, "2018-01-01"), (2, 1, "2016-01-01"), (3, 1, "2016-01-01")]])
    deaths = history(spark, "death", [
        {"person_id": 2, "seq": 1, "died_on": ts("2016-02-01"), "notified_at": ts("2016-02-02")},
        {"person_id": 3, "seq": 1, "died_on": ts("2016-02-01"), "notified_at": ts("2016-02-02")},
        {"person_id": 3, "seq": 2, "died_on": None, "notified_at": ts("2016-03-02")}])  # the death is withdrawn
    stays = sorted((r["person_id"], str(r["valid_from"].date()), str(r["ends_at"].date()))
                   for r in residence_stays(addresses, deaths).collect())
    assert stays == [(1, "2014-05-01", "2015-05-01"), (1, "2015-05-01", "2017-01-01"), (2, "2016-01-01", "2016-02-01"),
                     (3, "2016-01-01", "2017-01-01")]


def test_nobody_lives_more_days_than_the_year_has(spark):
    rows = jobs.residence_days_by_neighbourhood(spark, folder("sf0.001")).collect()
    assert rows
    for r in rows:
        assert 0 < r["days"] <= r["persons"] * (dt.date(r["year"] + 1, 1, 1) - dt.date(r["year"], 1, 1)).days


def test_accounts_by_cause(spark):
    new_year = "2011-01-01 00:00:00"
    registrations = history(spark, "registration", [
        registration(1, "2009-01-01", "2009-01-01", 10, person=1),  # moves
        registration(2, "2010-06-01", "2010-06-01", 20, person=1),
        registration(1, "2010-03-01", new_year, 10, person=2),  # born; the message comes just in time
        registration(1, "2009-01-01", "2009-01-01", 10, person=3),  # dies
        registration(1, "2009-01-01", "2009-01-01", 10, person=4),  # is deleted
        registration(1, "2009-01-01", "2009-01-01", 10, person=5),  # emigrates
        registration(1, "2010-01-01", "2010-05-01", 10, person=6),  # immigrates
    ])
    births = history(spark, "birth", [{"person_id": 2, "seq": 1, "born_on": ts("2010-03-01"), "notified_at": ts(new_year)}])
    deaths = history(spark, "death", [{"person_id": 3, "seq": 1, "died_on": ts(new_year), "notified_at": ts(new_year)}])
    settlements = history(spark, "settlement", [
        {"person_id": 5, "seq": 1, "direction": 0, "settled_on": ts("2010-05-01"), "notified_at": ts("2010-05-01")},
        {"person_id": 6, "seq": 1, "direction": 1, "settled_on": ts("2010-05-01"), "notified_at": ts("2010-05-01")}])
    deleted = spark.createDataFrame([(4, 1, True, ts("2010-07-01"))], "person_id long, seq long, status boolean, notified_at timestamp_ntz")
    histories = {"birth": births, "registration": registrations, "settlement": settlements, "death": deaths, "deletion": deleted}
    found = {(r["year"], r["municipality"]): {k: v for k, v in r.asDict().items() if v and k not in ("year", "municipality")}
             for r in population_accounts(histories, 2010, 2010).collect()}
    assert found == {
        (2010, 10): {"at_start": 4, "births": 1, "immigrations": 1, "deaths": 1, "emigrations": 1, "moves_out": 1, "other_out": 1,
                     "at_end": 2},
        (2010, 20): {"moves_in": 1, "at_end": 1}}


def test_accounts_balance(spark):
    rows = {(r["year"], r["municipality"]): r for r in jobs.population_accounts(spark, folder("odd")).collect()}
    assert rows
    for (year, municipality), r in rows.items():
        assert r["at_start"] + sum(r[c] for c in JOINERS) - sum(r[c] for c in LEAVERS) == r["at_end"]
        if year < 2016:
            following = rows.get((year + 1, municipality))
            assert (following["at_start"] if following else 0) == r["at_end"]
