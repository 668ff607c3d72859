"""The search for the nearest house number, against a comparison of every probe with every number."""

from __future__ import annotations

import datetime as dt
import random

from civreg.plans.nearest_addresses import nearest_numbers


def test_rings_find_the_nearest_number_at_any_distance(spark):
    rng = random.Random(5)

    def day(n):
        return dt.datetime(2010, 1, 1) + dt.timedelta(days=n)

    numbers, probes = [], []
    for i in range(300):
        since = rng.randrange(1000)
        numbers.append((i, rng.choice([rng.randrange(40), rng.randrange(5000), rng.randrange(90000)]),
                        rng.choice(["1011ab", "1011 AB", "1012XY", None]), rng.choice([1, 2, 3, None]), day(since),
                        rng.choice([None, day(since + rng.randrange(1, 800))])))
    for i in range(300):
        probes.append((i, day(rng.randrange(1500)), rng.choice([rng.randrange(60), rng.randrange(99999)]),
                       rng.choice(["1011AB", "1012xy", "9999ZZ", None]), rng.choice([1, 2, 4, None])))

    def same(a, b):
        return a is not None and b is not None and str(a).replace(" ", "").upper() == str(b).replace(" ", "").upper()

    expected = set()
    for probe, as_of, house_no, *places in probes:
        for k, way in enumerate(("postcode", "street")):
            near = [(abs(n[1] - house_no), n[1], n[0]) for n in numbers
                    if same(n[2 + k], places[k]) and n[4] <= as_of and (n[5] is None or as_of < n[5])]
            if near:
                gap, _, number = min(near)
                expected.add((probe, way, gap, number))
    found = nearest_numbers(
        spark.createDataFrame(probes, "probe_id long, as_of timestamp_ntz, house_no int, postcode string, street_code int"),
        spark.createDataFrame(numbers, "number_id long, house_no int, postcode string, street_code int, "
                                       "since timestamp_ntz, until timestamp_ntz"))
    rows = [tuple(r) for r in found.select("probe_id", "matched_by", "gap", "number_id").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 200
