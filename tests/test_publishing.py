"""Published histories hold only sound rows, and publishing them again changes nothing."""

from __future__ import annotations

import tempfile

from civreg import jobs
from civreg.plans.audits import audit_redundancy
from civreg.plans.publishing import judge_history, publish
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore
from conftest import folder
from helpers import ts


def test_reasons_and_rows_between(spark):
    schema = schemas.history_schema("death")
    rows = [  # seq, died_on, valid_at, notified_at
        (1, "2015-01-01", "2015-01-01", "2015-01-02"),
        (2, "2015-03-01", "2015-03-01", "2015-02-01"),  # told before it happened
        (3, "2015-01-01", None, "2015-03-01"),  # repeats the first, since the second doesn't count
        (4, "2015-01-01", "2015-01-01", "2015-04-01"),
        (5, None, None, "2015-05-01"),  # withdrawn
        (6, "2015-01-01", "2015-01-01", "2015-06-01"),
    ]
    values = [{"person_id": 1, "seq": s, "died_on": d and ts(d), "valid_at": v and ts(v), "notified_at": ts(n)} for s, d, v, n in rows]
    history = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in values], schema)
    expected = {1: None, 2: "inconsistent", 3: "repeat", 4: "repeat", 5: None, 6: None}
    for heavy_rows in (1_000_000, 2):
        assert {r["seq"]: r["withheld"] for r in judge_history("death", history, heavy_rows).collect()} == expected


def test_published_rows_are_sound(spark):
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    judged = jobs.publish_histories(spark, folder("odd"), kept)
    store = HistoryStore(spark, kept)
    published = {name: store.read(name, schemas.history_schema(name)) for name in schemas.HISTORY_NAMES}
    assert sum(df.count() for df in published.values()) == judged.where("withheld IS NULL").count() > 0
    assert judged.where("withheld IS NOT NULL").count() > 0
    assert audit_redundancy(published).isEmpty()
    again = publish(HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-store-")), published)
    assert again.where("withheld IS NOT NULL").isEmpty()
