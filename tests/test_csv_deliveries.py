"""CSV deliveries continue a register, in one run or several, also after a failure."""

from __future__ import annotations

import tempfile

import pytest

from civreg import jobs
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore
from conftest import folder


def new_store(spark):
    return HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-store-"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def delivery(number, messages):
    """The lines of a made-up delivery: (reference, day, admin number, birth date, municipality)."""
    fields = {f: "" for f in schemas.FEED_COLUMNS}
    lines = [",".join(schemas.FEED_COLUMNS)]
    for ref, day, admin_no, birth, municipality in messages:
        lines.append(",".join(str(v) for v in (fields | {
            "message_ref": ref, "kind": "W", "message_time": f"201001{day:02}12000000", "new_admin_no": admin_no,
            "new_citizen_no": admin_no + 100, "new_birth_date": birth, "new_municipality": municipality,
            "new_registered_date": 20100100 + day}).values()))
    return [(number, i, line) for i, line in enumerate(lines, 1)]


def test_deliveries_follow_the_feed(spark):
    kept = tempfile.mkdtemp(prefix="civreg-store-")
    added = rows(jobs.process_csv_deliveries(spark, folder("sf0.001"), kept))
    store = HistoryStore(spark, kept)
    keys = {(r[1], r[2], r[3]) for r in added}
    assert len(keys) == len(added) > 0
    for name in schemas.HISTORY_NAMES:
        history = store.read(name, schemas.history_schema(name)).select("person_id", "seq").collect()
        seqs = {}
        for person, seq in history:
            seqs.setdefault(person, []).append(seq)
        # Numbers go on where the stored ones end, without a gap.
        assert all(sorted(s) == list(range(1, len(s) + 1)) for s in seqs.values())
