"""Builders for small hand-made register tables used by the tests."""

from __future__ import annotations

import datetime as dt

from civreg.sources import schemas

FEED_FIELDS = schemas.IMAGE_FIELD_NAMES


def feed_row(message_ref: int, kind: str, message_time: str, old: dict | None = None, new: dict | None = None):
    """One change-feed row; ``old``/``new`` give unprefixed image fields, the rest is null."""
    old = old or {}
    new = new or {}
    row = {"message_ref": message_ref, "kind": kind, "message_time": message_time}
    for f in FEED_FIELDS:
        row[f"old_{f}"] = old.get(f)
        row[f"new_{f}"] = new.get(f)
    return tuple(row[c] for c in schemas.FEED_COLUMNS)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANGE_FEED)


def crosswalk_frame(spark, rows):
    """Rows of (person_id, seq, type_id, code, notified_at)."""
    full = [(p, s, t, c, None, None, dt.datetime(2000, 1, 1), n) for p, s, t, c, n in rows]
    return spark.createDataFrame(full, schemas.CROSSWALK)


def person_crosswalk(spark, persons):
    """A crosswalk giving person k admin number a and citizen number c, for (k, a, c) triples."""
    rows = []
    for k, a, c in persons:
        rows.append((k, 1, 2, a, dt.datetime(2000, 1, 1)))
        rows.append((k, 2, 1, c, dt.datetime(2000, 1, 1)))
    return crosswalk_frame(spark, rows)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
