"""Declared schemas of the raw register tables and the stored histories.

Raw tables are always read with these schemas, never inferred, so a delivery
whose types drift fails at the scan instead of silently changing a join key.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seventeen fields each change message carries twice, as old_ and new_ image.
IMAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("admin_no", LONG),
    ("citizen_no", LONG),
    ("birth_date", INT),
    ("sex", STR),
    ("municipality", LONG),
    ("registered_date", INT),
    ("immigration_country", LONG),
    ("emigration_country", LONG),
    ("settled_date", INT),
    ("relation_date", INT),
    ("death_date", INT),
    ("street_code", LONG),
    ("house_no", INT),
    ("house_letter", STR),
    ("house_suffix", STR),
    ("country", LONG),
    ("postcode", STR),
]
IMAGE_FIELD_NAMES = [n for n, _ in IMAGE_FIELDS]
DATE_FIELDS = ["birth_date", "registered_date", "settled_date", "relation_date", "death_date"]
ADDRESS_FIELDS = ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode"]

FEED_HEADER: list[tuple[str, T.DataType]] = [("message_ref", LONG), ("kind", STR), ("message_time", STR)]

CHANGE_FEED = _struct(
    FEED_HEADER + [(f"{side}_{n}", t) for n, t in IMAGE_FIELDS for side in ("old", "new")]
)
FEED_COLUMNS = CHANGE_FEED.fieldNames()

SNAPSHOTS = _struct(
    [
        ("snapshot_year", INT),
        ("admin_no", LONG),
        ("citizen_no", LONG),
        ("birth_date", INT),
        ("sex", STR),
        ("registered_date", INT),
        ("settled_date", INT),
        ("immigration_country", LONG),
        ("street_code", LONG),
        ("house_no", INT),
        ("house_letter", STR),
        ("house_suffix", STR),
        ("postcode", STR),
        ("relation_date", INT),
    ]
)

ENVELOPE: list[tuple[str, T.DataType]] = [
    ("person_id", LONG),
    ("seq", LONG),
    ("valid_at", TS),
    ("recorded_at", TS),
    ("stored_at", TS),
    ("notified_at", TS),
]

CROSSWALK = _struct(
    [("person_id", LONG), ("seq", LONG), ("type_id", INT), ("code", LONG)] + ENVELOPE[2:]
)
DELETIONS = _struct([("person_id", LONG), ("seq", LONG), ("status", BOOL)] + ENVELOPE[2:])

DELETION_NOTICES = _struct([("notice_ref", LONG), ("action", STR), ("message_time", STR), ("admin_no", LONG),
                            ("citizen_no", LONG), ("valid_date", INT)])
FEED_CSV_LINES = _struct([("delivery_id", LONG), ("line_no", LONG), ("line", STR)])

STREETS = _struct([("street_id", LONG), ("street_code", INT), ("name", STR), ("valid_at", TS)])
ADDRESS_NUMBERS = _struct(
    [
        ("number_id", LONG),
        ("street_id", LONG),
        ("postcode", STR),
        ("house_no", INT),
        ("house_letter", STR),
        ("house_suffix", STR),
        ("valid_at", TS),
        ("status", INT),
    ]
)
OBJECT_LINKS = _struct([("object_id", LONG), ("number_id", LONG), ("object_kind", STR)])
DWELLING_CYCLES = _struct(
    [("object_id", LONG), ("neighbourhood_id", LONG), ("cycle_no", INT), ("begin_at", TS)]
)
BERTH_CYCLES = _struct(
    [("object_id", LONG), ("neighbourhood_id", LONG), ("valid_from", TS), ("cycle_no", INT)]
)
PITCH_CYCLES = _struct(
    [("object_id", LONG), ("neighbourhood_id", LONG), ("cycle_no", INT), ("start_date", DATE)]
)
NEIGHBOURHOODS = _struct(
    [
        ("neighbourhood_id", LONG),
        ("district_code", STR),
        ("code", STR),
        ("name", STR),
        ("valid_from", TS),
        ("valid_to", TS),
    ]
)
ADDRESS_PROBES = _struct(
    [
        ("probe_id", LONG),
        ("postcode", STR),
        ("street_code", LONG),
        ("house_no", INT),
        ("house_letter", STR),
        ("house_suffix", STR),
        ("as_of", TS),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "change_feed": CHANGE_FEED,
    "snapshots": SNAPSHOTS,
    "crosswalk": CROSSWALK,
    "deletions": DELETIONS,
    "deletion_notices": DELETION_NOTICES,
    "feed_csv_lines": FEED_CSV_LINES,
    "streets": STREETS,
    "address_numbers": ADDRESS_NUMBERS,
    "object_links": OBJECT_LINKS,
    "dwelling_cycles": DWELLING_CYCLES,
    "berth_cycles": BERTH_CYCLES,
    "pitch_cycles": PITCH_CYCLES,
    "neighbourhoods": NEIGHBOURHOODS,
    "address_probes": ADDRESS_PROBES,
}

# Payload columns of each stored history (the envelope is shared).
HISTORY_PAYLOADS: dict[str, list[tuple[str, T.DataType]]] = {
    "birth": [("born_on", TS)],
    "sex": [("type_id", INT)],
    "registration": [("municipality", LONG), ("registered_on", TS)],
    "settlement": [("country", LONG), ("direction", INT), ("settled_on", TS)],
    "death": [("died_on", TS)],
    "address": [
        ("register_id", LONG),
        ("street_code", LONG),
        ("municipality", LONG),
        ("country", LONG),
        ("house_no", INT),
        ("house_letter", STR),
        ("house_suffix", STR),
        ("postcode4", INT),
        ("postcode2", STR),
    ],
    "deletion": [("status", BOOL)],
}
HISTORY_NAMES = ("birth", "sex", "registration", "settlement", "death", "address")


def history_schema(name: str) -> T.StructType:
    """Stored schema of a history table: envelope plus payload."""
    return _struct(ENVELOPE[:2] + HISTORY_PAYLOADS[name] + ENVELOPE[2:])


def history_columns(name: str) -> list[str]:
    return history_schema(name).fieldNames()


def payload_columns(name: str) -> list[str]:
    return [n for n, _ in HISTORY_PAYLOADS[name]]
