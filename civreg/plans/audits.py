"""Audits of the register against its documented data-quality rules.

Each audit returns its violations as rows; none stops a load.  Row-sequence
rules (alternation, chains, redundancy) use windows partitioned by person;
referential and key rules are anti-joins and grouped counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civreg.functions.codes import KNOWN_TYPE_IDS
from civreg.functions.timecodes import ts_literal
from civreg.functions.addresses import is_invalid_postcode, postcode2, postcode4
from civreg.functions.timecodes import decode_int_date, is_invalid_int_date
from civreg.operators.sequence import HEAVY_ROWS, split_by_weight
from civreg.plans.feed_loads import prepare_feed_images
from civreg.plans.readers import municipal_moves

# Payload compared by the redundancy audit, per history.
REDUNDANCY_PAYLOAD = {
    "birth": ["born_on"],
    "sex": ["type_id"],
    "registration": ["municipality", "registered_on"],
    "settlement": ["country", "direction", "settled_on"],
    "death": ["died_on"],
    "address": ["register_id", "street_code", "municipality", "country", "house_no", "house_letter", "house_suffix",
                "postcode4", "postcode2", "valid_at"],
}
REQUIRED_FIELDS = {
    "birth": ["notified_at", "born_on"],
    "sex": ["notified_at", "type_id"],
    "registration": ["notified_at"],
    "settlement": ["notified_at", "country", "settled_on"],
    "death": ["notified_at", "valid_at"],
    "address": ["notified_at"],
}
PAYLOAD_DATE = {"birth": "born_on", "registration": "registered_on", "settlement": "settled_on", "death": "died_on"}


def audit_references(crosswalk: DataFrame, deletions: DataFrame) -> DataFrame:
    """Null or dangling person references and unknown identifier types."""
    persons = crosswalk.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    dangling = deletions.where(F.col("person_id").isNotNull()).join(persons, "person_id", "left_anti").select(
        F.lit("dangling_person").alias("rule"), F.lit("deletions").alias("table_name"), "person_id", "seq",
        F.col("person_id").cast("string").alias("detail"))
    unknown = crosswalk.where(~F.coalesce(F.col("type_id").isin(*KNOWN_TYPE_IDS), F.lit(False))).select(
        F.lit("unknown_type").alias("rule"), F.lit("crosswalk").alias("table_name"), "person_id", "seq",
        F.col("type_id").cast("string").alias("detail"))
    null_cw = crosswalk.where(F.col("person_id").isNull()).select(
        F.lit("null_person").alias("rule"), F.lit("crosswalk").alias("table_name"), "person_id", "seq",
        F.lit(None).cast("string").alias("detail"))
    null_del = deletions.where(F.col("person_id").isNull()).select(
        F.lit("null_person").alias("rule"), F.lit("deletions").alias("table_name"), "person_id", "seq",
        F.lit(None).cast("string").alias("detail"))
    return dangling.unionByName(unknown).unionByName(null_cw).unionByName(null_del).distinct()


def audit_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row keys (person_id, seq) that occur in two or more rows of a table."""
    parts = [
        df.groupBy("person_id", "seq").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2").select(
            F.lit(name).alias("table_name"), "person_id", "seq", "copies")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_required_fields(histories: Mapping[str, DataFrame]) -> DataFrame:
    """History rows missing a mandatory field, one row per missing column."""
    parts = []
    for name, h in histories.items():
        cols = REQUIRED_FIELDS[name]
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(h.select(F.lit(name).alias("history"), "person_id", "seq",
                              F.explode(missing).alias("column_name")))
    return _union(parts)


def audit_temporal_consistency(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Dates that contradict each other: payload or validity after notification, payload after validity."""
    parts = []
    for name, h in histories.items():
        checks = [("valid_after_notified", F.col("valid_at") > F.col("notified_at"))]
        if name in PAYLOAD_DATE:
            d = F.col(PAYLOAD_DATE[name])
            checks.append(("payload_after_valid", d > F.col("valid_at")))
            checks.append(("payload_after_notified", d > F.col("notified_at")))
        rules = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]))
        parts.append(h.select(F.explode(rules).alias("rule"), F.lit(name).alias("history"), "person_id", "seq"))
    return _union(parts)


def audit_redundancy(histories: Mapping[str, DataFrame], baseline=None, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Rows repeating the previous row's payload (nulls equal); rows after a pre-baseline row are exempt.

    The address history keeps a row per message, so a person in a large share of all messages
    has a long history there; such persons are split off and sequenced by range.
    """
    parts = []
    order = ["notified_at", "seq"]
    for name, h in histories.items():
        payload = REDUNDANCY_PAYLOAD[name]
        rows = h.select("person_id", "seq", "notified_at", *payload)
        for part, seq in split_by_weight(rows, heavy_rows=heavy_rows):
            lagged = seq.lag(part, [*payload, "seq", "notified_at"], order)
            same = F.col("_has_prev")
            for c in payload:
                same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
            if baseline is not None:
                same = same & ~(F.col("_prev_notified_at") < ts_literal(baseline))
            parts.append(lagged.where(same).select(F.lit(name).alias("history"), "person_id", "seq",
                                                   F.col("_prev_seq").alias("previous_seq")))
    return _union(parts)


def audit_deletion_status(deletions: DataFrame) -> DataFrame:
    """First status false, repeated status, missing or decreasing validity in the deletion history."""
    rows = deletions.where(F.col("person_id").isNotNull()).dropDuplicates(["person_id", "seq"])
    w = Window.partitionBy("person_id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    lagged = rows.select(
        "person_id", "seq", "status", "valid_at",
        F.lag("status").over(w).alias("_prev_status"),
        F.lag(F.lit(True), 1, False).over(w).alias("_has_prev"),
        F.max("valid_at").over(before).alias("_max_before"),
    )
    checks = [
        ("first_false", ~F.col("_has_prev") & (F.col("status") == F.lit(False))),
        ("repeated_status", F.col("status") == F.col("_prev_status")),
        ("missing_valid_at", F.col("valid_at").isNull()),
        ("decreasing_valid_at", F.col("valid_at") < F.col("_max_before")),
    ]
    rules = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]))
    return lagged.select(F.explode(rules).alias("rule"), "person_id", "seq")


def audit_registration_chain(registrations: DataFrame, home: int | None = None) -> DataFrame:
    """Municipality changes whose registration date does not advance."""
    w = Window.partitionBy("person_id").orderBy("notified_at", "seq")
    lagged = registrations.select(
        "person_id", "seq", "municipality", "registered_on",
        F.lag("municipality").over(w).alias("from_municipality"),
        F.lag("registered_on").over(w).alias("_prev_on"),
    )
    moved = (F.col("municipality").isNotNull() & F.col("from_municipality").isNotNull()
             & (F.col("municipality") != F.col("from_municipality")))
    stuck = F.col("registered_on").isNull() | F.col("_prev_on").isNull() | (F.col("registered_on") <= F.col("_prev_on"))
    cond = moved & stuck
    if home is not None:
        cond = cond & ((F.col("municipality") == home) | (F.col("from_municipality") == home))
    return lagged.where(cond).select("person_id", "seq", "from_municipality",
                                     F.col("municipality").alias("to_municipality"))


def audit_migration_alternation(settlements: DataFrame, home_country: int | None = None) -> DataFrame:
    """A new move in the same direction as the previous one (a later settlement date)."""
    w = Window.partitionBy("person_id").orderBy("notified_at", "seq")
    lagged = settlements.select(
        "person_id", "seq", "direction", "country", "settled_on",
        F.lag("direction").over(w).alias("_prev_direction"),
        F.lag("settled_on").over(w).alias("_prev_on"),
        F.lag("country").over(w).alias("_prev_country"),
    )
    cond = (F.col("direction") == F.col("_prev_direction")) & (F.col("settled_on") > F.col("_prev_on"))
    if home_country is not None:
        cond = cond & ((F.col("country") == home_country) | (F.col("_prev_country") == home_country))
    return lagged.where(F.coalesce(cond, F.lit(False))).select("person_id", "seq", "direction")


def audit_address_completeness(addresses: DataFrame) -> DataFrame:
    """Address rows lacking a house number, or both postcode and street, or both postcode and municipality."""
    no_postcode = F.col("postcode4").isNull() | F.col("postcode2").isNull()
    checks = [
        ("no_house_no", F.col("house_no").isNull()),
        ("no_postcode_or_street", no_postcode & F.col("street_code").isNull()),
        ("no_postcode_or_municipality", no_postcode & F.col("municipality").isNull()),
    ]
    rules = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks]))
    return addresses.select(F.explode(rules).alias("rule"), "person_id", "seq")


def audit_address_moves(registrations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Moves between municipalities with no address starting on the move date."""
    moves = municipal_moves(registrations).where(F.col("moved_on").isNotNull()).withColumn(
        "_day", F.to_date("moved_on"))
    starts = addresses.where(F.col("valid_at").isNotNull()).select("person_id", F.to_date("valid_at").alias("_day")) \
        .distinct()
    return moves.join(starts, ["person_id", "_day"], "left_anti").select("person_id", "seq", "moved_on")


ADDRESS_MATCH = ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode4", "postcode2",
                 "valid_at"]


def audit_history_order(addresses: DataFrame, feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Instants where an old-image address row is sequenced after a row that only the new image gave.

    Images that the address load rejects gave no row and are left out.
    """
    # Linked as in the address load, which spreads persons in a large share of all messages over many tasks.
    images = prepare_feed_images(feed, crosswalk, ["address"])
    linked = _union([
        part.where(~is_invalid_postcode("postcode") & ~is_invalid_int_date("relation_date")).select(
            "person_id", "notified_at", "image", "street_code", "house_no", "house_letter", "house_suffix", "country",
            postcode4("postcode").alias("postcode4"), postcode2("postcode").alias("postcode2"),
            decode_int_date("relation_date").alias("valid_at"))
        for part in (images.linked, images.heavy) if part is not None])
    sides = linked.groupBy("person_id", "notified_at", *ADDRESS_MATCH).agg(
        F.max((F.col("image") == 0).cast("int")).alias("_old"),
        F.max((F.col("image") == 1).cast("int")).alias("_new"),
    )
    keys = ["person_id", "notified_at", *ADDRESS_MATCH]
    r = sides.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_old", "_new")
    cond = [addresses[k].eqNullSafe(r[f"_s_{k}"]) for k in keys]
    tagged = addresses.select(*keys, "seq").join(r, cond, "inner")
    per_instant = tagged.groupBy("person_id", "notified_at").agg(
        F.max(F.when(F.col("_old") == 1, F.col("seq"))).alias("old_seq"),
        F.min(F.when((F.col("_new") == 1) & (F.col("_old") == 0), F.col("seq"))).alias("new_seq"),
    )
    return per_instant.where(F.col("old_seq") > F.col("new_seq"))


# Column naming each audit's rule in the summary: its rule, else its history or table, else none.
def _summary_rule(df: DataFrame):
    for c in ("rule", "history", "table_name"):
        if c in df.columns:
            return F.col(c)
    return F.lit("")


def quality_report(store, results: Mapping[str, DataFrame]) -> DataFrame:
    """Write each audit's violation rows to ``store`` and return violations per (audit, rule)."""
    parts = []
    for name, df in results.items():
        store.append(name, df, "report")
        written = store.read(name)
        parts.append(written.groupBy(_summary_rule(written).alias("rule")).agg(
            F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("audit"), "rule", "violations"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    store.append("quality_summary", summary, "report")
    return store.read("quality_summary").select("audit", "rule", "violations")
