"""Point-in-time questions over the histories: state as known, validity intervals, moves.

The canonical order of a person's history is ``(notified_at, seq)``.  "As known
at t" means: only rows notified at or before t, and the last of them wins, even
when its payload is null.  Per-person picks are ``max_by`` aggregates (partial
aggregation before the shuffle); sequences of rows use windows partitioned by
person.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.functions.timecodes import ts_literal
from civreg.operators.history import latest_per_key, state_as_known
from civreg.operators.sequence import HEAVY_ROWS, split_by_weight

HISTORY_PAYLOAD = {
    "birth": ["born_on"],
    "sex": ["type_id"],
    "registration": ["municipality", "registered_on"],
    "settlement": ["country", "direction", "settled_on"],
    "death": ["died_on"],
    "address": ["street_code", "house_no", "house_letter", "house_suffix", "postcode4", "postcode2", "valid_at"],
}

# Output names of each history's payload in a person's combined state.
STATE_COLUMNS = {
    "birth": {"born_on": "born_on"},
    "sex": {"type_id": "sex_type_id"},
    "registration": {"municipality": "municipality", "registered_on": "registered_on"},
    "settlement": {"country": "country", "direction": "direction", "settled_on": "settled_on"},
    "death": {"died_on": "died_on"},
    "address": {"street_code": "street_code", "house_no": "house_no", "house_letter": "house_letter",
                "house_suffix": "house_suffix", "postcode4": "postcode4", "postcode2": "postcode2",
                "valid_at": "address_valid_at"},
}
STATE_ORDER = ["born_on", "sex_type_id", "municipality", "registered_on", "country", "direction", "settled_on",
               "died_on", "street_code", "house_no", "house_letter", "house_suffix", "postcode4", "postcode2",
               "address_valid_at"]

DEFAULT_KNOWN_AT = "2014-01-01 00:00:00"
DEFAULT_AT = "2016-01-01 00:00:00"


def registration_as_known(registrations: DataFrame, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """Each person's municipality as the register knew it at ``known_at``."""
    return state_as_known(registrations, known_at, ["municipality", "registered_on"]).select(
        "person_id", "municipality", "registered_on", "notified_at", "seq"
    )


def person_state_as_known(histories: Mapping[str, DataFrame], known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """All six attributes per person as known at ``known_at``, in one shuffle.

    The six histories are unioned as (person, history, order, payload struct)
    and pivoted with one ``max_by`` per history whose ordering is null for the
    other histories' rows.
    """
    parts = []
    for name, hist in histories.items():
        payload = F.struct(*[F.col(c).alias(out) for c, out in STATE_COLUMNS[name].items()])
        parts.append(hist.where(F.col("notified_at") <= ts_literal(known_at)).select(
            "person_id", F.lit(name).alias("history"), F.struct("notified_at", "seq").alias("_order"),
            payload.alias(f"_p_{name}"),
        ))
    unioned = _union_wide(parts)
    aggs = [
        F.max_by(F.col(f"_p_{name}"), F.when(F.col("history") == name, F.col("_order"))).alias(f"_p_{name}")
        for name in histories
    ]
    state = unioned.groupBy("person_id").agg(*aggs)
    cols = []
    for name in histories:
        for out in STATE_COLUMNS[name].values():
            cols.append(F.col(f"_p_{name}.{out}").alias(out))
    out = state.select("person_id", *cols)
    for c in STATE_ORDER:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None))
    return out.select("person_id", *STATE_ORDER)


def _union_wide(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def validity_intervals(history: DataFrame, effective: str, values: list[str], known_at=None) -> DataFrame:
    """Half-open intervals ``[valid_from, valid_to)`` per person from an effective-date column.

    Per (person, effective date) the row last in (notified_at, seq) order wins;
    winners ordered by date give intervals ending at the next winner's date.
    """
    rows = history.where(F.col(effective).isNotNull())
    if known_at is not None:
        rows = rows.where(F.col("notified_at") <= ts_literal(known_at))
    winners = latest_per_key(rows, ["person_id", effective], ["notified_at", "seq"], values)
    w = Window.partitionBy("person_id").orderBy(effective)
    return winners.select(
        "person_id", F.col(effective).alias("valid_from"), F.lead(effective).over(w).alias("valid_to"), *values
    )


def registration_intervals(registrations: DataFrame, known_at=None) -> DataFrame:
    return validity_intervals(registrations, "registered_on", ["municipality"], known_at)


ADDRESS_INTERVAL_VALUES = ["country", "street_code", "house_no", "house_letter", "house_suffix", "postcode4",
                           "postcode2"]


def address_intervals(addresses: DataFrame, known_at=None) -> DataFrame:
    return validity_intervals(addresses, "valid_at", ADDRESS_INTERVAL_VALUES, known_at)


def active_persons(crosswalk: DataFrame, deaths: DataFrame, deletions: DataFrame, at=DEFAULT_AT) -> DataFrame:
    """Persons neither dead nor administratively deleted at ``at``, honouring retractions and reinstatements."""
    persons = crosswalk.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    last_death = state_as_known(deaths, at, ["died_on"])
    dead = last_death.where(F.col("died_on") <= ts_literal(at)).select("person_id")
    last_deletion = state_as_known(deletions.where(F.col("person_id").isNotNull()), at, ["status"])
    deleted = last_deletion.where(F.col("status")).select("person_id")
    return persons.join(dead, "person_id", "left_anti").join(deleted, "person_id", "left_anti")


def _with_prev(history: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("person_id").orderBy("notified_at", "seq")
    return history.withColumns({
        **{f"_prev_{c}": F.lag(c).over(w) for c in cols},
        "_has_prev": F.lag(F.lit(True), 1, False).over(w),
    })


def municipal_moves(registrations: DataFrame) -> DataFrame:
    """Each change between two known municipalities: origin, destination and registration date."""
    lagged = _with_prev(registrations, ["municipality"])
    prev = F.col("_prev_municipality")
    return lagged.where(prev.isNotNull() & F.col("municipality").isNotNull() & (prev != F.col("municipality"))).select(
        "person_id", "seq", prev.alias("from_municipality"), F.col("municipality").alias("to_municipality"),
        F.col("registered_on").alias("moved_on"), "notified_at",
    )


def migration_moves(settlements: DataFrame) -> DataFrame:
    """Each person's immigrations and emigrations: rows whose (country, direction) changes."""
    lagged = _with_prev(settlements, ["country", "direction"])
    changed = (
        ~F.col("_has_prev")
        | ~F.col("country").eqNullSafe(F.col("_prev_country"))
        | ~F.col("direction").eqNullSafe(F.col("_prev_direction"))
    )
    return lagged.where(changed).select(
        "person_id", "seq", "country", "direction", "settled_on",
        F.col("_prev_country").alias("previous_country"), F.col("_prev_direction").alias("previous_direction"),
        "notified_at",
    )


def _summary(name: str) -> Column:
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in HISTORY_PAYLOAD[name]]
    return F.concat_ws(" ", F.lit(name), *parts)


def person_timeline(histories: Mapping[str, DataFrame], heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """All history rows of a person in canonical order, with their position and a payload summary.

    Persons with very long timelines are numbered by the range sequencer, so no one person's rows
    are ordered in a single task.
    """
    parts = [
        h.select("person_id", F.lit(name).alias("history"), "seq", "notified_at", _summary(name).alias("summary"))
        for name, h in histories.items()
    ]
    rows = _union_wide(parts)
    order = ["notified_at", "history", "seq"]
    numbered = [seq.number(part, order, "position") for part, seq in split_by_weight(rows, heavy_rows=heavy_rows)]
    out = numbered[0]
    for n in numbered[1:]:
        out = out.unionByName(n)
    return out.select("person_id", "history", "seq", "notified_at", "position", "summary")


def changed_persons_between(histories: Mapping[str, DataFrame], from_at="2014-01-01 00:00:00",
                            to_at="2015-01-01 00:00:00") -> DataFrame:
    """Persons whose known state differs between two moments, with the changed column names."""
    a = person_state_as_known(histories, from_at)
    b = person_state_as_known(histories, to_at)
    a = a.select("person_id", *[F.col(c).alias(f"_a_{c}") for c in STATE_ORDER])
    b = b.select("person_id", *[F.col(c).alias(f"_b_{c}") for c in STATE_ORDER])
    joined = a.join(b, "person_id", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in sorted(STATE_ORDER)
    ]))
    return joined.select("person_id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)
