"""Publish histories that readers can rely on.

A stored history keeps all that the register was told.  Its published form
leaves out rows that are incomplete, contradict themselves or repeat what was
known, and keeps these apart with the reason.  The stored rows don't change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civreg.operators.sequence import HEAVY_ROWS, split_by_weight
from civreg.plans.audits import (
    REDUNDANCY_PAYLOAD,
    audit_address_completeness,
    audit_required_fields,
    audit_temporal_consistency,
)
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore, cut_lineage

#: A retracted death has no date from which it holds.
OPTIONAL = "history = 'death' AND column_name = 'valid_at'"


def judge_history(name: str, rows: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """The rows of a history with ``withheld``: incomplete, inconsistent, repeat, or null if they can be published.

    A row repeats if its payload equals that of the last row before it that wasn't withheld.  A row between the two
    that repeats as well has the same payload, so it is enough to compare neighbours among the sound rows.
    """
    key = ["person_id", "seq"]
    incomplete = audit_required_fields({name: rows}).where(f"NOT ({OPTIONAL})").select(*key)
    if name == "address":
        incomplete = incomplete.unionByName(audit_address_completeness(rows).select(*key))
    faults = incomplete.withColumn("fault", F.lit("incomplete")).unionByName(
        audit_temporal_consistency({name: rows}).select(*key, F.lit("inconsistent").alias("fault")))
    # By name, incomplete comes before inconsistent.
    judged = cut_lineage(rows.join(faults.groupBy(*key).agg(F.min("fault").alias("withheld")), key, "left"))
    payload = REDUNDANCY_PAYLOAD[name]
    repeats = F.col("_has_prev")
    for c in payload:
        repeats = repeats & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    sound = [seq.lag(part, payload, ["notified_at", "seq"]).withColumn("withheld", F.when(repeats, "repeat")).select(judged.columns)
             for part, seq in split_by_weight(judged.where("withheld IS NULL"), heavy_rows=heavy_rows)]
    return reduce(DataFrame.unionByName, sound, judged.where("withheld IS NOT NULL"))


def publish(store: HistoryStore, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Write each history's published rows under its name, and the others under ``withheld_<name>``.

    Returns one row per history row with the reason, which is null if it was published.  All histories appear
    together, and later calls replace what was published before.
    """
    with store.one_commit():
        for name, rows in histories.items():
            judged = cut_lineage(judge_history(name, rows))
            schema = schemas.history_schema(name)
            store.append(name, judged.where("withheld IS NULL"), "published", schema)
            store.append(f"withheld_{name}", judged.where("withheld IS NOT NULL"), "published",
                         T.StructType([*schema, T.StructField("withheld", T.StringType())]))
    key = [F.col("person_id"), F.col("seq")]
    return reduce(DataFrame.unionByName, [
        part for name in histories for part in (
            store.read_batch(name, "published").select(F.lit(name).alias("history"), *key, F.lit(None).cast("string").alias("withheld")),
            store.read_batch(f"withheld_{name}", "published").select(F.lit(name).alias("history"), *key, "withheld"))])
