"""Linking rows to persons through the identifier crosswalk.

A row carries two identifiers (admin number and citizen number); it links to
every person whose crosswalk code, of any type, equals either of them.  Written
naively that is an ``OR`` join, which Spark can only run as a nested loop or a
Cartesian product.  Here it is two equi-joins:

1. The distinct identifier pairs of the input are exploded into codes and
   equi-joined to the distinct ``(code, person_id)`` rows of the crosswalk,
   giving a pair -> person map.  Distinct pairs are few (a handful per person),
   so this pre-aggregation also removes the skew of a person that appears in a
   large share of all messages.
2. The input is equi-joined back to that map on the pair, null-safely.  AQE
   turns this into a broadcast join when the map turns out small, and splits
   skewed partitions otherwise.

The result has one row per (input row, person): a row matching a person on
both identifiers is not doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("admin_no", "citizen_no")


def crosswalk_codes(crosswalk: DataFrame, typed: bool = False) -> DataFrame:
    """Distinct ``(code, person_id)`` (and ``type_id`` when ``typed``) of usable crosswalk rows."""
    cols = ["code", "person_id"] + (["type_id"] if typed else [])
    return (
        crosswalk.where(F.col("code").isNotNull() & F.col("person_id").isNotNull())
        .select(*cols)
        .distinct()
    )


def pair_person_map(
    rows: DataFrame, crosswalk: DataFrame, ids: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Distinct ``(ids..., person_id)``: which persons each identifier pair of ``rows`` links to."""
    pairs = rows.select(*ids).where(F.coalesce(*[F.col(i) for i in ids]).isNotNull()).distinct()
    codes = pairs.select(
        *ids,
        F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(i).cast("long") for i in ids])))).alias(
            "code"
        ),
    )
    return codes.join(crosswalk_codes(crosswalk), "code").select(*ids, "person_id").distinct()


def link_by_any_identifier(
    rows: DataFrame, crosswalk: DataFrame, ids: Sequence[str] = ID_COLUMNS, pairs_from: DataFrame | None = None
) -> DataFrame:
    """Inner link of ``rows`` to persons: adds ``person_id``; unlinked rows vanish.

    ``pairs_from`` may supply the identifier pairs from a cheaper projection
    of the same source (a superset of the pairs in ``rows`` is fine).
    """
    mapping = pair_person_map(pairs_from if pairs_from is not None else rows, crosswalk, ids)
    renamed = mapping.select(*[F.col(i).alias(f"_map_{i}") for i in ids], "person_id")
    cond = [rows[i].eqNullSafe(renamed[f"_map_{i}"]) for i in ids]
    # Rows without any identifier link to nobody; kept, they would all meet under one key.
    known = rows.where(F.coalesce(*[F.col(i) for i in ids]).isNotNull())
    return known.join(renamed, cond, "inner").drop(*[f"_map_{i}" for i in ids])


def unlinked_rows(rows: DataFrame, crosswalk: DataFrame, ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Rows of ``rows`` that link to no person (anti-join on the pair map)."""
    mapping = pair_person_map(rows, crosswalk, ids).select(*ids).distinct()
    renamed = mapping.select(*[F.col(i).alias(f"_map_{i}") for i in ids])
    cond = [rows[i].eqNullSafe(renamed[f"_map_{i}"]) for i in ids]
    return rows.join(renamed, cond, "left_anti")
