"""Generic operators over per-person histories.

All of them partition by the person key, so a history of any size is spread
over the cluster by person; none uses an unpartitioned window.  Consecutive
windows over the same person partitioning reuse one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.functions.timecodes import ts_literal

PERSON = "person_id"


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``DISTINCT ON``: the first row per key in ``order`` (a deterministic order must be given)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The ``values`` of the row last in ``order`` per key, nulls included.

    Written as an aggregate (``max_by`` over a struct), so Spark combines
    partially on the map side before the shuffle instead of sorting every row
    of a key into one window partition.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(picked.alias("_last")).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def null_safe_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` with null matching null (stays a hash/sort-merge join)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def anti_join_stored(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows not yet stored, comparing ``keys`` with null matching null."""
    return null_safe_key_join(rows, stored, keys, "left_anti")


def changed_from_previous(payload: Sequence[str], prev_prefix: str = "_prev_") -> Column:
    """Lag change test: some field's predecessor is null, or differs from it.

    Null to null counts as a change; a value followed by null does not.
    """
    out = F.lit(False)
    for f in payload:
        prev = F.col(f"{prev_prefix}{f}")
        out = out | prev.isNull() | F.coalesce(F.col(f) != prev, F.lit(False))
    return out


def differs_null_safe(payload: Sequence[str], prev_prefix: str = "_prev_") -> Column:
    """True when some field differs from its predecessor, nulls equal to nulls."""
    out = F.lit(False)
    for f in payload:
        out = out | ~F.col(f).eqNullSafe(F.col(f"{prev_prefix}{f}"))
    return out


def with_previous(
    df: DataFrame, payload: Sequence[str], order: Sequence[str | Column], key: str = PERSON,
    prev_prefix: str = "_prev_", extra: Sequence[str] = (),
) -> DataFrame:
    """Add ``_prev_<field>`` (lag 1 per ``key`` in ``order``) for payload and ``extra`` columns,
    and ``_has_prev``."""
    w = Window.partitionBy(key).orderBy(*_cols(order))
    cols = {f"{prev_prefix}{f}": F.lag(f).over(w) for f in [*payload, *extra]}
    cols["_has_prev"] = F.lag(F.lit(True), 1, False).over(w)
    return df.withColumns(cols)


def assign_sequence(
    rows: DataFrame,
    order: Sequence[str | Column],
    stored: DataFrame | None = None,
    key: str = PERSON,
    seq: str = "seq",
) -> DataFrame:
    """Number each person's new rows 1, 2, ... in ``order``, after the person's highest stored ``seq``."""
    w = Window.partitionBy(key).orderBy(*_cols(order))
    out = rows.withColumn(seq, F.row_number().over(w).cast("long"))
    if stored is not None:
        top = stored.groupBy(key).agg(F.max(seq).alias("_max_seq"))
        out = out.join(top, key, "left").withColumn(
            seq, (F.col(seq) + F.coalesce(F.col("_max_seq"), F.lit(0))).cast("long")
        ).drop("_max_seq")
    return out


def state_as_known(history: DataFrame, known_at, payload: Sequence[str], key: str = PERSON,
                   extra: Sequence[str] = ("notified_at", "seq")) -> DataFrame:
    """Each person's last row notified at or before ``known_at`` in (notified_at, seq) order.

    A null payload in that row wins as well: it means the value was withdrawn.
    """
    known = history.where(F.col("notified_at") <= ts_literal(known_at))
    values = list(dict.fromkeys([*payload, *extra]))
    return latest_per_key(known, [key], ["notified_at", "seq"], values)
