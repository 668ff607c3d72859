"""Old/new image handling for change messages.

A change message carries the state before (old image) and after (new image)
of seventeen fields.  ``unpivot_images`` turns one message into two rows with
the same field names using a single ``inline(array(struct, struct))``: a
narrow, codegen-friendly generator, no join and no shuffle.  Message-level
predicates that look at both sides (is anything changed, is one side empty)
are evaluated on the wide row first and carried into the images as flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civreg.sources.schemas import IMAGE_FIELD_NAMES

OLD, NEW = 0, 1
HEADER = ("message_ref", "kind", "message_time")


def unpivot_images(
    feed: DataFrame,
    fields: Sequence[str] = IMAGE_FIELD_NAMES,
    keep: Sequence[str | Column] = HEADER,
    old_extra: dict[str, Column] | None = None,
    new_extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per image: ``keep`` columns, ``image`` (0 old, 1 new) and the unprefixed ``fields``.

    ``old_extra`` / ``new_extra`` add per-side computed columns (same names on
    both sides), for flags derived from the whole message.
    """
    old_extra = old_extra or {}
    new_extra = new_extra or {}
    if set(old_extra) != set(new_extra):
        raise ValueError("old_extra and new_extra must name the same columns")
    extra_names = list(old_extra)

    def side(prefix: str, image: int, extra: dict[str, Column]) -> Column:
        return F.struct(
            F.lit(image).alias("image"),
            *[F.col(f"{prefix}_{f}").alias(f) for f in fields],
            *[extra[n].alias(n) for n in extra_names],
        )

    return feed.select(
        *keep,
        F.inline(F.array(side("old", OLD, old_extra), side("new", NEW, new_extra))),
    )


def any_not_null(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNotNull()
    return out


def all_equal_not_null(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is non-null and equal (the old/new 'unchanged' test)."""
    out = F.lit(True)
    for a, b in zip(left, right, strict=True):
        out = out & F.coalesce(a == b, F.lit(False))
    return out


def relevant_image_flags(
    payload: Sequence[str], guard_empty_sides: bool
) -> tuple[Column, Column]:
    """Which images of a message a change load looks at, as (keep_old, keep_new).

    Kind ``T`` (add) keeps only its new image.  Kinds ``W`` (change) and ``C``
    (correction) keep both images unless every payload field is non-null and
    equal on both sides; other kinds are ignored.  With ``guard_empty_sides``
    the new image of a W/C needs a non-null payload field, and the old image
    needs one on both sides.
    """
    olds = [F.col(f"old_{f}") for f in payload]
    news = [F.col(f"new_{f}") for f in payload]
    kind = F.col("kind")
    change = kind.isin("W", "C") & ~all_equal_not_null(olds, news)
    keep_new = (kind == "T") | change
    keep_old = change
    if guard_empty_sides:
        keep_new = (kind == "T") | (change & any_not_null(news))
        keep_old = change & any_not_null(olds) & any_not_null(news)
    return F.coalesce(keep_old, F.lit(False)), F.coalesce(keep_new, F.lit(False))


def select_relevant_images(
    feed: DataFrame, payload: Sequence[str], fields: Sequence[str], guard_empty_sides: bool,
    keep: Sequence[str | Column] = HEADER,
) -> DataFrame:
    """Unpivot only the images a change load keeps (see ``relevant_image_flags``)."""
    keep_old, keep_new = relevant_image_flags(payload, guard_empty_sides)
    images = unpivot_images(
        feed, fields, keep, old_extra={"_keep": keep_old}, new_extra={"_keep": keep_new}
    )
    return images.where("_keep").drop("_keep")
