"""Postcode splitting and address match keys.

A Dutch postcode is four digits followed by two letters (``1011AB``).  The
register stores it split; lookups compare the integer part and the letter part
separately.  Every function here is a built-in Catalyst expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT_KEY = "-"
MISSING_NUMBER_KEY = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def postcode_digits_ok(postcode: Column | str) -> Column:
    """True when the postcode starts with four digits (null for a null postcode)."""
    return F.regexp_like(_col(postcode), F.lit("^[0-9]{4}"))


def postcode4(postcode: Column | str) -> Column:
    """Integer of the first four characters; null when they are not all digits or the postcode is null."""
    p = _col(postcode)
    return F.when(postcode_digits_ok(p), F.substring(p, 1, 4).cast("int"))


def postcode2(postcode: Column | str) -> Column:
    """Characters 5-6 of the postcode, exactly as given."""
    return F.substring(_col(postcode), 5, 2)


def is_invalid_postcode(postcode: Column | str) -> Column:
    """True for a non-null postcode whose first four characters are not digits."""
    p = _col(postcode)
    return p.isNotNull() & ~F.coalesce(postcode_digits_ok(p), F.lit(False))


def postcode4_key(postcode: Column | str) -> Column:
    """Lookup key of the postcode digits: 0 for a missing postcode, null when not numeric."""
    p = _col(postcode)
    return F.when(p.isNull(), F.lit(MISSING_NUMBER_KEY)).otherwise(postcode4(p))


def postcode2_key(postcode: Column | str) -> Column:
    """Lookup key of the postcode letters: case kept, ``-`` for a missing postcode."""
    p = _col(postcode)
    return F.when(p.isNull(), F.lit(MISSING_TEXT_KEY)).otherwise(postcode2(p))


def letter_key(house_letter: Column | str) -> Column:
    """House letter in lower case, ``-`` when missing."""
    return F.coalesce(F.lower(_col(house_letter)), F.lit(MISSING_TEXT_KEY))


def suffix_key(house_suffix: Column | str, trim: bool = True) -> Column:
    """House-number suffix in lower case, optionally trimmed, ``-`` when missing."""
    s = _col(house_suffix)
    if trim:
        s = F.trim(s)
    return F.coalesce(F.lower(s), F.lit(MISSING_TEXT_KEY))


def street_key(street_code: Column | str) -> Column:
    """Street code as a long, 0 when missing."""
    return F.coalesce(_col(street_code).cast("long"), F.lit(MISSING_NUMBER_KEY).cast("long"))


def join_postcode(p4: Column | str, p2: Column | str) -> Column:
    """Rebuild ``1234AB`` from its split parts; null when either part is null."""
    return F.concat(F.lpad(_col(p4).cast("string"), 4, "0"), _col(p2))
