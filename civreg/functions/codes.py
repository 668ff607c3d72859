"""The register's fixed code lists.

Sex codes and identifier types are small, closed lists, valid from 1900-01-01.
They are kept as literal ``CASE`` expressions (no join needed) and can also be
materialised as code tables for storage and referential audits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sex codes as delivered, with their type ids and labels (man, woman, unknown).
SEX_CODES = (
    (1, "M", "Man"),
    (2, "V", "Vrouw"),
    (3, "O", "Onbekend"),
)

# Identifier types of the crosswalk: citizen service number, admin number, other.
CITIZEN_NO_TYPE = 1
ADMIN_NO_TYPE = 2
OTHER_ID_TYPE = 3
# Identifier types with abbreviations and labels: citizen number, admin number, sender key.
IDENTIFIER_TYPES = (
    (CITIZEN_NO_TYPE, "BSN", "Burgerservice nummer"),
    (ADMIN_NO_TYPE, "AN", "A nummer"),
    (OTHER_ID_TYPE, "SV", "Sleutelverzendend"),
)

KNOWN_TYPE_IDS = tuple(t for t, _, _ in IDENTIFIER_TYPES)
VALID_KINDS = ("T", "W", "C")
CODES_VALID_FROM = dt.datetime(1900, 1, 1)

CODE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.IntegerType(), False),
        T.StructField("abbreviation", T.StringType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
    ]
)


def sex_type_id(sex: Column | str) -> Column:
    """Type id of a sex code, compared exactly; null for any other value."""
    c = F.col(sex) if isinstance(sex, str) else sex
    out = None
    for type_id, abbreviation, _ in SEX_CODES:
        cond = c == F.lit(abbreviation)
        out = F.when(cond, F.lit(type_id)) if out is None else out.when(cond, F.lit(type_id))
    return out.cast("int")


def seed_code_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The identifier-type and sex code tables, as small DataFrames."""

    def table(rows):
        return spark.createDataFrame(
            [(t, a, lbl, CODES_VALID_FROM, None) for t, a, lbl in rows], CODE_TABLE_SCHEMA
        )

    return {"identifier_types": table(IDENTIFIER_TYPES), "sex_types": table(SEX_CODES)}
