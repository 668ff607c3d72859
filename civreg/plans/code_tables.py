"""The register's code tables, and how often the data use each code."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civreg.functions.codes import CODE_TABLE_SCHEMA, seed_code_tables
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore

STORED_SCHEMA = schemas._struct([("code_table", schemas.STR)] + [(f.name, f.dataType) for f in CODE_TABLE_SCHEMA])


def store_code_tables(store: HistoryStore) -> DataFrame:
    """Add the codes that the store lacks, and return all of its codes."""
    seeds = seed_code_tables(store.spark)
    codes = seeds["identifier_types"].withColumn("code_table", F.lit("identifier_type")).unionByName(
        seeds["sex_types"].withColumn("code_table", F.lit("sex")))
    missing = codes.join(store.read("codes", STORED_SCHEMA), ["code_table", "type_id"], "left_anti")
    if not missing.isEmpty():
        store.append("codes", missing, f"codes-{uuid.uuid4().hex}", STORED_SCHEMA)
    return store.read("codes", STORED_SCHEMA)


def code_uses(codes: DataFrame, crosswalk: DataFrame, feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every known code, and every other one in the data, with its number of uses."""
    sexes = feed.select(F.explode(F.array("old_sex", "new_sex")).alias("abbreviation")).unionByName(
        snapshots.select(F.col("sex").alias("abbreviation")))

    def counted(table: str, key: str, values: DataFrame) -> DataFrame:
        uses = values.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("uses"))
        return codes.where(F.col("code_table") == table).join(uses, key, "full").withColumns(
            {"code_table": F.lit(table), "uses": F.coalesce("uses", F.lit(0))}).select(*STORED_SCHEMA.fieldNames(), "uses")

    return counted("identifier_type", "type_id", crosswalk.select("type_id")).unionByName(
        counted("sex", "abbreviation", sexes))
