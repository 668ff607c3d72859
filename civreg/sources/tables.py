"""Readers for the raw register tables.

Every scan uses a declared schema.  Parquet scans get column pruning and
predicate pushdown from Catalyst; nothing here collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw register table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_change_feed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    rename: dict[str, str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan the change feed with its declared schema.

    Deliveries in CSV carry header names that may contain blanks or a different
    spelling; ``rename`` maps them onto the declared names.  The CSV is read as
    text and cast afterwards, so a malformed number becomes null instead of
    failing the scan.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "csv":
        raw = reader.option("header", "true").option("inferSchema", "false").csv(path)
        if rename:
            raw = raw.withColumnsRenamed(rename)
        return raw.select(
            [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.CHANGE_FEED.fields]
        )
    if rename:
        raw = reader.format(fmt).load(path).withColumnsRenamed(rename)
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CHANGE_FEED.fields])
    return reader.schema(schemas.CHANGE_FEED).format(fmt).load(path)


def read_snapshots(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Scan yearly resident snapshots, optionally only some years (pushed to the scan)."""
    df = spark.read.schema(schemas.SNAPSHOTS).parquet(path)
    if years is not None:
        df = df.where(F.col("snapshot_year").isin(list(years)))
    return df


class RegisterTables:
    """Lazy access to the raw tables of one register folder, by table name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
