"""Append-only history storage on a shared file system.

Parquet tables cannot ``MERGE``, so appends are made idempotent by layout.
Every load writes its rows for one batch into a new attempt folder
``<root>/<table>/batch=<id>/attempt=<uuid>``; once the write has succeeded it
appends a line to the store's commit log ``<root>/_commits``.  Readers take,
per batch id, the latest committed attempt and ignore the rest.  A job that
writes several tables does so within ``one_commit``: its lines enter the log as
one file at the end, so readers see the whole batch or nothing of it.  Nothing
is ever deleted or overwritten; attempts of failed runs stay on disk until a
maintenance job removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch"
WRITE_SCHEMA = "table string, batch string, attempt string, rows long"
COMMIT_SCHEMA = f"{WRITE_SCHEMA}, committed_at timestamp_ntz"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return base.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/civreg/{purpose}-{uuid.uuid4().hex}"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class HistoryStore:
    """A folder of append-only tables, each a set of committed batch attempts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: list[tuple[str, str, str, int]] | None = None

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Make all writes of the block visible together at its end; after an error none is.

        Within the block, this object already reads what it has written.
        """
        self._pending = []
        try:
            yield
            self._commit(self._pending)
        finally:
            self._pending = None

    def _commit(self, writes: list[tuple[str, str, str, int]]) -> None:
        """Log the writes in a single file, which appears whole or not at all."""
        self.spark.createDataFrame(writes, WRITE_SCHEMA).withColumn("committed_at", F.localtimestamp()).coalesce(
            1).write.mode("append").json(f"{self.root}/_commits")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def has_batch(self, batch_id: str) -> bool:
        """Whether any table holds committed rows of the batch."""
        return not self._log().where(F.col(BATCH_COLUMN) == batch_id).isEmpty()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _attempt_path(self, table: str, batch_id: str, attempt: str) -> str:
        return f"{self.path(table)}/{BATCH_COLUMN}={batch_id}/attempt={attempt}"

    def committed(self, table: str) -> list[tuple[str, str]]:
        """(batch id, attempt) of the latest committed attempt of every batch.

        The commit log has one line per successful write, so this small list is
        read to the driver to choose the files to scan.
        """
        latest = self._log().where(F.col("table") == table).groupBy(BATCH_COLUMN).agg(
            F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
        attempts = {r[BATCH_COLUMN]: r["attempt"] for r in latest.collect()}
        attempts.update((b, a) for t, b, a, _ in self._pending or () if t == table)
        return list(attempts.items())

    def read(self, table: str, schema: T.StructType | None = None, prefix: str = "") -> DataFrame:
        """All committed rows of a table (with a ``batch`` column when no ``schema`` is given);
        empty with ``schema`` when nothing is stored yet.  With ``prefix``, only batches whose id starts with it."""
        chosen = [(b, a) for b, a in self.committed(table) if b.startswith(prefix)]
        if not chosen:
            if schema is None:
                raise ValueError(f"table {table} has no committed batch")
            return empty_frame(self.spark, schema)
        paths = [self._attempt_path(table, b, a) for b, a in chosen]
        df = self.spark.read.option("basePath", self.path(table)).parquet(*paths).drop("attempt")
        if schema is None:
            return df
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """The committed rows of one batch."""
        chosen = [(b, a) for b, a in self.committed(table) if b == batch_id]
        if not chosen:
            raise ValueError(f"batch {batch_id} of {table} is not committed")
        return self.spark.read.parquet(self._attempt_path(table, *chosen[0]))

    def append(
        self,
        table: str,
        rows: DataFrame,
        batch_id: str,
        schema: T.StructType | None = None,
        stored_at: F.Column | None = None,
    ) -> int:
        """Write ``rows`` as a new attempt of batch ``batch_id``, commit it, return its row count.

        Within ``one_commit`` the commit waits for the end of the block.

        ``stored_at`` is stamped when the rows carry that column and do not fill it.
        """
        out = rows
        if schema is not None:
            cols = []
            for f in schema.fields:
                if f.name == "stored_at":
                    stamp = stored_at if stored_at is not None else F.localtimestamp()
                    src = F.col(f.name) if f.name in rows.columns else F.lit(None)
                    cols.append(F.coalesce(src.cast(f.dataType), stamp.cast(f.dataType)).alias(f.name))
                elif f.name in rows.columns:
                    cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
                else:
                    cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            out = rows.select(cols)
        attempt = "a" + uuid.uuid4().hex
        target = self._attempt_path(table, batch_id, attempt)
        out.write.mode("errorifexists").parquet(target)
        n = self.spark.read.parquet(target).count()
        if self._pending is None:
            self._commit([(table, batch_id, attempt, n)])
        else:
            self._pending.append((table, batch_id, attempt, n))
        return n


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files, computing it only once.

    Unlike ``checkpoint()``, which keeps whole rows, Parquet files are small, and
    whoever reads them again takes only the columns that it needs.  A lost
    executor costs a re-read of the files, not a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, "step")
    # Parquet has no type for columns that are always null.
    empty = {f.name for f in df.schema if isinstance(f.dataType, T.NullType)}
    df.drop(*empty).write.parquet(path)
    written = df.sparkSession.read.schema(T.StructType([f for f in df.schema if f.name not in empty])).parquet(path)
    return written.select(*[F.lit(None).alias(c) if c in empty else F.col(c) for c in df.columns])
