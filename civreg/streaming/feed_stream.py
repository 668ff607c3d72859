"""Structured Streaming over the change feed.

Every stream reads the feed with its declared schema, keeps its progress in a
checkpoint folder, and writes through sinks that are idempotent per
micro-batch: either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writing batch folders keyed by the micro-batch id, which a
replayed micro-batch overwrites.  A stop and restart from the checkpoint
therefore neither loses nor duplicates rows.

No stream uses a watermark: late corrections must still be accepted, so state
that must outlive micro-batches (deduplication keys, per-person latest state,
daily counts) is kept without a cut-off and grows with distinct keys only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civreg.functions.timecodes import decode_message_time
from civreg.operators.linking import crosswalk_codes
from civreg.plans import feed_views
from civreg.plans.batch import FEED_REJECTS_SCHEMA, LANDED_SCHEMA
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore

LATEST_STATE_COLUMNS = ["municipality", "street_code", "house_no", "house_letter", "house_suffix", "postcode"]


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "change_feed*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed of ``folder`` as a stream, with the declared schema; each match is a file or a folder of files."""
    reader = spark.readStream.schema(schemas.CHANGE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_feed_stream(stream: DataFrame, store: HistoryStore, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Land each micro-batch into the typed feed table, rejects with their reason beside it."""

    def per_batch(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        landed, rejects = feed_views.land_change_feed(df)
        store.append("feed", landed, f"e{epoch}", LANDED_SCHEMA)
        store.append("feed_rejects", rejects, f"e{epoch}", FEED_REJECTS_SCHEMA)
        df.unpersist()

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def quarantine_stream(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running quarantine: unusable values, each distinct (message_ref, column, value) once.

    Deduplication across micro-batches is Spark's streaming ``dropDuplicates``
    state; the file sink commits each micro-batch exactly once.
    """
    values = feed_views.quarantine_feed_values(stream)
    return _run(values.writeStream.format("parquet").option("path", out_path).outputMode("append"),
                checkpoint, available_now)


def linked_new_images(stream: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """New images of T/W/C messages with a valid time, joined to every person holding either identifier.

    A stream-static equi-join on the identifier code; a person reached through
    both identifiers appears twice, which the per-person pick below absorbs.
    """
    rows = stream.where(F.col("kind").isin("T", "W", "C")).select(
        "message_ref", decode_message_time("message_time").alias("notified_at"),
        F.explode(F.array_distinct(F.array_compact(F.array("new_admin_no", "new_citizen_no")))).alias("code"),
        *[F.col(f"new_{c}").alias(c) for c in LATEST_STATE_COLUMNS],
    ).where(F.col("notified_at").isNotNull())
    return rows.join(crosswalk_codes(crosswalk), "code").drop("code")


def latest_state_stream(stream: DataFrame, crosswalk: DataFrame, store: HistoryStore, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per-person latest (time, message_ref) municipality and address, kept in streaming state.

    The aggregation state holds one row per person; each micro-batch emits only
    the persons it changed (update mode), written as a batch of updates.
    """
    # The greatest (time, message_ref) wins; differing deliveries of one message are ordered by payload.
    latest = F.max(F.struct("notified_at", "message_ref", *LATEST_STATE_COLUMNS))
    state = linked_new_images(stream, crosswalk).groupBy("person_id").agg(latest.alias("s"))

    def per_batch(df: DataFrame, epoch: int) -> None:
        store.append("latest_state_updates", df.select("person_id", "s.*"), f"e{epoch}")

    return _run(state.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, available_now)


def read_latest_state(store: HistoryStore) -> DataFrame:
    """Fold the update batches into one row per person (the latest (time, message_ref) wins)."""
    updates = store.read("latest_state_updates")
    cols = ["notified_at", "message_ref", *LATEST_STATE_COLUMNS]
    return updates.groupBy("person_id").agg(F.max(F.struct(*cols)).alias("s")).select("person_id", "s.*")


def volume_stream(stream: DataFrame, store: HistoryStore, checkpoint: str, available_now: bool = True
                  ) -> StreamingQuery:
    """Distinct messages per (day, kind), counting late messages in their own day without a cut-off."""
    rows = stream.select("message_ref", "kind",
                         F.to_date(decode_message_time("message_time")).alias("day")).where(F.col("day").isNotNull())
    counts = rows.dropDuplicates(["day", "kind", "message_ref"]).groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("messages"))

    def per_batch(df: DataFrame, epoch: int) -> None:
        store.append("volume_updates", df, f"e{epoch}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, available_now)


def read_volume(store: HistoryStore) -> DataFrame:
    """Latest count per (day, kind): counts only grow, so the maximum over updates is the current one."""
    updates = store.read("volume_updates")
    return updates.groupBy("day", "kind").agg(F.max("messages").alias("messages"))


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a stream with an available-now trigger and wait until it has consumed all input."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
