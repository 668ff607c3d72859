"""Merge birth dates and sexes that arrive on a stream into histories stored before it.

What a late message adds depends on the person's other messages, and those may
arrive after it.  So each micro-batch keeps its usable values, and merges again
all streamed values of the persons that it touches.  The result is a new version
of these persons' added rows, which replaces their earlier one.  After any order
of arrival, any cut into micro-batches and any restart, the latest versions
equal one merge of the whole stream.  Rows stored before the stream stay as
they are.  There is no watermark: a message may come years late.

A micro-batch is committed as a whole under the stream's progress and number,
so one that runs again is skipped.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civreg.operators.sequence import split_by_weight
from civreg.plans.batch import REJECTS_SCHEMA
from civreg.plans.feed_loads import ORDER, SINGLE_VALUES, merge_with_history, prepare_feed_images, value_images
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore, cut_lineage


def _values_schema(name: str):
    types = dict(schemas.HISTORY_PAYLOADS[name])
    return schemas._struct([("person_id", schemas.LONG), ("notified_at", schemas.TS), ("image", schemas.INT),
                            ("message_ref", schemas.LONG), (SINGLE_VALUES[name], types[SINGLE_VALUES[name]])])


def _version_schema(name: str):
    types = dict(schemas.HISTORY_PAYLOADS[name])
    return schemas._struct([("person_id", schemas.LONG), ("version", schemas.LONG), ("seq", schemas.LONG),
                            ("notified_at", schemas.TS), (SINGLE_VALUES[name], types[SINGLE_VALUES[name]])])


def merge_batch(store: HistoryStore, messages: DataFrame, crosswalk: DataFrame, stored: dict[str, DataFrame],
                batch_id: str) -> None:
    """Keep the values of some messages, and merge the persons that they touch anew."""
    images = prepare_feed_images(messages, crosswalk, list(SINGLE_VALUES))
    for name, column in SINGLE_VALUES.items():
        parts, rejects = value_images(name, messages, crosswalk, images)
        store.append("rejects", rejects, f"{batch_id}-{name}", REJECTS_SCHEMA)
        values = f"late_{name}_values"
        store.append(values, reduce(DataFrame.unionByName, [df for df, _ in parts]).distinct(), batch_id, _values_schema(name))
        touched = cut_lineage(store.read_batch(values, batch_id).select("person_id").distinct())
        late = store.read(values, _values_schema(name)).join(touched, "person_id", "left_semi").distinct()
        before = stored[name].join(touched, "person_id", "left_semi")
        merged = reduce(DataFrame.unionByName, [
            merge_with_history(df.select("person_id", *ORDER, column), before, [column], seq)
            for df, seq in split_by_weight(cut_lineage(late))])
        # A person of whom nothing is left still gets a version, with an empty row.
        version = touched.join(merged, "person_id", "left").withColumn("version", F.lit(len(store.committed(values))))
        store.append(f"late_{name}", version, batch_id, _version_schema(name))


def added_rows(store: HistoryStore, name: str) -> DataFrame:
    """The rows that the stream adds to a stored history, as far as it has come."""
    versions = store.read(f"late_{name}", _version_schema(name))
    latest = F.max("version").over(Window.partitionBy("person_id"))
    return versions.withColumn("latest", latest).where("version = latest AND seq IS NOT NULL").drop("version", "latest")


def merge_stream(stream: DataFrame, crosswalk: DataFrame, stored: dict[str, DataFrame], store: HistoryStore,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the merge; ``stored`` holds the histories ``birth`` and ``sex`` as they were before the stream."""
    progress = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def per_batch(messages: DataFrame, epoch: int) -> None:
        batch_id = f"{progress}-e{epoch}"
        if store.has_batch(batch_id):
            return
        messages = messages.persist()
        with store.one_commit():
            merge_batch(store, messages, crosswalk, stored, batch_id)
        messages.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
