"""Continuous ingestion of the change feed into the register.

Per micro-batch (``foreachBatch``, committed as one batch under the stream's
checkpoint and the micro-batch id, so a replay of a committed one is skipped):

1. the messages are retained in the typed feed table (with rejects);
2. their identifier pairs are resolved to persons, extending the crosswalk;
3. the six history loads run over *all retained messages of the persons this
   micro-batch touched*, against the stored histories, and append what is new
   for these persons; others who share a message with them stay as they are.

Step 3 is why messages are retained: a retraction or a late correction can
only be recognised next to the person's earlier messages.  No watermark is
used, because late messages must be accepted whenever they arrive.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civreg.operators.images import unpivot_images
from civreg.operators.linking import ID_COLUMNS, link_by_any_identifier
from civreg.plans import identity
from civreg.plans.batch import LANDED_SCHEMA, REJECTS_SCHEMA, land_feed, resolve_and_store
from civreg.plans.feed_loads import FEED_LOADS, load_all, rejects_of
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore, cut_lineage

REPORT_SCHEMA = schemas._struct([("epoch", schemas.LONG), ("target_table", schemas.STR),
                                 ("rows_added", schemas.LONG)])


def messages_of_persons(retained: DataFrame, persons: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Retained feed rows whose old or new identifiers belong to one of ``persons``."""
    codes = crosswalk.join(persons, "person_id", "left_semi").select("code").distinct()
    refs = retained.select(
        "message_ref",
        F.explode(F.array_compact(F.array("old_admin_no", "new_admin_no", "old_citizen_no", "new_citizen_no")))
        .alias("code"),
    ).join(codes, "code", "left_semi").select("message_ref").distinct()
    return retained.join(refs, "message_ref", "left_semi")


def ingest_batch(store: HistoryStore, batch: DataFrame, crosswalk: DataFrame, batch_id: str) -> dict[str, int]:
    """Retain, resolve and load one batch of messages; returns rows added per table."""
    spark = store.spark
    n_landed, n_rejected = land_feed(store, batch, batch_id)
    landed = store.read_batch("feed", batch_id).select(*schemas.FEED_COLUMNS)
    extended, counts = resolve_and_store(spark, store, identity.feed_pairs(landed), crosswalk, batch_id)
    extended = extended.transform(cut_lineage)
    touched = link_by_any_identifier(
        unpivot_images(landed, list(ID_COLUMNS)), extended).select("person_id").distinct().transform(cut_lineage)
    retained = store.read("feed", LANDED_SCHEMA).select(*schemas.FEED_COLUMNS)
    relevant = messages_of_persons(retained, touched, extended).transform(cut_lineage)
    stored = {name: store.read(name, schemas.history_schema(name)) for name in FEED_LOADS}
    results = load_all(relevant, extended, stored)
    for name, result in results.items():
        counts[name] = store.append(
            name, result.rows.join(touched, "person_id", "left_semi"), batch_id, schemas.history_schema(name))
    counts["rejects"] = n_rejected + store.append("rejects", reduce(DataFrame.unionByName, rejects_of(results)), batch_id, REJECTS_SCHEMA)
    counts["feed"] = n_landed
    return counts


def ingest_stream(stream: DataFrame, crosswalk: DataFrame, store: HistoryStore, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; progress lives in ``checkpoint``, the register in ``store``."""

    progress = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def per_batch(df: DataFrame, epoch: int) -> None:
        batch_id = f"{progress}-e{epoch}"
        if store.has_batch(batch_id):
            return
        with store.one_commit():
            counts = ingest_batch(store, df, crosswalk, batch_id)
            report = store.spark.createDataFrame([(epoch, k, int(v)) for k, v in counts.items()], REPORT_SCHEMA)
            store.append("ingest_report", report, batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
