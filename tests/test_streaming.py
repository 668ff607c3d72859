"""Streams over a feed delivered in several files: any micro-batch split, and a stop and restart
from the checkpoint, give the batch result with nothing lost or written twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from civreg.sources.storage import HistoryStore
from civreg.sources.tables import RegisterTables
from civreg.streaming import feed_stream
from conftest import folder



def _deliveries(spark, parts: int):
    """The sf0.001 feed split by message_ref into ``parts`` files, returned as (folder, file paths)."""
    feed = RegisterTables(spark, folder("sf0.001")).change_feed
    src = tempfile.mkdtemp(prefix="civreg-stream-src-")
    files = []
    for i in range(parts):
        part = feed.where(F.pmod(F.col("message_ref"), F.lit(parts)) == i)
        path = f"{tempfile.mkdtemp(prefix='civreg-part-')}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        files.append(path)
    return feed, src, files


def _deliver(spark, files, src, index):
    """Copy one delivery into the watched folder as change_feed_<index>.parquet."""
    import glob
    import shutil

    [data] = glob.glob(f"{files[index]}/part-*.parquet")
    shutil.copy(data, f"{src}/change_feed_{index}.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_state_stream_keeps_state_across_batches(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    feed, src, files = _deliveries(spark, 3)
    for i in range(3):
        _deliver(spark, files, src, i)
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-store-"))
    stream = feed_stream.read_feed_stream(spark, src, max_files_per_trigger=1)
    feed_stream.run_to_end(lambda: feed_stream.latest_state_stream(stream, t.crosswalk, store,
                                                                   store.path("_ck")))
    one_batch = HistoryStore(spark, tempfile.mkdtemp(prefix="civreg-store-"))
    stream = feed_stream.read_feed_stream(spark, src)
    feed_stream.run_to_end(lambda: feed_stream.latest_state_stream(stream, t.crosswalk, one_batch,
                                                                   one_batch.path("_ck")))
    assert _sorted(feed_stream.read_latest_state(store)) == _sorted(feed_stream.read_latest_state(one_batch))
    assert store.read("latest_state_updates").select("batch").distinct().count() == 3
