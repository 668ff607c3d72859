"""Whole-batch jobs that write the register: land a feed, resolve persons, load histories.

Every write goes through :class:`~civreg.sources.storage.HistoryStore`, and all
tables of a batch are committed together.  A failed run leaves nothing visible
and can be retried.  A committed batch is never computed again, since later
batches build on its persons: repeating it adds nothing and reports 0 rows.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civreg.operators.history import assign_sequence
from civreg.operators.keys import assign_consecutive_keys
from civreg.plans import feed_views, identity
from civreg.plans import snapshot_loads as snap
from civreg.plans.feed_loads import FEED_LOADS, LoadResult, load_all, rejects_of
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore
from civreg.sources.storage import cut_lineage

log = logging.getLogger(__name__)

PERSONS_SCHEMA = schemas._struct([("person_id", schemas.LONG), ("notified_at", schemas.TS),
                                  ("stored_at", schemas.TS)])
LEDGER_SCHEMA = schemas._struct([(c, t) for c, t in [
    ("message_ref", schemas.LONG), ("notified_at", schemas.TS), ("image", schemas.INT),
    ("admin_no", schemas.LONG), ("citizen_no", schemas.LONG)]])
REJECTS_SCHEMA = schemas._struct([
    ("target_table", schemas.STR), ("message_ref", schemas.LONG), ("image", schemas.INT),
    ("reason", schemas.STR), ("column_name", schemas.STR), ("value", schemas.STR)])
LANDED_SCHEMA = schemas._struct([(f.name, f.dataType) for f in schemas.CHANGE_FEED.fields]
                                + [("notified_at", schemas.TS)])
FEED_REJECTS_SCHEMA = schemas._struct([(f.name, f.dataType) for f in schemas.CHANGE_FEED.fields]
                                      + [("reason", schemas.STR)])

FILES_SCHEMA = schemas._struct([("path", schemas.STR), ("length", schemas.LONG), ("modificationTime", T.TimestampType())])


def batch_id_of(df: DataFrame, prefix: str) -> str:
    """A stable batch id for an input DataFrame: the files it reads with their sizes and times, or its plan.

    A new delivery under the name of an earlier one is a batch of its own.
    """
    files = [unquote(f) for f in df.inputFiles()]
    if files:
        seen = df.sparkSession.read.format("binaryFile").load(files).agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        basis = f"{seen[0]} {seen[1]}"
    else:
        basis = str(df.semanticHash())
    return f"{prefix}-{hashlib.sha1(basis.encode()).hexdigest()[:16]}"


def unread_part(store: HistoryStore, table: DataFrame, log: str) -> tuple[DataFrame, DataFrame] | None:
    """The rows of a table in files that the store hasn't read yet, and these files; none if all are read.

    ``table`` is a plain scan.  ``log`` names the store's table of files read; append the files to it in the same
    commit as what is made of their rows.  A file that was replaced counts as new.
    """
    spark = table.sparkSession
    names = [unquote(f) for f in table.inputFiles()]
    if not names:
        return None
    files = spark.read.format("binaryFile").load(names).select("path", "length", "modificationTime")
    seen = store.read(log, FILES_SCHEMA)
    new = files.join(seen, ["path", "length", "modificationTime"], "left_anti").collect()
    if not new:
        return None
    return (spark.read.schema(table.schema).parquet(*sorted(r["path"] for r in new)),
            spark.createDataFrame(new, FILES_SCHEMA))


@dataclass
class BatchReport:
    counts: dict[str, int]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(k, int(v)) for k, v in self.counts.items()], "target_table string, rows_added long")


def land_feed(store: HistoryStore, feed: DataFrame, batch_id: str) -> tuple[int, int]:
    """Write the typed feed and its rejected rows for one batch; returns (landed, rejected) counts."""
    landed, rejects = feed_views.land_change_feed(feed)
    n_landed = store.append("feed", landed, batch_id, LANDED_SCHEMA)
    n_rejected = store.append("feed_rejects", rejects, batch_id, FEED_REJECTS_SCHEMA)
    return n_landed, n_rejected


def _crosswalk_rows(resolution: identity.Resolution, stored_crosswalk: DataFrame) -> DataFrame:
    rows = resolution.crosswalk_rows
    seq = assign_sequence(rows, ["notified_at", "type_id", "code"], stored_crosswalk.select("person_id", "seq"))
    return seq


def resolve_and_store(spark: SparkSession, store: HistoryStore, pairs: DataFrame, crosswalk: DataFrame,
                      batch_id: str) -> tuple[DataFrame, dict[str, int]]:
    """Resolve pairs against the given and stored crosswalk, append new persons, crosswalk rows and
    the ledger of processed pairs; return the extended crosswalk and the counts."""
    stored_cw = store.read("crosswalk", schemas.CROSSWALK)
    known = crosswalk.select(*schemas.CROSSWALK.fieldNames()).unionByName(stored_cw)
    ledger = store.read("ledger", LEDGER_SCHEMA)
    res = identity.resolve_persons(spark, pairs, known, ledger)
    new_rows = _crosswalk_rows(res, known)
    counts = {
        "crosswalk": store.append("crosswalk", new_rows, batch_id, schemas.CROSSWALK),
        "persons": store.append("persons", res.persons, batch_id, PERSONS_SCHEMA),
    }
    store.append("ledger", res.processed_pairs, batch_id, LEDGER_SCHEMA)
    written = store.read_batch("crosswalk", batch_id)
    extended = known.unionByName(written.select(*schemas.CROSSWALK.fieldNames()))
    return extended, counts


def resolve_batch(store: HistoryStore, pairs: DataFrame, crosswalk: DataFrame, batch_id: str) -> DataFrame:
    """Resolve pairs to persons as one committed batch; the crosswalk rows that it has added, and which persons are new.

    A committed batch isn't resolved again, but its rows are returned all the same.
    """
    if not store.has_batch(batch_id):
        with store.one_commit():
            _, counts = resolve_and_store(store.spark, store, pairs, crosswalk, batch_id)
        log.info("%s: %d new persons, %d new crosswalk rows", batch_id, counts["persons"], counts["crosswalk"])
    new = store.read_batch("persons", batch_id).select("person_id", F.lit(True).alias("new_person"))
    return store.read_batch("crosswalk", batch_id).join(new, "person_id", "left").select(
        "person_id", "type_id", "code", "notified_at", F.coalesce("new_person", F.lit(False)).alias("new_person"))


def append_histories(store: HistoryStore, load: Callable[[dict[str, DataFrame]], dict[str, LoadResult]],
                     names: Sequence[str], batch_id: str) -> None:
    """Append what ``load`` adds to the named histories, with all rejects, as one batch; nothing if it is committed.

    ``load`` gets the stored rows of each history that has any.
    """
    if store.has_batch(batch_id):
        return
    results = load({name: store.read(name, schemas.history_schema(name)) for name in names if store.committed(name)})
    columns = {f.name: f.dataType for f in REJECTS_SCHEMA}
    rejects = [part.select(*[(F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
               for part in rejects_of(results)]
    with store.one_commit():
        for name, result in results.items():
            store.append(name, result.rows, batch_id, schemas.history_schema(name))
        store.append("rejects", reduce(DataFrame.unionByName, rejects), batch_id, REJECTS_SCHEMA)


def append_history(store: HistoryStore, name: str, load: Callable[..., LoadResult], source: DataFrame,
                   crosswalk: DataFrame, batch_id: str) -> DataFrame:
    """Append what one source adds to one history, and return the rows of that batch."""
    append_histories(store, lambda stored: {name: load(source, crosswalk, stored.get(name))}, [name], batch_id)
    return store.read_batch(name, batch_id)


def process_feed_batch(spark: SparkSession, store: HistoryStore, feed: DataFrame, crosswalk: DataFrame,
                       batch_id: str | None = None, files: DataFrame | None = None) -> BatchReport:
    """Land, resolve persons, then load the six histories of one feed batch; a committed batch adds nothing.

    ``files`` are logged as read in the same commit, see ``unread_part``.
    """
    batch_id = batch_id or batch_id_of(feed, "feed")
    if store.has_batch(batch_id):
        return BatchReport(dict.fromkeys(["crosswalk", "persons", *FEED_LOADS, "rejects"], 0))
    with store.one_commit():
        if files is not None:
            store.append("feed_files", files, batch_id)
        return BatchReport(_load_feed(spark, store, feed, crosswalk, batch_id))


def _load_feed(spark: SparkSession, store: HistoryStore, feed: DataFrame, crosswalk: DataFrame,
               batch_id: str) -> dict[str, int]:
    _, n_rejected = land_feed(store, feed, batch_id)
    landed = store.read_batch("feed", batch_id).select(*schemas.FEED_COLUMNS)
    extended, counts = resolve_and_store(spark, store, identity.feed_pairs(landed), crosswalk, batch_id)
    stored = {name: store.read(name, schemas.history_schema(name)) for name in FEED_LOADS}
    results = load_all(landed, extended, stored)
    for name, result in results.items():
        counts[name] = store.append(name, result.rows, batch_id, schemas.history_schema(name))
    rejects = reduce(DataFrame.unionByName, rejects_of(results))
    counts["rejects"] = n_rejected + store.append("rejects", rejects, batch_id, REJECTS_SCHEMA)
    return counts


def process_snapshot_year(spark: SparkSession, store: HistoryStore, snapshots: DataFrame, crosswalk: DataFrame,
                          year: int, batch_id: str | None = None) -> BatchReport:
    """Resolve persons of one snapshot year, then load birth, sex, registration, settlement and address."""
    rows = snapshots.where(F.col("snapshot_year") == year)
    batch_id = batch_id or batch_id_of(snapshots, f"snapshot-{year}")
    if store.has_batch(batch_id):
        return BatchReport(dict.fromkeys(["crosswalk", "persons", *snap.SNAPSHOT_LOADS], 0))
    with store.one_commit():
        return BatchReport(_load_snapshot(spark, store, rows, crosswalk, batch_id))


def _load_snapshot(spark: SparkSession, store: HistoryStore, rows: DataFrame, crosswalk: DataFrame,
                   batch_id: str) -> dict[str, int]:
    extended, counts = resolve_and_store(spark, store, identity.snapshot_pairs(rows), crosswalk, batch_id)
    rejects = None
    for name, load in snap.SNAPSHOT_LOADS.items():
        schema = schemas.history_schema(name)
        stored = store.read(name, schema)
        result = load(rows, extended, stored)
        counts[name] = store.append(name, result.rows, batch_id, schema)
        r = result.rejects.select("target_table", F.lit(None).cast("long").alias("message_ref"),
                                  F.lit(None).cast("int").alias("image"), "reason", "column_name", "value")
        rejects = r if rejects is None else rejects.unionByName(r)
    store.append("rejects", rejects, batch_id, REJECTS_SCHEMA)
    return counts


def rerun_adds_nothing(spark: SparkSession, feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Run all feed loads twice, the second time with the first run's rows stored; count both.

    The loads of a run share one image table, so each run reads and links the feed once.
    """
    first = {name: cut_lineage(result.rows) for name, result in load_all(feed, crosswalk).items()}
    second = load_all(feed, crosswalk, first)
    out = [(name, rows.count(), second[name].rows.count()) for name, rows in first.items()]
    return spark.createDataFrame(out, "target_table string, first_run_rows long, second_run_rows long")


def median_message_ref(feed: DataFrame):
    """Exact median split point of message_ref over all rows: the value at 1-based rank floor(n/2)+1.

    Rows below it form the earlier part.  Found with a distributed rank (range
    partitioning plus per-partition offsets), not by collecting the column.
    """
    n = feed.count()
    if n == 0:
        return None
    ranked = assign_consecutive_keys(feed.select("message_ref"), ["message_ref"], 0, "_rank")
    return ranked.where(F.col("_rank") == n // 2 + 1).first()["message_ref"]


def merge_late_messages(store: HistoryStore, feed: DataFrame, crosswalk: DataFrame, name: str) -> DataFrame:
    """Append the earlier half of the feed to a history, then the later half; return the rows that the later half adds."""
    split = F.lit(median_message_ref(feed))
    batch_id = batch_id_of(feed, name)
    append_history(store, name, FEED_LOADS[name], feed.where(F.col("message_ref") < split), crosswalk, f"{batch_id}-early")
    return append_history(store, name, FEED_LOADS[name], feed.where(F.col("message_ref") >= split), crosswalk,
                          f"{batch_id}-late")


def registration_history_from_baseline(store: HistoryStore, snapshots: DataFrame, crosswalk: DataFrame, feed: DataFrame,
                                       baseline_year: int = 2014) -> DataFrame:
    """Store a year's snapshot as the baseline, then append the feed's registration changes; return both."""
    residents = snapshots.where(F.col("snapshot_year") == baseline_year)
    base = append_history(store, "registration", snap.load_snapshot_registration, residents, crosswalk,
                          batch_id_of(snapshots, f"baseline-{baseline_year}"))
    changes = append_history(store, "registration", FEED_LOADS["registration"], feed, crosswalk, batch_id_of(feed, "feed"))
    cols = ["person_id", "seq", "municipality", "registered_on", "notified_at"]
    return base.select(*cols, F.lit(True).alias("from_baseline")).unionByName(
        changes.select(*cols, F.lit(False).alias("from_baseline")))


def reconcile_snapshot_with_feed(snapshots: DataFrame, crosswalk: DataFrame, registrations: DataFrame,
                                 home_municipality: int = snap.HOME_MUNICIPALITY) -> DataFrame:
    """Snapshot residence versus the feed-built registration at 1 January of each snapshot year.

    Each history row holds from its notification until the next row's; it is
    the last row before 1 January of every year in between.  The years are the
    snapshot's own (a short list), so each row expands only to those years.
    """
    years = sorted(r[0] for r in snapshots.select("snapshot_year").distinct().collect() if r[0] is not None)
    w = Window.partitionBy("person_id").orderBy("notified_at", "seq")
    spans = registrations.select("person_id", "municipality", "notified_at",
                                 F.lead("notified_at").over(w).alias("_next"))

    def boundary(y):
        return F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    covered = F.filter(
        F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>"),
        lambda y: (F.col("notified_at") < boundary(y)) & (F.col("_next").isNull() | (F.col("_next") >= boundary(y))),
    )
    state = spans.select("person_id", F.explode(covered).alias("year"),
                         F.col("municipality").alias("feed_municipality"))
    present = snap.snapshot_persons(snapshots, crosswalk).withColumn("in_snapshot", F.lit(True))
    joined = present.join(state, ["person_id", "year"], "full_outer")
    in_snap = F.coalesce(F.col("in_snapshot"), F.lit(False))
    fm = F.col("feed_municipality")
    report = (in_snap & (fm.isNull() | (fm != home_municipality))) | (~in_snap & (fm == home_municipality))
    return joined.where(report).select("person_id", F.col("year").cast("int").alias("year"),
                                       in_snap.alias("in_snapshot"), "feed_municipality")
