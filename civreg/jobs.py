"""Ready-to-run jobs: each takes a ``SparkSession`` and the folder holding the raw
register tables (``<folder>/<table>.parquet``) and returns the result DataFrame.

Jobs that write (landing, batch loads, streams) put their tables in the folder
``store_folder`` and return what it holds.  Given the same folder again, they
go on from there: streams resume, and input already stored adds nothing.
Without it they start afresh under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.functions.timecodes import decode_message_time, ts_literal
from civreg.operators.history import state_as_known
from civreg.plans import addresses as addr
from civreg.plans import accounts, audits, bitemporal, code_tables, continuity, csv_deliveries, csv_landing, deletions, feed_views
from civreg.plans import filling, nearest_addresses, publishing, readers, reports, residence, snapshot_output
from civreg.plans import identity
from civreg.plans import snapshot_loads as snap
from civreg.plans.feed_loads import FEED_LOADS, LOAD_OUTPUT_COLUMNS, load_all
from civreg.plans import batch
from civreg.sources import schemas
from civreg.sources.storage import HistoryStore, cut_lineage, fresh_work_dir
from civreg.sources.tables import RegisterTables
from civreg.streaming import feed_stream, ingest, late_merge


def _t(spark: SparkSession, folder: str) -> RegisterTables:
    return RegisterTables(spark, folder)


def feed_histories(t: RegisterTables, names=None, materialize: bool = False) -> dict[str, DataFrame]:
    """The rows the feed loads (all six, or ``names``) append to an empty register, computed over
    one shared image table.  With ``materialize`` each history is checkpointed once, for jobs
    that read the histories several times."""
    rows = {name: r.rows for name, r in load_all(t.change_feed, t.crosswalk, loads=names).items()}
    if materialize:
        rows = {name: cut_lineage(df) for name, df in rows.items()}
    return rows


def _history(t: RegisterTables, name: str) -> DataFrame:
    return FEED_LOADS[name](t.change_feed, t.crosswalk).rows


# --- feed views --------------------------------------------------------------

def feed_images(spark, folder):
    return feed_views.feed_images(_t(spark, folder).change_feed)


def derive_migration_events(spark, folder):
    return feed_views.derive_migration_events(_t(spark, folder).change_feed)


def stage_feed_identifiers(spark, folder):
    return feed_views.stage_feed_identifiers(_t(spark, folder).change_feed)


def stage_snapshot_identifiers(spark, folder):
    return feed_views.stage_snapshot_identifiers(_t(spark, folder).snapshots)


def deduplicate_feed(spark, folder):
    return feed_views.deduplicate_feed(_t(spark, folder).change_feed)


def quarantine_feed_values(spark, folder):
    return feed_views.quarantine_feed_values(_t(spark, folder).change_feed)


def feed_continuity_breaks(spark, folder):
    return continuity.feed_continuity_breaks(_t(spark, folder).change_feed)


def unresolved_feed_images(spark, folder):
    t = _t(spark, folder)
    return feed_views.unresolved_feed_images(t.change_feed, t.crosswalk)


def ambiguous_feed_links(spark, folder):
    t = _t(spark, folder)
    return feed_views.ambiguous_feed_links(t.change_feed, t.crosswalk)


# --- feed loads ----------------------------------------------------------------

def _load(spark, folder, name, store_folder):
    """Append the feed's changes to one history, rejects beside it; return the rows added."""
    t = _t(spark, folder)
    store = _store(spark, f"{name}-history", store_folder)
    batch_id = batch.batch_id_of(t.change_feed, f"feed-{name}")
    rows = batch.append_history(store, name, FEED_LOADS[name], t.change_feed, t.crosswalk, batch_id)
    return rows.select(*LOAD_OUTPUT_COLUMNS[name])


def load_birth_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "birth", store_folder)


def load_sex_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "sex", store_folder)


def load_registration_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "registration", store_folder)


def load_settlement_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "settlement", store_folder)


def load_death_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "death", store_folder)


def load_address_history(spark, folder, store_folder: str | None = None):
    return _load(spark, folder, "address", store_folder)


# --- snapshot loads ------------------------------------------------------------

def _load_snapshots(spark, folder, name, store_folder):
    """Append one row per person and snapshot year to one history, rejects beside it; return the rows added."""
    t = _t(spark, folder)
    store = _store(spark, f"{name}-snapshots", store_folder)
    batch_id = batch.batch_id_of(t.snapshots, f"snapshots-{name}")
    rows = batch.append_history(store, name, snap.SNAPSHOT_LOADS[name], t.snapshots, t.crosswalk, batch_id)
    return rows.drop("recorded_at", "stored_at")


def load_snapshot_birth(spark, folder, store_folder: str | None = None):
    return _load_snapshots(spark, folder, "birth", store_folder)


def load_snapshot_sex(spark, folder, store_folder: str | None = None):
    return _load_snapshots(spark, folder, "sex", store_folder)


def load_snapshot_registration(spark, folder, store_folder: str | None = None):
    return _load_snapshots(spark, folder, "registration", store_folder)


def load_snapshot_settlement(spark, folder, store_folder: str | None = None):
    return _load_snapshots(spark, folder, "settlement", store_folder)


def load_snapshot_address(spark, folder, store_folder: str | None = None):
    return _load_snapshots(spark, folder, "address", store_folder).drop("register_id", "municipality")


def quarantine_snapshot_values(spark, folder):
    return snap.quarantine_snapshot_values(_t(spark, folder).snapshots)


def snapshot_resident_changes(spark, folder):
    t = _t(spark, folder)
    return snap.snapshot_resident_changes(t.snapshots, t.crosswalk)


# --- identity --------------------------------------------------------------------

def resolve_feed_persons(spark, folder, store_folder: str | None = None):
    """Store the persons and identifiers that the feed adds, and the pairs processed; return the new identifiers."""
    t = _t(spark, folder)
    store = _store(spark, "feed-persons", store_folder)
    return batch.resolve_batch(store, identity.feed_pairs(t.change_feed), t.crosswalk,
                               batch.batch_id_of(t.change_feed, "feed-persons"))


def resolve_snapshot_persons(spark, folder, store_folder: str | None = None):
    """As ``resolve_feed_persons``, for the resident snapshots."""
    t = _t(spark, folder)
    store = _store(spark, "snapshot-persons", store_folder)
    return batch.resolve_batch(store, identity.snapshot_pairs(t.snapshots), t.crosswalk,
                               batch.batch_id_of(t.snapshots, "snapshot-persons"))


def audit_shared_identifiers(spark, folder):
    return identity.audit_shared_identifiers(_t(spark, folder).crosswalk)


def shared_identifier_clusters(spark, folder):
    return identity.shared_identifier_clusters(_t(spark, folder).crosswalk)


# --- addresses -------------------------------------------------------------------

def _register(t: RegisterTables):
    return (t.address_numbers, t.streets, t.object_links, t.dwelling_cycles, t.berth_cycles, t.pitch_cycles,
            t.neighbourhoods)


def normalize_probe_addresses(spark, folder):
    return addr.normalize_probe_addresses(_t(spark, folder).address_probes)


def unify_object_cycles(spark, folder):
    t = _t(spark, folder)
    return addr.unify_object_cycles(t.dwelling_cycles, t.berth_cycles, t.pitch_cycles)


def usable_object_cycles(spark, folder):
    t = _t(spark, folder)
    cycles = addr.unify_object_cycles(t.dwelling_cycles, t.berth_cycles, t.pitch_cycles)
    return addr.usable_object_cycles(cycles, t.neighbourhoods)


def lookup_addresses(spark, folder):
    t = _t(spark, folder)
    return addr.lookup_addresses(t.address_probes, *_register(t))


def lookup_failure_reasons(spark, folder):
    t = _t(spark, folder)
    return addr.lookup_failure_reasons(t.address_probes, *_register(t))


def locate_unmatched_addresses(spark, folder):
    t = _t(spark, folder)
    return nearest_addresses.locate_unmatched_addresses(t.address_probes, *_register(t))


def enrich_address_history(spark, folder):
    t = _t(spark, folder)
    return addr.enrich_address_history(_history(t, "address"), *_register(t))


def address_history_as_of_probe_time(spark, folder):
    t = _t(spark, folder)
    return addr.address_history_as_of_probe_time(_history(t, "address"), *_register(t))


def residence_days_by_neighbourhood(spark, folder, until=residence.DEFAULT_UNTIL):
    t = _t(spark, folder)
    hist = feed_histories(t, ["death", "address"])
    return residence.residence_days_by_neighbourhood(hist["address"], hist["death"], *_register(t), until=until)


def address_numbers_as_of(spark, folder):
    t = _t(spark, folder)
    return addr.address_numbers_as_of(t.address_numbers, t.streets)


def audit_address_register(spark, folder):
    t = _t(spark, folder)
    return addr.audit_address_register(*_register(t))


def _active(t: RegisterTables, at=readers.DEFAULT_AT, deaths: DataFrame | None = None) -> DataFrame:
    deaths = deaths if deaths is not None else _history(t, "death")
    return readers.active_persons(t.crosswalk, deaths, t.deletions, at)


def _address_as_known(addresses: DataFrame, at) -> DataFrame:
    cols = ["street_code", "house_no", "house_letter", "house_suffix", "postcode4", "postcode2", "valid_at",
            "country", "municipality"]
    return state_as_known(addresses, at, cols)


def population_by_neighbourhood_as_of(spark, folder, at=readers.DEFAULT_AT):
    t = _t(spark, folder)
    hist = feed_histories(t, ["death", "address"])
    known = _address_as_known(hist["address"], at).join(_active(t, at, hist["death"]), "person_id", "left_semi")
    probes = addr.history_probes(known).withColumn("as_of", ts_literal(at))
    cycles = addr.unify_object_cycles(t.dwelling_cycles, t.berth_cycles, t.pitch_cycles)
    rows = addr.lookup_each(probes, ("person_id", "seq"), t.address_numbers, t.streets, t.object_links, cycles,
                            t.neighbourhoods)
    return rows.groupBy("neighbourhood_id").agg(
        F.max("neighbourhood_code").alias("neighbourhood_code"), F.count_distinct("person_id").alias("persons"))


def address_occupancy_as_of(spark, folder, at=readers.DEFAULT_AT):
    t = _t(spark, folder)
    hist = feed_histories(t, ["death", "address"])
    known = _address_as_known(hist["address"], at).join(_active(t, at, hist["death"]), "person_id", "left_semi")
    known = known.where(F.col("house_no").isNotNull() | F.col("postcode4").isNotNull())
    keys = ["street_code", "house_no", "house_letter", "house_suffix", "postcode4", "postcode2"]
    return known.groupBy(*keys).agg(F.count_distinct("person_id").alias("persons"))


# --- readers ---------------------------------------------------------------------

def registration_as_known(spark, folder):
    """Messages after the moment asked for can't change earlier registrations, so they are left out before linking."""
    t = _t(spark, folder)
    feed = t.change_feed.where(decode_message_time("message_time") <= ts_literal(readers.DEFAULT_KNOWN_AT))
    return readers.registration_as_known(FEED_LOADS["registration"](feed, t.crosswalk).rows)


def person_state_as_known(spark, folder):
    return readers.person_state_as_known(feed_histories(_t(spark, folder)))


def registration_intervals(spark, folder):
    return readers.registration_intervals(_history(_t(spark, folder), "registration"))


def bitemporal_registrations(spark, folder):
    return bitemporal.bitemporal_registrations(_history(_t(spark, folder), "registration"))


def address_intervals(spark, folder):
    return readers.address_intervals(_history(_t(spark, folder), "address"))


def active_persons(spark, folder):
    return _active(_t(spark, folder))


def municipal_moves(spark, folder):
    return readers.municipal_moves(_history(_t(spark, folder), "registration"))


def migration_moves(spark, folder):
    return readers.migration_moves(_history(_t(spark, folder), "settlement"))


def person_timeline(spark, folder):
    return readers.person_timeline(feed_histories(_t(spark, folder), materialize=True))


def changed_persons_between(spark, folder):
    return readers.changed_persons_between(feed_histories(_t(spark, folder), materialize=True))


# --- audits ------------------------------------------------------------------------

def audit_references(spark, folder):
    t = _t(spark, folder)
    return audits.audit_references(t.crosswalk, t.deletions)


def audit_unique_keys(spark, folder):
    t = _t(spark, folder)
    return audits.audit_unique_keys({"crosswalk": t.crosswalk, "deletions": t.deletions})


def audit_required_fields(spark, folder):
    return audits.audit_required_fields(feed_histories(_t(spark, folder)))


def audit_history_order(spark, folder):
    t = _t(spark, folder)
    return audits.audit_history_order(_history(t, "address"), t.change_feed, t.crosswalk)


def audit_temporal_consistency(spark, folder):
    return audits.audit_temporal_consistency(feed_histories(_t(spark, folder)))


def audit_redundancy(spark, folder):
    return audits.audit_redundancy(feed_histories(_t(spark, folder), materialize=True))


def audit_deletion_status(spark, folder):
    return audits.audit_deletion_status(_t(spark, folder).deletions)


def audit_registration_chain(spark, folder):
    return audits.audit_registration_chain(_history(_t(spark, folder), "registration"))


def audit_migration_alternation(spark, folder):
    return audits.audit_migration_alternation(_history(_t(spark, folder), "settlement"))


def audit_address_completeness(spark, folder):
    return audits.audit_address_completeness(_history(_t(spark, folder), "address"))


def audit_address_moves(spark, folder):
    t = _t(spark, folder)
    hist = feed_histories(t, ["registration", "address"])
    return audits.audit_address_moves(hist["registration"], hist["address"])


# --- reports -------------------------------------------------------------------------

def population_by_municipality_as_of(spark, folder, at=readers.DEFAULT_AT):
    t = _t(spark, folder)
    hist = feed_histories(t, ["death", "registration"])
    return reports.population_by_municipality_as_of(_active(t, at, hist["death"]), hist["registration"], at)


def age_sex_pyramid_as_of(spark, folder, at=readers.DEFAULT_AT):
    t = _t(spark, folder)
    hist = feed_histories(t, ["death", "birth", "sex"])
    return reports.age_sex_pyramid_as_of(_active(t, at, hist["death"]), hist["birth"], hist["sex"], at)


def vital_events_per_year(spark, folder):
    t = _t(spark, folder)
    hist = feed_histories(t, ["birth", "death"])
    return reports.vital_events_per_year(hist["birth"], hist["death"])


def population_accounts(spark, folder, first_year: int = 2010, last_year: int = 2016):
    t = _t(spark, folder)
    hist = feed_histories(t, ["birth", "registration", "settlement", "death"])
    return accounts.population_accounts(hist | {"deletion": t.deletions}, first_year, last_year)


def moves_per_municipality_per_year(spark, folder):
    return reports.moves_per_municipality_per_year(_history(_t(spark, folder), "registration"))


def migration_balance_per_year(spark, folder):
    return reports.migration_balance_per_year(_history(_t(spark, folder), "settlement"))


def approx_population_by_municipality(spark, folder):
    t = _t(spark, folder)
    return reports.approx_population_by_municipality(t.change_feed, t.crosswalk)


def notification_delay_quantiles(spark, folder):
    t = _t(spark, folder)
    return reports.notification_delay_quantiles(feed_histories(t, ["registration", "settlement", "death"]))


def approx_feed_profile(spark, folder):
    return reports.approx_feed_profile(_t(spark, folder).change_feed)


def late_message_report(spark, folder):
    return reports.late_message_report(_t(spark, folder).change_feed)


# --- jobs that write the register ------------------------------------------------------

def _store(spark, purpose: str, store_folder: str | None = None) -> HistoryStore:
    return HistoryStore(spark, store_folder or fresh_work_dir(spark, purpose))


def land_change_feed(spark, folder, store_folder: str | None = None):
    """Land the feed into a typed table (rejects beside it) and return the landed rows."""
    t = _t(spark, folder)
    store = _store(spark, "landing", store_folder)
    if delivery := batch.unread_part(store, t.change_feed, "feed_files"):
        feed, files = delivery
        batch_id = batch.batch_id_of(feed, "feed")
        with store.one_commit():
            batch.land_feed(store, feed, batch_id)
            store.append("feed_files", files, batch_id)
    return store.read("feed", batch.LANDED_SCHEMA)


def change_feed_csv_landing(spark, folder, store_folder: str | None = None):
    """Land the lines of CSV deliveries as typed messages, rejects beside them; lines landed before stay."""
    store = _store(spark, "csv-landing", store_folder)
    csv_landing.land_new_lines(store, _t(spark, folder).feed_csv_lines)
    return store.read("csv_feed", csv_landing.LANDED_SCHEMA)


def load_code_tables(spark, folder, store_folder: str | None = None):
    """Store the code tables, and show how often the data use each code, known or not."""
    t = _t(spark, folder)
    codes = code_tables.store_code_tables(_store(spark, "codes", store_folder))
    return code_tables.code_uses(codes, t.crosswalk, t.change_feed, t.snapshots)


def process_feed_batch(spark, folder, store_folder: str | None = None):
    """Load the files of the feed that the store hasn't read yet into the register; count what they add."""
    t = _t(spark, folder)
    store = _store(spark, "feed-batch", store_folder)
    feed, files = batch.unread_part(store, t.change_feed, "feed_files") or (t.change_feed.limit(0), None)
    return batch.process_feed_batch(spark, store, feed, t.crosswalk, files=files).to_frame(spark)


def produce_resident_snapshot(spark, folder, year: int = 2017, store_folder: str | None = None):
    """Resolve the persons of the feed, and write the year's snapshot of the home municipality to table ``snapshots``."""
    t = _t(spark, folder)
    store = _store(spark, "resident-snapshot", store_folder)
    batch_id = batch.batch_id_of(t.change_feed, f"residents-{year}")
    if not store.has_batch(batch_id):
        with store.one_commit():
            crosswalk, _ = batch.resolve_and_store(spark, store, identity.feed_pairs(t.change_feed), t.crosswalk, batch_id)
            histories = {name: r.rows for name, r in load_all(t.change_feed, crosswalk).items()}
            rows = snapshot_output.resident_snapshot(histories, t.change_feed, crosswalk, t.deletions, year)
            store.append("snapshots", rows, batch_id, schemas.SNAPSHOTS)
    return store.read_batch("snapshots", batch_id)


def process_csv_deliveries(spark, folder, store_folder: str | None = None):
    """Load the feed and then the CSV deliveries that follow it; return the history rows that each delivery has added."""
    t = _t(spark, folder)
    store = _store(spark, "csv-deliveries", store_folder)
    if delivery := batch.unread_part(store, t.change_feed, "feed_files"):
        feed, files = delivery
        batch.process_feed_batch(spark, store, feed, t.crosswalk, files=files)
    csv_deliveries.process_deliveries(store, t.feed_csv_lines, t.crosswalk)
    return csv_deliveries.rows_added(store)


def fill_register_from_sources(spark, folder, store_folder: str | None = None):
    """Fill a register from snapshots, change feed and deletion notices; count what each has added per table."""
    t = _t(spark, folder)
    store = _store(spark, "register", store_folder)
    return filling.fill_register(store, t.snapshots, t.change_feed, t.deletion_notices, t.crosswalk, t.deletions)


def deletion_history_load(spark, folder, store_folder: str | None = None):
    """Add the changes of status that deletion notices report to the deletion history; return the rows added to it."""
    t = _t(spark, folder)
    store = _store(spark, "deletions", store_folder)
    deletions.append_deletions(store, t.deletion_notices, t.crosswalk, t.deletions, batch.batch_id_of(t.deletion_notices, "notices"))
    return store.read("deletions", schemas.DELETIONS).select("person_id", "seq", "status", "valid_at", "notified_at")


def publish_histories(spark, folder, store_folder: str | None = None):
    """Publish the sound rows of the six histories, and return for every row whether and why it was withheld."""
    store = _store(spark, "published", store_folder)
    return publishing.publish(store, feed_histories(_t(spark, folder), materialize=True))


def process_snapshot_year(spark, folder, year: int = 2014, store_folder: str | None = None):
    t = _t(spark, folder)
    store = _store(spark, "snapshot-year", store_folder)
    return batch.process_snapshot_year(spark, store, t.snapshots, t.crosswalk, year).to_frame(spark)


def rerun_adds_nothing(spark, folder):
    t = _t(spark, folder)
    return batch.rerun_adds_nothing(spark, t.change_feed, t.crosswalk)


def merge_late_birth_messages(spark, folder, store_folder: str | None = None):
    t = _t(spark, folder)
    return batch.merge_late_messages(_store(spark, "late-birth", store_folder), t.change_feed, t.crosswalk, "birth").select(
        "person_id", "seq", "born_on", "notified_at")


def merge_late_sex_messages(spark, folder, store_folder: str | None = None):
    t = _t(spark, folder)
    return batch.merge_late_messages(_store(spark, "late-sex", store_folder), t.change_feed, t.crosswalk, "sex").select(
        "person_id", "seq", "type_id", "notified_at")


def registration_history_from_baseline(spark, folder, store_folder: str | None = None):
    t = _t(spark, folder)
    return batch.registration_history_from_baseline(_store(spark, "baseline", store_folder), t.snapshots, t.crosswalk, t.change_feed)


def reconcile_snapshot_with_feed(spark, folder):
    t = _t(spark, folder)
    return batch.reconcile_snapshot_with_feed(t.snapshots, t.crosswalk, _history(t, "registration"))


def register_quality_report(spark, folder):
    """Run every audit, write each one's violations and return the per-(audit, rule) summary."""
    t = _t(spark, folder)
    hist = feed_histories(t, materialize=True)
    results = {
        "audit_references": audits.audit_references(t.crosswalk, t.deletions),
        "audit_unique_keys": audits.audit_unique_keys({"crosswalk": t.crosswalk, "deletions": t.deletions}),
        "audit_required_fields": audits.audit_required_fields(hist),
        "audit_history_order": audits.audit_history_order(hist["address"], t.change_feed, t.crosswalk),
        "audit_temporal_consistency": audits.audit_temporal_consistency(hist),
        "audit_redundancy": audits.audit_redundancy(hist),
        "audit_deletion_status": audits.audit_deletion_status(t.deletions),
        "audit_registration_chain": audits.audit_registration_chain(hist["registration"]),
        "audit_migration_alternation": audits.audit_migration_alternation(hist["settlement"]),
        "audit_address_completeness": audits.audit_address_completeness(hist["address"]),
        "audit_address_moves": audits.audit_address_moves(hist["registration"], hist["address"]),
        "audit_shared_identifiers": identity.audit_shared_identifiers(t.crosswalk),
    }
    return audits.quality_report(_store(spark, "quality"), results)


# --- streams ----------------------------------------------------------------------------

def stream_feed_landing(spark, folder, store_folder: str | None = None):
    """Land the feed read as a stream; return the landed table once all input is consumed."""
    store = _store(spark, "stream-landing", store_folder)
    stream = feed_stream.read_feed_stream(spark, folder)
    feed_stream.run_to_end(lambda: feed_stream.land_feed_stream(stream, store, store.path("_checkpoint")))
    return store.read("feed").select(*batch.LANDED_SCHEMA.fieldNames())


def stream_feed_quarantine(spark, folder, store_folder: str | None = None):
    store = _store(spark, "stream-quarantine", store_folder)
    stream = feed_stream.read_feed_stream(spark, folder)
    out = store.path("quarantine")
    feed_stream.run_to_end(lambda: feed_stream.quarantine_stream(stream, out, store.path("_checkpoint")))
    return spark.read.schema("message_ref long, column_name string, value string").parquet(out)


def stream_latest_person_state(spark, folder, store_folder: str | None = None):
    t = _t(spark, folder)
    store = _store(spark, "stream-latest", store_folder)
    stream = feed_stream.read_feed_stream(spark, folder)
    feed_stream.run_to_end(lambda: feed_stream.latest_state_stream(stream, t.crosswalk, store,
                                                                   store.path("_checkpoint")))
    return feed_stream.read_latest_state(store)


def feed_volume_by_day(spark, folder, store_folder: str | None = None):
    """Distinct messages per (day, kind), computed by the monitoring stream over the whole feed."""
    store = _store(spark, "stream-volume", store_folder)
    stream = feed_stream.read_feed_stream(spark, folder)
    feed_stream.run_to_end(lambda: feed_stream.volume_stream(stream, store, store.path("_checkpoint")))
    return feed_stream.read_volume(store)


def stream_birth_sex_merge(spark, folder, store_folder: str | None = None):
    """Merge the later half of the feed, read as a stream, into the birth and sex histories of the earlier half.

    Returns the rows that the stream has added.
    """
    t = _t(spark, folder)
    store = _store(spark, "stream-merge", store_folder)
    split = F.lit(batch.median_message_ref(t.change_feed))
    if not store.has_batch("before"):
        early = load_all(t.change_feed.where(F.col("message_ref") < split), t.crosswalk, loads=["birth", "sex"])
        with store.one_commit():
            for name, result in early.items():
                store.append(name, result.rows, "before", schemas.history_schema(name))
    stored = {name: store.read(name, schemas.history_schema(name)) for name in ("birth", "sex")}
    stream = feed_stream.read_feed_stream(spark, folder, "change_feed[.]parquet").where(F.col("message_ref") >= split)
    feed_stream.run_to_end(lambda: late_merge.merge_stream(stream, t.crosswalk, stored, store, store.path("_checkpoint")))
    columns = ["person_id", "seq", F.col("born_on").cast("timestamp_ntz"), F.col("type_id").cast("int"), "notified_at"]
    birth = late_merge.added_rows(store, "birth").withColumn("type_id", F.lit(None))
    sex = late_merge.added_rows(store, "sex").withColumn("born_on", F.lit(None))
    return birth.select(F.lit("birth").alias("history"), *columns).unionByName(sex.select(F.lit("sex").alias("history"), *columns))


def ingest_change_stream(spark, folder, store_folder: str | None = None):
    """Ingest the feed as a stream into a fresh register; return rows added per micro-batch and table."""
    t = _t(spark, folder)
    store = _store(spark, "stream-ingest", store_folder)
    stream = feed_stream.read_feed_stream(spark, folder)
    feed_stream.run_to_end(lambda: ingest.ingest_stream(stream, t.crosswalk, store, store.path("_checkpoint")))
    return store.read("ingest_report").select("epoch", "target_table", "rows_added")
