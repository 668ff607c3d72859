"""Loads from the change feed into the six append-only person histories.

Each load is a pure DataFrame plan ``(feed, crosswalk, stored) -> LoadResult``:
the rows to append and the rejected images.  Shape of every load:

    feed --(message-level flags)--> images (inline, narrow)
         --(decode time/dates; invalid -> rejects)--> typed images
         --(pair map equi-join)--> images per person
         --(one shuffle by person: lag / first-per-key / sequence)--> new rows

The only shuffles are the crosswalk link and one repartition by person; the
windows after it all reuse that partitioning.  Persons with very many images
(a test person may appear in a tenth of all messages) are split off at the
link and run through the range-partitioned sequencer
(:mod:`civreg.operators.sequence`), so no person's rows end up in one task.
Person order is always ``(notified_at, image, message_ref)``, then the
payload, so ties are broken deterministically and repeated deliveries of a
message add nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.functions.addresses import is_invalid_postcode, postcode2, postcode4
from civreg.functions.codes import sex_type_id
from civreg.functions.timecodes import decode_int_date, decode_message_time
from civreg.operators.history import anti_join_stored, changed_from_previous, null_safe_key_join
from civreg.operators.images import HEADER, any_not_null, relevant_image_flags, unpivot_images
from civreg.operators.linking import ID_COLUMNS, crosswalk_codes
from civreg.operators.sequence import HEAVY_ROWS, HashSequencer, RangeSequencer
from civreg.sources.schemas import history_columns, payload_columns
from civreg.sources.storage import cut_lineage

ORDER = ("notified_at", "image", "message_ref")
# Up to so many identifier pairs of heavy persons are listed to pick their messages.
FEW_PAIRS = 1_000
SEX_VALUES = ("M", "V", "O")

REJECT_COLUMNS = ("target_table", "message_ref", "image", "reason", "column_name", "value")


@dataclass
class LoadResult:
    """Rows a load appends to its history, and the images it rejected with a reason.

    ``all_rejects`` are those of all loads that ran together, found in one pass over the feed.
    """

    rows: DataFrame
    rejects: DataFrame
    all_rejects: DataFrame | None = None


def rejected_values(images: DataFrame, loads: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One reject row per (image, load, failed check): reason, column and offending value as text, and columns to ``keep``.

    A check is ``(reason, column_name, condition)`` or, when the value is held
    under another name, ``(reason, column_name, condition, value_column)``.
    """
    parts = []
    for name in loads:
        for check in _checks(name):
            reason, col, cond = check[:3]
            value = check[3] if len(check) > 3 else col
            parts.append(F.when(_looked_at(name) & cond, F.struct(
                F.lit(name).alias("target_table"), F.lit(reason).alias("reason"), F.lit(col).alias("column_name"),
                F.col(value).cast("string").alias("value"))))
    typed = images.withColumns({column: value for name in loads for column, value in _checked_value(name).items()})
    failed = typed.select("message_ref", "image", *keep, F.explode(F.array_compact(F.array(*parts))).alias("_r"))
    return failed.select("_r.target_table", "message_ref", "image", "_r.reason", "_r.column_name", "_r.value", *keep)


def rejects_of(results: Mapping[str, LoadResult]) -> list[DataFrame]:
    """All rejects of some loads, in as few parts as they can be found in."""
    together = [r.all_rejects for r in results.values() if r.all_rejects is not None]
    return together[:1] or [r.rejects for r in results.values()]


def _time_check() -> tuple[str, str, Column]:
    return ("invalid_time", "message_time", F.col("notified_at").isNull())


def _date_check(raw: str, decoded: str) -> tuple[str, str, Column]:
    return ("invalid_date", raw, F.col(raw).isNotNull() & F.col(decoded).isNull())


#: The date that each load decodes: the field of the image, and its name as a date.
DATES = {"birth": ("birth_date", "born_on"), "registration": ("registered_date", "registered_on"),
         "settlement": ("mig_date", "settled_on"), "death": ("death_date", "died_on"), "address": ("relation_date", "valid_at")}


def _checked_value(name: str) -> dict[str, Column]:
    """The value that load ``name`` decodes and checks, under its name."""
    if name == "sex":
        return {"type_id": sex_type_id("sex")}
    raw, decoded = DATES[name]
    return {decoded: decode_int_date(raw)}


def _looked_at(name: str) -> Column:
    """Whether load ``name`` looks at an image at all; others aren't rejected either."""
    if name in ("birth", "sex"):
        return F.lit(True)
    if name == "address":
        return any_not_null([F.col(f) for f in ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode"]])
    return F.col(f"_keep_{name}")


def _checks(name: str) -> list[tuple]:
    if name == "sex":
        return [_time_check(), ("unknown_code", "sex", F.col("type_id").isNull())]
    raw, decoded = DATES[name]
    date = _date_check(raw, decoded)
    if name == "birth":
        return [_time_check(), ("missing_date", raw, F.col(raw).isNull()), date]
    if name == "settlement":
        return [_time_check(), ("invalid_date", "settled_date", date[2], raw)]
    if name == "address":
        return [_time_check(), ("non_numeric_postcode", "postcode", is_invalid_postcode("postcode")), date]
    return [_time_check(), date]


def _finish(rows: DataFrame, name: str) -> DataFrame:
    cols = [c for c in history_columns(name) if c not in ("recorded_at", "stored_at")]
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Change merge shared by birth and sex: late data against stored history.
# ---------------------------------------------------------------------------

def load_all(feed: DataFrame, crosswalk: DataFrame, stored: dict[str, DataFrame] | None = None,
             loads: Sequence[str] | None = None, heavy_rows: int = HEAVY_ROWS) -> dict[str, LoadResult]:
    """Run several feed loads over one shared image table."""
    loads = list(loads or FEED_LOADS)
    images = prepare_feed_images(feed, crosswalk, loads, heavy_rows)
    if len(loads) > 1:
        # Written once, the images aren't scanned and linked again for each load.  Each reads only its own
        # columns and rows, and shuffles these by person.
        images = FeedImages(images.unlinked, cut_lineage(images.linked), images.heavy)
    stored = stored or {}
    together = rejected_values(images.unlinked, loads)
    return {name: replace(FEED_LOADS[name](feed, crosswalk, stored.get(name), images=images), all_rejects=together)
            for name in loads}


def merge_with_history(batch: DataFrame, stored: DataFrame | None, payload: Sequence[str],
                       seq=None) -> DataFrame:
    """Keep batch rows that change the person's value, interleaved with what is stored.

    ``batch`` has person_id, notified_at, image, message_ref and ``payload``;
    ``stored`` has person_id, seq, notified_at and ``payload``.  Per person the
    order is time, then origin (batch old image, stored, batch new image), then
    message_ref or seq.  Stored rows equal to a batch row in (person, time,
    payload) are left out of that order; batch rows equal to a stored row are
    not appended again.  Seq continues after the person's highest stored seq.
    Per-person order runs on ``seq`` (hash or range sequencer).
    """
    payload = list(payload)
    if stored is None:
        seq = seq or HashSequencer()
        ordered = seq.lag(batch, payload, [*ORDER, *payload])
        kept = ordered.where(~F.col("_has_prev") | _differs(payload))
        return seq.number(kept, [*ORDER, *payload], "seq").drop(*[c for c in kept.columns if c.startswith("_")])

    seq = seq or HashSequencer()
    if isinstance(seq, RangeSequencer):
        # Only the stored rows of this part's (few, heavy) persons take part.
        stored = stored.join(F.broadcast(batch.select("person_id").distinct()), "person_id", "left_semi")
    b = batch.select(
        "person_id", "notified_at", *payload,
        F.when(F.col("image") == 0, F.lit(0)).otherwise(F.lit(2)).alias("_origin"),
        F.col("message_ref").alias("_tie"),
    )
    s = stored.select("person_id", "notified_at", *payload, F.lit(1).alias("_origin"), F.col("seq").alias("_tie"))
    both = b.unionByName(s)
    # Equal (person, time, payload) groups: spread by time and payload, so no person is one task.
    same = Window.partitionBy("person_id", "notified_at", *payload)
    both = both.withColumns({
        "_batch_here": F.max((F.col("_origin") != 1).cast("int")).over(same),
        "_stored_here": F.max((F.col("_origin") == 1).cast("int")).over(same),
    })
    interleaved = both.where((F.col("_origin") != 1) | (F.col("_batch_here") == 0))
    order = ["notified_at", "_origin", "_tie", *payload]
    ordered = seq.lag(interleaved, payload, order)
    kept = ordered.where(
        (F.col("_origin") != 1) & (~F.col("_has_prev") | _differs(payload)) & (F.col("_stored_here") == 0)
    )
    numbered = seq.number(kept.drop(*[f"_prev_{p}" for p in payload], "_has_prev"), order, "seq")
    top = stored.groupBy("person_id").agg(F.max("seq").alias("_max_seq"))
    out = numbered.join(top, "person_id", "left").withColumn(
        "seq", (F.col("seq") + F.coalesce(F.col("_max_seq"), F.lit(0))).cast("long"))
    return out.select("person_id", "seq", "notified_at", *payload)


def _differs(payload: Sequence[str]) -> Column:
    out = F.lit(False)
    for f in payload:
        out = out | F.coalesce(F.col(f) != F.col(f"_prev_{f}"), F.lit(True))
    return out


# ---------------------------------------------------------------------------
# Feed images, decoded and linked once for any set of loads
# ---------------------------------------------------------------------------

ADDRESS_RAW = ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode", "relation_date"]
ADDRESS_KEYS = ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode4", "postcode2",
                "valid_at"]

# Raw image fields each load reads (identifiers are always carried).
LOAD_FIELDS = {
    "birth": ["birth_date"],
    "sex": ["sex"],
    "registration": ["municipality", "registered_date"],
    "settlement": ["mig_country", "mig_date"],
    "death": ["death_date"],
    "address": ADDRESS_RAW,
}


#: A row of these histories is stored already if one of the same person and time is equal in these columns.
STORED_KEYS = {
    "registration": ["municipality", "registered_on"],
    "settlement": ["country", "direction", "settled_on"],
    "death": ["died_on"],
    "address": ADDRESS_KEYS,
}


@dataclass
class FeedImages:
    """The feed's images with decoded time: ``unlinked`` (for rejects); ``linked`` to ordinary
    persons, hash-partitioned by person if they serve a single load, whose windows reuse that exchange; and
    ``heavy``, the linked images of persons with more than ``HEAVY_ROWS`` images (None when there
    are none), which take the range-partitioned path."""

    unlinked: DataFrame
    linked: DataFrame
    heavy: DataFrame | None = None


def _image_flags(loads: Sequence[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    old, new = {}, {}
    if "registration" in loads:
        old["_keep_registration"], new["_keep_registration"] = relevant_image_flags(
            ["municipality", "registered_date"], guard_empty_sides=True)
    if "settlement" in loads:
        old["_keep_settlement"], new["_keep_settlement"] = relevant_image_flags(
            ["mig_country", "mig_date"], guard_empty_sides=True)
    if "death" in loads:
        old["_keep_death"], new["_keep_death"] = relevant_image_flags(["death_date"], guard_empty_sides=False)
    return old, new


def _usable(name: str) -> Column:
    """Cheap row-local test that an image can contribute to load ``name``.

    Evaluated before the link and the shuffle so only useful images move; it
    checks relevance and presence only.  Full date and code validation runs in
    each load after the shuffle (invalid values are rare).
    """
    timed = F.col("notified_at").isNotNull()
    if name == "birth":
        return timed & F.col("birth_date").isNotNull()
    if name == "sex":
        return timed & F.col("sex").isin(*SEX_VALUES)
    if name in ("registration", "settlement", "death"):
        return timed & F.col(f"_keep_{name}")
    return timed & _looked_at(name)


def decoded_images(feed: DataFrame, loads: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The feed's images with the fields and flags that ``loads`` need, their decoded time, and columns to ``keep``."""
    fields = list(dict.fromkeys(f for name in loads for f in LOAD_FIELDS[name]))
    old_flags, new_flags = _image_flags(loads)
    time = {"notified_at": F.col("notified_at")}
    keep = [*HEADER, *keep]
    if "settlement" in loads:
        feed = with_migration(feed)
        keep.append("direction")
    # The message time is decoded once per message, before the images double the rows.  As a field of
    # the images it stays out of filters pushed below them, which would decode it again.
    timed = feed.withColumn("notified_at", decode_message_time("message_time"))
    return unpivot_images(timed, [*ID_COLUMNS, *fields], keep, old_extra=time | old_flags, new_extra=time | new_flags)


def usable_images(images: DataFrame, loads: Sequence[str]) -> DataFrame:
    """Images that some load can use, marked with the loads that can."""
    any_use = F.lit(False)
    for name in loads:
        any_use = any_use | F.col(f"_use_{name}")
    return images.withColumns({f"_use_{name}": _usable(name) for name in loads}).where(any_use)


def prepare_feed_images(feed: DataFrame, crosswalk: DataFrame, loads: Sequence[str] | None = None,
                        heavy_rows: int = HEAVY_ROWS) -> FeedImages:
    """Unpivot, decode and link the feed once for ``loads`` (default: all six).

    Message-level relevance flags are computed on the wide row and carried
    into the images.  Only images some load can use are linked; loads computed
    together share one scan and one link.
    """
    loads = list(loads or FEED_LOADS)
    images = decoded_images(feed, loads)
    # The pair -> person map only needs the identifier columns of the feed.  Counting images per
    # pair there also finds the heavy persons without another pass over the images.
    pairs = unpivot_images(feed, list(ID_COLUMNS), keep=[])
    mapping, heavy_persons = _pair_map(pairs, crosswalk, heavy_rows)
    rows = usable_images(images, loads)
    heavy = None
    if not heavy_persons.isEmpty():
        of_heavy = F.broadcast(heavy_persons)
        heavy_map = cut_lineage(mapping.join(of_heavy, "person_id", "left_semi"))
        mapping = mapping.join(of_heavy, "person_id", "left_anti")
        numbers = heavy_map.select(*ID_COLUMNS).distinct().limit(FEW_PAIRS + 1).collect()
        if len(numbers) <= FEW_PAIRS:
            # Their messages are picked by number before anything is decoded, and the images that are
            # theirs alone stay out of the shuffle of all others.
            theirs = F.lit(False)
            for i in ID_COLUMNS:
                known = sorted({r[i] for r in numbers} - {None})
                for side in ("old", "new"):
                    theirs = theirs | F.coalesce(F.col(f"{side}_{i}").isin(known), F.lit(False))
            only_heavy = null_safe_key_join(heavy_map, mapping, ID_COLUMNS, "left_anti")
            heavy = _link(usable_images(decoded_images(feed.where(theirs), loads), loads), F.broadcast(heavy_map))
            rows = _on_pair(rows, F.broadcast(only_heavy), "left_anti")
        else:
            heavy = _link(rows, heavy_map)
        # Sequencing by range reads its input several times.
        heavy = cut_lineage(heavy)
    linked = _link(rows, mapping)
    return FeedImages(images, linked.repartition("person_id") if len(loads) == 1 else linked, heavy)


def _on_pair(rows: DataFrame, mapping: DataFrame, how: str) -> DataFrame:
    """Join on the identifier pair, null matching null."""
    renamed = mapping.withColumnsRenamed({i: f"_map_{i}" for i in ID_COLUMNS})
    return rows.join(renamed, [rows[i].eqNullSafe(renamed[f"_map_{i}"]) for i in ID_COLUMNS], how)


def _link(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Images with their persons, without the columns that only the link and the rejects need."""
    return _on_pair(rows, mapping, "inner").drop(*[f"_map_{i}" for i in ID_COLUMNS], *ID_COLUMNS, "message_time")


def _pair_map(pairs: DataFrame, crosswalk: DataFrame, heavy_rows: int) -> tuple[DataFrame, DataFrame]:
    """Distinct (admin_no, citizen_no, person_id) and the heavy persons.

    A person is heavy when the images carrying one of their pairs number more
    than ``heavy_rows``.  The heavy table holds at most (images / heavy_rows)
    persons, a bound small enough to broadcast.
    """
    ids = list(ID_COLUMNS)
    counted = pairs.where(F.coalesce(*[F.col(i) for i in ids]).isNotNull()).groupBy(*ids).agg(
        F.count(F.lit(1)).alias("_images"))
    codes = counted.select(*ids, "_images", F.explode(F.array_distinct(F.array_compact(
        F.array(*[F.col(i).cast("long") for i in ids])))).alias("code"))
    # Both the heavy persons and the link read the map; kept once, it spares the link a scan of the feed.
    mapping = cut_lineage(codes.join(crosswalk_codes(crosswalk), "code").select(*ids, "_images", "person_id").distinct())
    heavy = (
        mapping.groupBy("person_id").agg(F.sum("_images").alias("_images"))
        .where(F.col("_images") > heavy_rows).select("person_id")
    )
    return mapping.select(*ids, "person_id"), cut_lineage(heavy)


def _load_images(feed, crosswalk, images: FeedImages | None, name: str) -> FeedImages:
    images = images if images is not None else prepare_feed_images(feed, crosswalk, [name])
    use = F.col(f"_use_{name}")
    heavy = images.heavy.where(use) if images.heavy is not None else None
    return FeedImages(images.unlinked, images.linked.where(use), heavy)


def _typed(images: FeedImages, prepare) -> list[tuple[DataFrame, object]]:
    """The typed linked parts, each with its sequencer."""
    parts = [(prepare(images.linked), HashSequencer())]
    if images.heavy is not None:
        parts.append((prepare(images.heavy), RangeSequencer()))
    return parts


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _valid(df: DataFrame, checks: Sequence[tuple]) -> DataFrame:
    bad = F.lit(False)
    for check in checks:
        bad = bad | F.coalesce(check[2], F.lit(True))
    return df.where(~bad)


# ---------------------------------------------------------------------------
# Birth and sex
# ---------------------------------------------------------------------------

def _per_part(parts, body) -> DataFrame:
    """Run a load's per-person logic on each linked part with its sequencer and union the rows."""
    return _union([body(df, seq) for df, seq in parts])


def number_after_stored(df: DataFrame, order, stored: DataFrame | None, seq) -> DataFrame:
    """Number each person's rows 1, 2, ... in ``order``, after the person's highest stored seq."""
    out = seq.number(df, order, "seq")
    if stored is not None:
        top = stored.groupBy("person_id").agg(F.max("seq").alias("_max_seq"))
        out = out.join(top, "person_id", "left").withColumn(
            "seq", (F.col("seq") + F.coalesce(F.col("_max_seq"), F.lit(0))).cast("long")).drop("_max_seq")
    return out


#: The value that each of these histories keeps.
SINGLE_VALUES = {"birth": "born_on", "sex": "type_id"}


def value_images(name: str, feed: DataFrame, crosswalk: DataFrame, images: FeedImages | None = None
                 ) -> tuple[list[tuple[DataFrame, object]], DataFrame]:
    """Usable images of the birth or sex load per person, each part with its sequencer, and the rejected images."""
    column = SINGLE_VALUES[name]
    images = _load_images(feed, crosswalk, images, name)
    parts = _typed(images, lambda df: df.withColumns(_checked_value(name)))
    usable = [(_valid(df, _checks(name)).select("person_id", *ORDER, column), seq) for df, seq in parts]
    return usable, rejected_values(images.unlinked, [name])


def _load_values(name: str, feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None,
                 images: FeedImages | None) -> LoadResult:
    parts, rejects = value_images(name, feed, crosswalk, images)
    rows = _per_part(parts, lambda df, seq: merge_with_history(df, stored, [SINGLE_VALUES[name]], seq))
    return LoadResult(_finish(rows, name), rejects)


def load_birth(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
               images: FeedImages | None = None) -> LoadResult:
    """Birth-date changes from both images of every message kind."""
    return _load_values("birth", feed, crosswalk, stored, images)


def load_sex(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
             images: FeedImages | None = None) -> LoadResult:
    """Sex changes from both images of every kind; unknown codes are dropped before comparing."""
    return _load_values("sex", feed, crosswalk, stored, images)


# ---------------------------------------------------------------------------
# Registration and settlement: old/new relevance, lag, first per instant
# ---------------------------------------------------------------------------

def _lagged_changes(linked: DataFrame, payload: Sequence[str], seq, carry: Sequence[str] = ()) -> DataFrame:
    """Lag over all linked images, keep the first row per (person, time, image), keep changes,
    then drop rows whose payload is entirely null (they still served as predecessors)."""
    order = [*ORDER, *payload, *carry]
    lagged = seq.lag(linked, [*payload, "notified_at", "image"], order)
    first_at_instant = (
        ~F.col("_has_prev")
        | ~F.col("_prev_notified_at").eqNullSafe(F.col("notified_at"))
        | ~F.col("_prev_image").eqNullSafe(F.col("image"))
    )
    any_value = F.lit(False)
    for f in payload:
        any_value = any_value | F.col(f).isNotNull()
    return lagged.where(first_at_instant & changed_from_previous(payload) & any_value)


def _finish_changes(changes: DataFrame, stored: DataFrame | None, keys: Sequence[str], order: Sequence[str],
                    seq) -> DataFrame:
    if stored is not None:
        changes = anti_join_stored(changes, stored, ["person_id", "notified_at", *keys])
    return number_after_stored(changes, order, stored, seq)


def load_registration(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
                      images: FeedImages | None = None) -> LoadResult:
    """Changes of (municipality, registration date) per person."""
    images = _load_images(feed, crosswalk, images, "registration")
    parts = _typed(images, lambda df: df.where(_looked_at("registration")).withColumns(_checked_value("registration")))
    checks = _checks("registration")
    payload = ["municipality", "registered_on"]

    def body(df, seq):
        changes = _lagged_changes(_valid(df, checks).select("person_id", *ORDER, *payload), payload, seq)
        return _finish_changes(changes, stored, STORED_KEYS["registration"], [*ORDER, *payload], seq)

    return LoadResult(_finish(_per_part(parts, body), "registration"), rejected_values(images.unlinked, ["registration"]))


def migration_columns(prefix: str) -> dict[str, Column]:
    """Settlement country and date of one image side (``old`` or ``new``).

    Country is the immigration country, else the emigration country.  The date
    is the relation (address) date when the country is the emigration country,
    else the settlement date.
    """
    imm, emi = F.col(f"{prefix}_immigration_country"), F.col(f"{prefix}_emigration_country")
    country = F.coalesce(imm, emi)
    date = F.when(country == emi, F.col(f"{prefix}_relation_date")).otherwise(F.col(f"{prefix}_settled_date"))
    return {f"{prefix}_mig_country": country, f"{prefix}_mig_date": date}


def migration_direction() -> Column:
    """Direction of a message, from its new image: 0 emigration, 1 immigration (also when unknown)."""
    new_country = F.coalesce(F.col("new_immigration_country"), F.col("new_emigration_country"))
    return F.when(new_country == F.col("new_emigration_country"), F.lit(0)).otherwise(F.lit(1))


def with_migration(feed: DataFrame) -> DataFrame:
    return feed.withColumns({**migration_columns("old"), **migration_columns("new"),
                             "direction": migration_direction()})


def load_settlement(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
                    images: FeedImages | None = None) -> LoadResult:
    """Changes of (country, settlement date), with the direction of the message."""
    images = _load_images(feed, crosswalk, images, "settlement")
    parts = _typed(images, lambda df: df.where(_looked_at("settlement")).withColumns({
        "country": F.col("mig_country"), **_checked_value("settlement")}))
    checks = _checks("settlement")
    payload = ["country", "settled_on"]

    def body(df, seq):
        changes = _lagged_changes(_valid(df, checks).select("person_id", *ORDER, *payload, "direction"), payload,
                                  seq, carry=["direction"])
        return _finish_changes(changes, stored, STORED_KEYS["settlement"], [*ORDER, *payload, "direction"], seq)

    return LoadResult(_finish(_per_part(parts, body), "settlement"), rejected_values(images.unlinked, ["settlement"]))


# ---------------------------------------------------------------------------
# Death: changes plus retractions by a later addition
# ---------------------------------------------------------------------------

def load_death(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
               images: FeedImages | None = None) -> LoadResult:
    """Changed non-null death dates, and retractions: a kind T message dated after the previous death."""
    images = _load_images(feed, crosswalk, images, "death")
    parts = _typed(images, lambda df: df.where(_looked_at("death")).withColumns(_checked_value("death")))
    checks = _checks("death")
    order = [*ORDER, "died_on", "kind"]

    def body(df, seq):
        lagged = seq.lag(_valid(df, checks).select("person_id", *ORDER, "kind", "died_on"), ["died_on"], order)
        prev = F.col("_prev_died_on")
        changed = F.col("died_on").isNotNull() & (prev.isNull() | (F.col("died_on") != prev))
        retraction = (F.col("kind") == "T") & F.coalesce(F.to_date("notified_at") > F.to_date(prev), F.lit(False))
        return _finish_changes(lagged.where(changed | retraction), stored, STORED_KEYS["death"], order, seq)

    return LoadResult(_finish(_per_part(parts, body), "death"), rejected_values(images.unlinked, ["death"]))


# ---------------------------------------------------------------------------
# Address: every distinct non-empty address per message time
# ---------------------------------------------------------------------------

def load_address(feed: DataFrame, crosswalk: DataFrame, stored: DataFrame | None = None,
                 images: FeedImages | None = None) -> LoadResult:
    """Each distinct non-empty (person, address, valid date, message time); no kind filter, no lag."""
    images = _load_images(feed, crosswalk, images, "address")
    parts = _typed(images, lambda df: df.where(_looked_at("address")).withColumns({
        **_checked_value("address"), "postcode4": postcode4("postcode"), "postcode2": postcode2("postcode")}))
    checks = _checks("address")
    # First row per distinct (person, address, valid date, time), found with a lag inside the
    # person partitioning so that the sequence window after it needs no second shuffle.
    distinct_keys = ["street_code", "house_no", "house_letter", "house_suffix", "country", "postcode",
                     "valid_at", "notified_at"]
    order = [F.col("valid_at").asc_nulls_last(), "notified_at", "image", "message_ref", "street_code", "house_no",
             "house_letter", "house_suffix", "country", "postcode"]

    def body(df, seq):
        rows = _valid(df, checks).select("person_id", "image", "message_ref", *distinct_keys, "postcode4", "postcode2")
        lagged = seq.lag(rows, distinct_keys, [*distinct_keys, "image", "message_ref"])
        new_group = ~F.col("_has_prev")
        for k in distinct_keys:
            new_group = new_group | ~F.col(k).eqNullSafe(F.col(f"_prev_{k}"))
        firsts = lagged.where(new_group).drop(*[f"_prev_{k}" for k in distinct_keys], "_has_prev")
        if stored is not None:
            firsts = anti_join_stored(firsts, stored, ["person_id", "notified_at", *STORED_KEYS["address"]])
        return number_after_stored(firsts, order, stored, seq)

    rows = _per_part(parts, body).withColumns({
        "register_id": F.lit(None).cast("long"), "municipality": F.lit(None).cast("long")})
    return LoadResult(_finish(rows, "address"), rejected_values(images.unlinked, ["address"]))


FEED_LOADS = {
    "birth": load_birth,
    "sex": load_sex,
    "registration": load_registration,
    "settlement": load_settlement,
    "death": load_death,
    "address": load_address,
}

# Columns each load's registered query returns (the stored envelope without bookkeeping).
LOAD_OUTPUT_COLUMNS = {
    "birth": ["person_id", "seq", "born_on", "notified_at", "valid_at"],
    "sex": ["person_id", "seq", "type_id", "notified_at", "valid_at"],
    "registration": ["person_id", "seq", "municipality", "registered_on", "notified_at", "valid_at"],
    "settlement": ["person_id", "seq", "country", "direction", "settled_on", "notified_at", "valid_at"],
    "death": ["person_id", "seq", "died_on", "notified_at", "valid_at"],
    "address": ["person_id", "seq", "register_id", "street_code", "municipality", "country", "house_no",
                "house_letter", "house_suffix", "postcode4", "postcode2", "valid_at", "notified_at"],
}

PAYLOAD_COLUMNS = {name: payload_columns(name) for name in FEED_LOADS}
