"""Population statistics and feed monitoring.

Counts are grouped aggregates; approximate figures use Spark's HyperLogLog++
(``approx_count_distinct``) and Greenwald-Khanna (``percentile_approx``)
sketches, which merge partial results map-side and never hold a group's
values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civreg.functions.timecodes import decode_message_time, ts_literal, whole_days_between
from civreg.operators.history import state_as_known
from civreg.operators.linking import link_by_any_identifier
from civreg.operators.scan import running_max_before
from civreg.plans.readers import DEFAULT_AT, migration_moves, municipal_moves, registration_as_known
from civreg.sources.schemas import FEED_COLUMNS
from civreg.sources.storage import cut_lineage

AGE_BAND_WIDTH = 5
OLDEST_BAND = 95
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
EXACT_DISTINCT_LIMIT = 1000


def population_by_municipality_as_of(active: DataFrame, registrations: DataFrame, at=DEFAULT_AT) -> DataFrame:
    """Living, non-deleted persons per municipality of registration as known at ``at``."""
    known = registration_as_known(registrations, at).select("person_id", "municipality")
    return active.join(known, "person_id", "left").groupBy("municipality").agg(
        F.count_distinct("person_id").alias("persons"))


def completed_years(born: Column, at: Column) -> Column:
    """Whole years from ``born`` to ``at`` (birthday not yet reached this year does not count)."""
    before_birthday = (F.month(at) < F.month(born)) | (
        (F.month(at) == F.month(born)) & (F.dayofmonth(at) < F.dayofmonth(born)))
    return F.year(at) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_sex_pyramid_as_of(active: DataFrame, births: DataFrame, sexes: DataFrame, at=DEFAULT_AT) -> DataFrame:
    """Active persons by five-year age band and sex as known at ``at``."""
    born = state_as_known(births, at, ["born_on"], extra=()).select("person_id", "born_on")
    sex = state_as_known(sexes, at, ["type_id"], extra=()).select("person_id", F.col("type_id").alias("sex_type_id"))
    at_col = ts_literal(at)
    age = completed_years(F.col("born_on"), at_col)
    band = F.when(F.col("born_on").isNull() | (F.col("born_on") > at_col), F.lit(None)).otherwise(
        F.least(F.floor(age / AGE_BAND_WIDTH) * AGE_BAND_WIDTH, F.lit(OLDEST_BAND)))
    rows = active.join(born, "person_id", "left").join(sex, "person_id", "left")
    return rows.groupBy(band.cast("int").alias("age_band"), "sex_type_id").agg(
        F.count_distinct("person_id").alias("persons"))


def vital_events_per_year(births: DataFrame, deaths: DataFrame) -> DataFrame:
    """Births and deaths per calendar year, from each person's final birth and death dates."""
    final_birth = state_as_known(births, "9999-12-31 00:00:00", ["born_on"], extra=())
    final_death = state_as_known(deaths, "9999-12-31 00:00:00", ["died_on"], extra=())
    b = final_birth.where(F.col("born_on").isNotNull()).groupBy(F.year("born_on").alias("year")).agg(
        F.count(F.lit(1)).alias("births"))
    d = final_death.where(F.col("died_on").isNotNull()).groupBy(F.year("died_on").alias("year")).agg(
        F.count(F.lit(1)).alias("deaths"))
    return b.join(d, "year", "full_outer").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("births", F.lit(0)).cast("long").alias("births"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"))


def moves_per_municipality_per_year(registrations: DataFrame) -> DataFrame:
    """Moves into and out of each municipality per calendar year of the move date."""
    moves = municipal_moves(registrations).where(F.col("moved_on").isNotNull())
    sides = moves.select(
        F.year("moved_on").alias("year"),
        F.explode(F.array(
            F.struct(F.col("to_municipality").alias("municipality"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("from_municipality").alias("municipality"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("_s"),
    )
    return sides.groupBy(F.col("_s.municipality").alias("municipality"), F.col("year").cast("int").alias("year")).agg(
        F.sum("_s.i").cast("long").alias("moves_in"), F.sum("_s.o").cast("long").alias("moves_out"))


def migration_balance_per_year(settlements: DataFrame) -> DataFrame:
    """Immigrations, emigrations and net balance per calendar year and country."""
    moves = migration_moves(settlements).where(F.col("settled_on").isNotNull() & F.col("country").isNotNull())
    return moves.groupBy(F.year("settled_on").cast("int").alias("year"), "country").agg(
        F.count(F.when(F.col("direction") == 1, 1)).alias("immigrations"),
        F.count(F.when(F.col("direction") == 0, 1)).alias("emigrations"),
    ).withColumn("balance", F.col("immigrations") - F.col("emigrations"))


def approx_population_by_municipality(feed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Estimated distinct persons reported per (message year, municipality), by HyperLogLog++."""
    rows = feed.where(F.col("kind").isin("T", "W", "C") & F.col("new_municipality").isNotNull()).select(
        F.col("new_admin_no").alias("admin_no"), F.col("new_citizen_no").alias("citizen_no"),
        F.col("new_municipality").alias("municipality"),
        decode_message_time("message_time").alias("notified_at"),
    ).where(F.col("notified_at").isNotNull())
    linked = link_by_any_identifier(rows, crosswalk)
    return linked.groupBy(F.year("notified_at").cast("int").alias("year"), "municipality").agg(
        F.approx_count_distinct("person_id", DISTINCT_RSD).cast("long").alias("persons"))


def notification_delay_quantiles(histories: dict[str, DataFrame]) -> DataFrame:
    """Delay quantiles (days from the payload date to notification) per history and notification year."""
    dates = {"registration": "registered_on", "settlement": "settled_on", "death": "died_on"}
    parts = []
    for name, col in dates.items():
        h = histories[name].where(F.col(col).isNotNull())
        parts.append(h.select(F.lit(name).alias("history"), F.year("notified_at").cast("int").alias("year"),
                              whole_days_between(col, "notified_at").alias("delay")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("history", "year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "history", "year", "rows",
        F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
        F.col("_q")[2].cast("double").alias("p99_days"),
    )


def approx_feed_profile(feed: DataFrame) -> DataFrame:
    """Exact non-null count and estimated distinct count of every feed column.

    The feed is unpivoted into (column, value-as-text) pairs, so one grouped
    aggregation holds one HyperLogLog++ sketch per column (instead of 37
    sketches in a single aggregation buffer) and merges them map-side.
    Columns whose estimate is small are then counted exactly: their pairs are
    semi-joined to that short list of column names and deduplicated, which
    stays small because those columns have few values.
    """
    cols = list(FEED_COLUMNS)
    pairs = feed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_v")).select("_v.*")
    sketched = pairs.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.approx_count_distinct("value", DISTINCT_RSD).alias("approx"),
    ).transform(cut_lineage)
    small = sketched.where(F.col("approx") <= EXACT_DISTINCT_LIMIT).select("column_name")
    exact = (
        pairs.where(F.col("value").isNotNull()).join(F.broadcast(small), "column_name", "left_semi").distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("exact"))
    )
    names = sketched.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    joined = names.join(F.broadcast(sketched), "column_name", "left").join(exact, "column_name", "left")
    distinct = F.coalesce(F.col("exact"), F.when(F.col("approx") > EXACT_DISTINCT_LIMIT, F.col("approx")), F.lit(0))
    return joined.select("column_name", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                         distinct.cast("long").alias("distinct_values"))


def late_message_report(feed: DataFrame) -> DataFrame:
    """Per month of the message time: messages, how many arrived after newer ones, and how late."""
    msgs = feed.select("message_ref", decode_message_time("message_time").alias("t")).where(
        F.col("t").isNotNull()).distinct()
    scanned = running_max_before(msgs, "message_ref", "t", "_newest_before")
    late = F.greatest(F.coalesce(whole_days_between("t", "_newest_before"), F.lit(0)), F.lit(0))
    rows = scanned.select(F.trunc(F.to_date("t"), "month").alias("month"), late.alias("late"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("late") > 1, 1)).alias("late_1d"),
        F.count(F.when(F.col("late") > 30, 1)).alias("late_30d"),
        F.max("late").cast("long").alias("max_late_days"),
    )


def feed_volume_by_day(feed: DataFrame) -> DataFrame:
    """Distinct messages per message day and kind."""
    rows = feed.select("message_ref", "kind", F.to_date(decode_message_time("message_time")).alias("day")).where(
        F.col("day").isNotNull())
    return rows.groupBy("day", "kind").agg(F.count_distinct("message_ref").alias("messages"))
