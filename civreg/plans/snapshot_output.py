"""Produce a resident snapshot of the home municipality from the histories, in the form in which snapshots are delivered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civreg.functions.addresses import join_postcode
from civreg.functions.codes import ADMIN_NO_TYPE, SEX_CODES
from civreg.functions.timecodes import decode_message_time, ts_literal
from civreg.plans.readers import active_persons, person_state_as_known
from civreg.plans.snapshot_loads import HOME_COUNTRY, HOME_MUNICIPALITY
from civreg.sources import schemas

EMIGRATED = 0


def _date_number(date: Column | str) -> Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def _admin_numbers(crosswalk: DataFrame) -> DataFrame:
    """The administration number under which each person was notified first."""
    first = F.min(F.struct("notified_at", "code")).alias("first")
    return crosswalk.where(F.col("type_id") == ADMIN_NO_TYPE).groupBy("person_id").agg(first).select(
        "person_id", F.col("first.code").alias("admin_no"))


def _citizen_numbers(feed: DataFrame, moment: Column) -> DataFrame:
    """The citizen number that the last message up to a moment gave for each administration number."""
    told = feed.select(F.col("new_admin_no").alias("admin_no"), F.struct(
        decode_message_time("message_time").alias("told_at"), "message_ref", F.col("new_citizen_no").alias("citizen_no")).alias("last"))
    return told.where(F.col("admin_no").isNotNull() & F.col("last.citizen_no").isNotNull() & (F.col("last.told_at") <= moment)).groupBy(
        "admin_no").agg(F.max("last").alias("last")).select("admin_no", "last.citizen_no")


def resident_snapshot(histories: Mapping[str, DataFrame], feed: DataFrame, crosswalk: DataFrame, deletions: DataFrame,
                      year: int = 2017, home_municipality: int = HOME_MUNICIPALITY, home_country: int = HOME_COUNTRY) -> DataFrame:
    """One row per person who lives in the home municipality on 1 January of ``year``, as known then.

    Of the dates, those of registration and settlement are 0 for persons who have been there since birth, and a missing
    start of the address is 0 too.
    """
    at = f"{year}-01-01 00:00:00"
    state = person_state_as_known(histories, at).where(
        (F.col("municipality") == home_municipality) & ~F.col("direction").eqNullSafe(EMIGRATED))
    residents = state.join(active_persons(crosswalk, histories["death"], deletions, at), "person_id", "left_semi").join(
        _admin_numbers(crosswalk), "person_id", "left").join(_citizen_numbers(feed, ts_literal(at)), "admin_no", "left")
    sex = F.create_map(*[F.lit(v) for type_id, code, _ in SEX_CODES for v in (type_id, code)])

    def since(date: str) -> Column:
        return F.when(F.col(date).isNull() | F.col(date).eqNullSafe(F.col("born_on")), 0).otherwise(_date_number(date))

    values = {
        "snapshot_year": F.lit(year), "birth_date": _date_number("born_on"), "sex": F.try_element_at(sex, F.col("sex_type_id")),
        "registered_date": since("registered_on"), "settled_date": since("settled_on"),
        "immigration_country": F.when(F.col("country") != home_country, F.col("country")),
        "postcode": join_postcode("postcode4", "postcode2"),
        "relation_date": F.coalesce(_date_number("address_valid_at"), F.lit(0)),
    }
    return residents.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.SNAPSHOTS])
