"""Find messages that contradict the one before: a sign that a message got lost or came out of order.

Each message repeats the person's state before the change.  That should be what
their last message said, which is found under the admin number given there.
Messages that give a number and messages that ask for it are put in one order,
so none are paired.  Each day of a number is ordered on its own, and starts with
what the days before it left, so a number with very many messages is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.functions.timecodes import decode_message_time
from civreg.sources import schemas

COMPARED = [name for name in schemas.IMAGE_FIELD_NAMES if name != "admin_no"]


def _plain(value: Column) -> Column:
    return F.lower(F.replace(value, F.lit(" "), F.lit("")))


def _values(side: str) -> Column:
    return F.array(*[F.col(f"{side}_{name}").cast("string") for name in COMPARED])


def feed_continuity_breaks(feed: DataFrame) -> DataFrame:
    """One row per old value that differs from the new value of the message before.

    Messages without a valid time are left out.  Text is compared without case
    and blanks.  A missing old value contradicts nothing.  Of several messages
    at the same place, one that agrees is enough.
    """
    def image(side: str, values: Column) -> Column:
        return F.struct("at", F.col(f"{side}_admin_no").alias("admin_no"), F.lit(side == "new").alias("gives"), values.alias("values"))

    images = feed.withColumn("at", decode_message_time("message_time")).select("message_ref", F.inline(F.array(
        image("old", _values("old")), image("new", F.transform(_values("new"), _plain)))))
    # One row per place, with all that is asked and given there.  Every use of the places reads the same shuffle.
    places = (
        images.withColumn("day", F.to_date("at")).where("admin_no IS NOT NULL AND day IS NOT NULL")
        .repartition("admin_no", "day").groupBy("admin_no", "day", "at", "message_ref")
        .agg(F.collect_set(F.when(~F.col("gives"), F.col("values"))).alias("asked"),
             F.collect_set(F.when(F.col("gives"), F.col("values"))).alias("new"))
        .withColumn("said", F.when(F.size("new") > 0, F.struct("message_ref", "new"))).drop("new")
    )
    # A message that asks doesn't see what is given at its own place.
    in_day = Window.partitionBy("admin_no", "day").orderBy("at", "message_ref").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("admin_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = places.groupBy("admin_no", "day").agg(
        F.max_by("said", F.when(F.col("said").isNotNull(), F.struct("at", "message_ref"))).alias("said")).select(
        "admin_no", "day", F.last("said", ignorenulls=True).over(earlier_days).alias("carried"))
    compared = (
        places.withColumn("last_said", F.last("said", ignorenulls=True).over(in_day)).where(F.size("asked") > 0)
        .join(carried, ["admin_no", "day"]).withColumn("before", F.coalesce("last_said", "carried")).where("before IS NOT NULL")
        .select("admin_no", "message_ref", "before", F.explode("asked").alias("old"))
        .select("admin_no", "message_ref", "before", F.posexplode("old").alias("field", "old_value"))
    )
    agrees = F.exists("before.new", lambda new: F.coalesce(F.get(new, F.col("field")) == _plain(F.col("old_value")), F.lit(False)))
    return compared.where(F.col("old_value").isNotNull() & ~agrees).select(
        "admin_no", "message_ref", F.col("before.message_ref").alias("previous_ref"),
        F.get(F.array(*map(F.lit, COMPARED)), F.col("field")).alias("column_name"), "old_value").distinct()
