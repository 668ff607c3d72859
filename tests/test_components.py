"""Connected components and what builds on them, bad message times, and feeds stored as folders."""

from civreg.functions.timecodes import decode_message_time
from civreg.operators.components import connected_components
from civreg.sources.tables import read_change_feed
from civreg.streaming.feed_stream import read_feed_stream
from tests.helpers import feed_frame, feed_row, ts


def test_chains_stars_loops_and_nulls(spark):
    chain = [(i, i + 1) for i in range(10, 80)]
    edges = spark.createDataFrame(chain + [(1, 5), (1, 6), (1, 5), (3, 3), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 10 for i in range(10, 81)} | {1: 1, 5: 1, 6: 1}
    assert connected_components(edges.where("a < 0"), "a", "b").count() == 0


def test_letters_in_any_part_of_a_message_time_give_null(spark):
    good = "2014010112300000"
    times = [good] + [good[:i] + "x" + good[i + 1:] for i in range(16)]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(decode_message_time("t")).collect()]
    assert got == [ts("2014-01-01 12:30:00")] + [None] * 16


def test_message_times_are_padded_cut_and_checked_against_the_clock(spark):
    wanted = {"20140101": ts("2014-01-01"), "2014010112300099x": ts("2014-01-01 12:30:00.990"), "2014010123596000": None,
              "2014010124000000": None, "2014023112000000": None, "2014-01-01 12:30": None, "": None}
    df = spark.createDataFrame([(t,) for t in wanted], "t string")
    assert {r.t: r.at for r in df.select("t", decode_message_time("t").alias("at")).collect()} == wanted


def test_a_feed_stored_as_a_folder_streams_whole_and_may_have_other_names(spark, tmp_path):
    rows = [feed_row(i, "T", "2014010112300000", new={"admin_no": i}) for i in range(5)]
    feed = feed_frame(spark, rows).repartition(3)
    feed.write.parquet(str(tmp_path / "change_feed.parquet"))
    query = read_feed_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("feed_rows").trigger(
        availableNow=True).option("checkpointLocation", str(tmp_path / "progress")).start()
    query.awaitTermination(60)
    assert spark.table("feed_rows").count() == 5
    feed.withColumnRenamed("message_ref", "ref").write.parquet(str(tmp_path / "renamed"))
    renamed = read_change_feed(spark, str(tmp_path / "renamed"), rename={"ref": "message_ref"})
    assert sorted(r.message_ref for r in renamed.collect()) == list(range(5))
