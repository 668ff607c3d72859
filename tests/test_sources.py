"""Feed readers: a CSV delivery with its own header spelling reads to the declared schema."""

from __future__ import annotations

import tempfile

from civreg.sources import schemas
from civreg.sources.tables import RegisterTables, read_change_feed
from conftest import assert_same_rows, folder, rows_of_spark


def test_csv_feed_with_renamed_headers_reads_like_parquet(spark):
    feed = RegisterTables(spark, folder("odd")).change_feed
    # Made-up delivery header spellings, with blanks, for three of the columns.
    delivered = {"message_time": "Tijdstip bericht", "new_emigration_country": "N_land van emigratie",
                 "new_house_suffix": "N_huisnummer toevoeging"}
    out = tempfile.mkdtemp(prefix="civreg-csv-")
    feed.withColumnsRenamed(delivered).coalesce(1).write.mode("overwrite").option("header", "true").csv(out)
    back = read_change_feed(spark, out, fmt="csv", rename={v: k for k, v in delivered.items()})
    assert back.schema == schemas.CHANGE_FEED
    norm = [c for c in schemas.FEED_COLUMNS if c not in ("new_house_suffix", "old_house_suffix",
                                                         "new_house_letter", "old_house_letter")]
    assert_same_rows(rows_of_spark(back, norm), rows_of_spark(feed, norm))
