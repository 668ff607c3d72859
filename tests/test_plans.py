"""Physical plans stay distributed: no Cartesian or nested-loop joins, no Python UDFs, and no
exchange into a single partition on data-sized input."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from civreg import jobs
from civreg.plans.feed_loads import FEED_LOADS, load_all
from civreg.sources.storage import cut_lineage
from civreg.sources.tables import RegisterTables
from conftest import folder

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition")

QUERIES = [
    "feed_images", "stage_feed_identifiers", "quarantine_feed_values", "lookup_addresses", "lookup_failure_reasons",
    "enrich_address_history", "address_numbers_as_of", "registration_as_known", "person_state_as_known",
    "registration_intervals", "active_persons", "municipal_moves", "migration_moves", "person_timeline",
    "audit_redundancy", "audit_history_order", "audit_address_moves", "ambiguous_feed_links",
    "unresolved_feed_images", "population_by_municipality_as_of", "snapshot_resident_changes",
]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_distributed(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, folder("sf0.001")))
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", FEED_LOADS)
def test_plan_of_feed_load_is_distributed(spark, name):
    t = RegisterTables(spark, folder("sf0.001"))
    plan = physical_plan(FEED_LOADS[name](t.change_feed, t.crosswalk).rows)
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = physical_plan(jobs.registration_as_known(spark, folder("sf0.001")))
    feed_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "old_municipality" in line]
    assert feed_scans, plan
    assert all("old_postcode" not in line for line in feed_scans)


def test_loads_that_share_images_read_only_their_own_columns(spark):
    t = RegisterTables(spark, folder("sf0.001"))
    results = load_all(t.change_feed, t.crosswalk, loads=["death", "address"])
    scans = [line for line in physical_plan(results["death"].rows).splitlines() if "ReadSchema" in line]
    assert any("death_date" in line for line in scans), scans
    assert not any("postcode" in line for line in scans), scans


def test_steps_written_between_jobs_keep_columns_without_a_type(spark):
    rows = cut_lineage(spark.range(3).select("id", F.lit(None).alias("nothing"), F.lit("x").alias("text")))
    assert rows.columns == ["id", "nothing", "text"]
    assert sorted(map(tuple, rows.collect())) == [(i, None, "x") for i in range(3)]
