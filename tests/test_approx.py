"""Approximate queries stay within their stated error of the exact values."""

from __future__ import annotations

from collections import defaultdict

from civreg import jobs
from conftest import duck, folder

DECODE = """CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
             THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END"""


def test_population_estimate_within_error(spark):
    path = folder("sf0.01")
    got = {(r.year, r.municipality): r.persons for r in jobs.approx_population_by_municipality(spark, path).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(path).execute(f"""
        WITH m AS (SELECT *, {DECODE} AS t FROM change_feed WHERE kind IN ('T', 'W', 'C') AND new_municipality IS NOT NULL)
        SELECT CAST(year(t) AS INTEGER), new_municipality, count(DISTINCT c.person_id)
        FROM m JOIN crosswalk AS c ON c.person_id IS NOT NULL AND (c.code = m.new_admin_no OR c.code = m.new_citizen_no)
        WHERE t IS NOT NULL GROUP BY ALL""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_feed_profile_exact_counts_and_bounded_estimates(spark):
    path = folder("sf0.01")
    got = {r.column_name: (r.non_null, r.distinct_values) for r in jobs.approx_feed_profile(spark, path).collect()}
    con = duck(path)
    cols = [c for (c,) in con.execute("SELECT column_name FROM (DESCRIBE change_feed)").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        non_null, distinct = con.execute(f'SELECT count("{c}"), count(DISTINCT "{c}") FROM change_feed').fetchone()
        assert got[c][0] == non_null, c
        if distinct <= 100:
            assert got[c][1] == distinct, c
        else:
            assert abs(got[c][1] - distinct) <= 0.05 * distinct, c


def test_delay_quantiles_within_rank_error(spark):
    path = folder("sf0.01")
    from civreg.plans.feed_loads import load_all
    from civreg.sources.tables import RegisterTables

    t = RegisterTables(spark, path)
    hist = {n: r.rows for n, r in load_all(t.change_feed, t.crosswalk, loads=["registration", "settlement",
                                                                                "death"]).items()}
    dates = {"registration": "registered_on", "settlement": "settled_on", "death": "died_on"}
    delays = defaultdict(list)
    for name, col in dates.items():
        for r in hist[name].where(f"{col} IS NOT NULL").select(col, "notified_at").collect():
            d = (r["notified_at"] - r[col]).days if r["notified_at"] >= r[col] else -((r[col] - r["notified_at"]).days)
            delays[(name, r["notified_at"].year)].append(d)
    rows = jobs.notification_delay_quantiles(spark, path).collect()
    assert {(r.history, r.year) for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[(r.history, r.year)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (r.history, r.year, q)
