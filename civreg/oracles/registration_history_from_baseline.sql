-- The 2014 snapshot as baseline, then feed registration changes not equal to a baseline row.
WITH base AS (
    SELECT person_id, seq, municipality, registered_on, notified_at
    FROM {{load_snapshot_registration}} AS s
    WHERE notified_at = TIMESTAMP '2014-01-01 00:00:00'
), base_seq AS (
    SELECT person_id, seq AS old_seq, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq,
           municipality, registered_on, notified_at
    FROM base
), feed_rows AS (
    SELECT f.* FROM {{load_registration_history}} AS f
    WHERE NOT EXISTS (
        SELECT 1 FROM base_seq AS b
        WHERE b.person_id = f.person_id AND b.notified_at = f.notified_at
          AND b.municipality IS NOT DISTINCT FROM f.municipality
          AND b.registered_on IS NOT DISTINCT FROM f.registered_on)
), top AS (SELECT person_id, max(seq) AS top FROM base_seq GROUP BY person_id)
SELECT person_id, seq, municipality, registered_on, notified_at, true AS from_baseline FROM base_seq
UNION ALL
SELECT f.person_id,
       coalesce(t.top, 0) + row_number() OVER (PARTITION BY f.person_id ORDER BY f.seq) AS seq,
       f.municipality, f.registered_on, f.notified_at, false
FROM feed_rows AS f LEFT JOIN top AS t USING (person_id)
