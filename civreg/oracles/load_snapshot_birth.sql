-- One birth date per linked person and snapshot year; the earliest wins.
WITH rows AS (
    SELECT *, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
           CASE WHEN birth_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d') END AS born_on
    FROM snapshots
), linked AS (
    SELECT c.person_id, r.notified_at, min(r.born_on) AS born_on
    FROM rows AS r JOIN crosswalk AS c ON (c.code = r.admin_no OR c.code = r.citizen_no) AND c.person_id IS NOT NULL
    WHERE r.born_on IS NOT NULL
    GROUP BY c.person_id, r.notified_at
)
SELECT person_id, notified_at, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq, born_on,
       CAST(NULL AS TIMESTAMP) AS valid_at
FROM linked
