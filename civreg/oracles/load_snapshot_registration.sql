-- Home municipality since arrival (0: since birth) per linked person and year; earliest date wins.
WITH rows AS (
    SELECT *, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
           CASE WHEN (CASE WHEN registered_date = 0 THEN birth_date ELSE registered_date END) BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(CASE WHEN registered_date = 0 THEN birth_date ELSE registered_date END AS VARCHAR),
                                  '%Y%m%d') END AS registered_on
    FROM snapshots
), linked AS (
    SELECT c.person_id, r.notified_at, min(r.registered_on) AS registered_on
    FROM rows AS r JOIN crosswalk AS c ON (c.code = r.admin_no OR c.code = r.citizen_no) AND c.person_id IS NOT NULL
    WHERE r.registered_on IS NOT NULL
    GROUP BY c.person_id, r.notified_at
)
SELECT person_id, notified_at, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq,
       CAST(363 AS BIGINT) AS municipality, registered_on, CAST(NULL AS TIMESTAMP) AS valid_at
FROM linked
