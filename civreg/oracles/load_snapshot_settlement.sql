-- Country of origin (home country when none) and settlement date per linked person and year.
WITH rows AS (
    SELECT *, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
           coalesce(immigration_country, 6030) AS country,
           CASE WHEN (CASE WHEN settled_date = 0 THEN birth_date ELSE settled_date END) BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(CASE WHEN settled_date = 0 THEN birth_date ELSE settled_date END AS VARCHAR),
                                  '%Y%m%d') END AS settled_on
    FROM snapshots
), linked AS (
    SELECT DISTINCT ON (c.person_id, r.notified_at) c.person_id, r.notified_at, r.country, r.settled_on
    FROM rows AS r JOIN crosswalk AS c ON (c.code = r.admin_no OR c.code = r.citizen_no) AND c.person_id IS NOT NULL
    WHERE r.settled_on IS NOT NULL
    ORDER BY c.person_id, r.notified_at, r.country, r.settled_on
)
SELECT person_id, notified_at, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq,
       country, 1 AS direction, settled_on, CAST(NULL AS TIMESTAMP) AS valid_at
FROM linked
