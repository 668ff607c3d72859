-- One sex per linked person and snapshot year; the lowest type id wins.
WITH rows AS (
    SELECT *, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
           CASE sex WHEN 'M' THEN 1 WHEN 'V' THEN 2 WHEN 'O' THEN 3 END AS type_id
    FROM snapshots
), linked AS (
    SELECT c.person_id, r.notified_at, min(r.type_id) AS type_id
    FROM rows AS r JOIN crosswalk AS c ON (c.code = r.admin_no OR c.code = r.citizen_no) AND c.person_id IS NOT NULL
    WHERE r.type_id IS NOT NULL
    GROUP BY c.person_id, r.notified_at
)
SELECT person_id, notified_at, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq, type_id,
       CAST(NULL AS TIMESTAMP) AS valid_at
FROM linked
