-- Death changes and retractions by a later addition.
WITH feed AS (
    SELECT row_number() OVER () AS rid, *,
           (kind IN ('W', 'C') AND NOT (old_death_date IS NOT NULL AND new_death_date IS NOT NULL
                                        AND old_death_date = new_death_date)) AS changed
    FROM change_feed
), images AS (
    SELECT rid, message_ref, kind, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_death_date AS death_date
    FROM feed WHERE changed
    UNION ALL
    SELECT rid, message_ref, kind, message_time, 1, new_admin_no, new_citizen_no, new_death_date
    FROM feed WHERE kind = 'T' OR changed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN death_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d') END AS died_on
    FROM images
), linked AS (
    SELECT DISTINCT i.rid, i.image, i.kind, i.message_ref, i.t, i.died_on, c.person_id
    FROM typed AS i
    JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND (i.death_date IS NULL OR i.died_on IS NOT NULL) AND c.person_id IS NOT NULL
), lagged AS (
    SELECT *, lag(died_on) OVER w AS prev
    FROM linked
    WINDOW w AS (PARTITION BY person_id ORDER BY t, image, message_ref, died_on NULLS FIRST, kind)
), kept AS (
    SELECT * FROM lagged
    WHERE (died_on IS NOT NULL AND (prev IS NULL OR died_on <> prev))
       OR (kind = 'T' AND CAST(t AS DATE) > CAST(prev AS DATE))
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY t, image, message_ref, died_on NULLS FIRST, kind) AS seq,
       died_on, t AS notified_at, CAST(NULL AS TIMESTAMP) AS valid_at
FROM kept
