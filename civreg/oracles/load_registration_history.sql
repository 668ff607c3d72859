-- Municipal registration changes: relevant images, lag over them, first per instant, change test.
WITH feed AS (
    SELECT row_number() OVER () AS rid, *,
           (kind IN ('W', 'C')
            AND NOT (old_municipality IS NOT NULL AND new_municipality IS NOT NULL
                     AND old_registered_date IS NOT NULL AND new_registered_date IS NOT NULL
                     AND old_municipality = new_municipality AND old_registered_date = new_registered_date))
               AS changed,
           (new_municipality IS NOT NULL OR new_registered_date IS NOT NULL) AS new_has,
           (old_municipality IS NOT NULL OR old_registered_date IS NOT NULL) AS old_has
    FROM change_feed
), images AS (
    SELECT rid, message_ref, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_municipality AS municipality, old_registered_date AS registered_date
    FROM feed WHERE changed AND old_has AND new_has
    UNION ALL
    SELECT rid, message_ref, message_time, 1, new_admin_no, new_citizen_no, new_municipality, new_registered_date
    FROM feed WHERE kind = 'T' OR (changed AND new_has)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN registered_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(registered_date AS VARCHAR), '%Y%m%d') END AS registered_on
    FROM images
), linked AS (
    SELECT DISTINCT i.rid, i.image, i.message_ref, i.t, i.municipality, i.registered_on, c.person_id
    FROM typed AS i
    JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND (i.registered_date IS NULL OR i.registered_on IS NOT NULL)
      AND c.person_id IS NOT NULL
), lagged AS (
    SELECT *,
           lag(municipality) OVER w AS prev_m, lag(registered_on) OVER w AS prev_r,
           lag(t) OVER w AS prev_t, lag(image) OVER w AS prev_i, row_number() OVER w AS rn
    FROM linked
    WINDOW w AS (PARTITION BY person_id ORDER BY t, image, message_ref, municipality NULLS FIRST, registered_on NULLS FIRST)
), kept AS (
    SELECT * FROM lagged
    WHERE (rn = 1 OR prev_t IS DISTINCT FROM t OR prev_i IS DISTINCT FROM image)
      AND (rn = 1 OR prev_m IS NULL OR prev_r IS NULL OR municipality <> prev_m OR registered_on <> prev_r)
      AND (municipality IS NOT NULL OR registered_on IS NOT NULL)
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY t, image, message_ref, municipality NULLS FIRST, registered_on NULLS FIRST) AS seq,
       municipality, registered_on, t AS notified_at, CAST(NULL AS TIMESTAMP) AS valid_at
FROM kept
