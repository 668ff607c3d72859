-- Settlement changes: country and date per image, direction from the new image, then as registration.
WITH base AS (
    SELECT row_number() OVER () AS rid, *,
           coalesce(old_immigration_country, old_emigration_country) AS o_country,
           coalesce(new_immigration_country, new_emigration_country) AS n_country
    FROM change_feed
), feed AS (
    SELECT *,
           CASE WHEN o_country = old_emigration_country THEN old_relation_date ELSE old_settled_date END AS o_date,
           CASE WHEN n_country = new_emigration_country THEN new_relation_date ELSE new_settled_date END AS n_date,
           CASE WHEN n_country = new_emigration_country THEN 0 ELSE 1 END AS direction
    FROM base
), flagged AS (
    SELECT *,
           (kind IN ('W', 'C')
            AND NOT (o_country IS NOT NULL AND n_country IS NOT NULL AND o_date IS NOT NULL AND n_date IS NOT NULL
                     AND o_country = n_country AND o_date = n_date)) AS changed,
           (n_country IS NOT NULL OR n_date IS NOT NULL) AS new_has,
           (o_country IS NOT NULL OR o_date IS NOT NULL) AS old_has
    FROM feed
), images AS (
    SELECT rid, message_ref, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           o_country AS country, o_date AS settled_date, direction
    FROM flagged WHERE changed AND old_has AND new_has
    UNION ALL
    SELECT rid, message_ref, message_time, 1, new_admin_no, new_citizen_no, n_country, n_date, direction
    FROM flagged WHERE kind = 'T' OR (changed AND new_has)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN settled_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(settled_date AS VARCHAR), '%Y%m%d') END AS settled_on
    FROM images
), linked AS (
    SELECT DISTINCT i.rid, i.image, i.message_ref, i.t, i.country, i.settled_on, i.direction, c.person_id
    FROM typed AS i
    JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND (i.settled_date IS NULL OR i.settled_on IS NOT NULL) AND c.person_id IS NOT NULL
), lagged AS (
    SELECT *,
           lag(country) OVER w AS prev_c, lag(settled_on) OVER w AS prev_s,
           lag(t) OVER w AS prev_t, lag(image) OVER w AS prev_i, row_number() OVER w AS rn
    FROM linked
    WINDOW w AS (PARTITION BY person_id
                 ORDER BY t, image, message_ref, country NULLS FIRST, settled_on NULLS FIRST, direction)
), kept AS (
    SELECT * FROM lagged
    WHERE (rn = 1 OR prev_t IS DISTINCT FROM t OR prev_i IS DISTINCT FROM image)
      AND (rn = 1 OR prev_c IS NULL OR prev_s IS NULL OR country <> prev_c OR settled_on <> prev_s)
      AND (country IS NOT NULL OR settled_on IS NOT NULL)
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id
                          ORDER BY t, image, message_ref, country NULLS FIRST, settled_on NULLS FIRST, direction)
           AS seq,
       country, direction, settled_on, t AS notified_at, CAST(NULL AS TIMESTAMP) AS valid_at
FROM kept
