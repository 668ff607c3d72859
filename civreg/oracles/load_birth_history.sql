-- Birth-date changes per person over both images of every message.
WITH feed AS (
    SELECT row_number() OVER () AS rid, * FROM change_feed
), images AS (
    SELECT rid, message_ref, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_birth_date AS birth_date FROM feed
    UNION ALL
    SELECT rid, message_ref, message_time, 1, new_admin_no, new_citizen_no, new_birth_date FROM feed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN birth_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d') END AS born_on
    FROM images
), linked AS (
    SELECT DISTINCT i.rid, i.image, i.message_ref, i.t, i.born_on, c.person_id
    FROM typed AS i
    JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND i.born_on IS NOT NULL AND c.person_id IS NOT NULL
), lagged AS (
    SELECT *, lag(born_on) OVER w AS prev, row_number() OVER w AS rn
    FROM linked
    WINDOW w AS (PARTITION BY person_id ORDER BY t, image, message_ref, born_on)
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY t, image, message_ref, born_on) AS seq,
       born_on, t AS notified_at, CAST(NULL AS TIMESTAMP) AS valid_at
FROM lagged
WHERE rn = 1 OR born_on <> prev
