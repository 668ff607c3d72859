-- The later half of the feed (from the median message_ref) merged into the birth history of the earlier half.
WITH ranked AS (
    SELECT message_ref, row_number() OVER (ORDER BY message_ref) AS rk, count(*) OVER () AS n FROM change_feed
), split AS (SELECT message_ref AS m FROM ranked WHERE rk = n // 2 + 1),
feed AS (SELECT row_number() OVER () AS rid, f.*, f.message_ref < (SELECT m FROM split) AS early FROM change_feed AS f),
images AS (
    SELECT rid, early, message_ref, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_birth_date AS birth_date FROM feed
    UNION ALL
    SELECT rid, early, message_ref, message_time, 1, new_admin_no, new_citizen_no, new_birth_date FROM feed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN birth_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d') END AS born_on
    FROM images
), linked AS (
    SELECT DISTINCT i.rid, i.early, i.image, i.message_ref, i.t, i.born_on, c.person_id
    FROM typed AS i JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND i.born_on IS NOT NULL AND c.person_id IS NOT NULL
), early_lagged AS (
    SELECT *, lag(born_on) OVER w AS prev, row_number() OVER w AS rn
    FROM linked WHERE early
    WINDOW w AS (PARTITION BY person_id ORDER BY t, image, message_ref, born_on)
), stored AS (
    SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY t, image, message_ref, born_on) AS seq,
           born_on, t AS notified_at
    FROM early_lagged WHERE rn = 1 OR born_on <> prev
), batch AS (SELECT * FROM linked WHERE NOT early),
interleaved AS (
    SELECT person_id, t, CASE WHEN image = 0 THEN 0 ELSE 2 END AS origin, message_ref AS tie, born_on, true AS is_batch
    FROM batch
    UNION ALL
    SELECT s.person_id, s.notified_at, 1, s.seq, s.born_on, false
    FROM stored AS s
    WHERE NOT EXISTS (SELECT 1 FROM batch AS b
                      WHERE b.person_id = s.person_id AND b.t = s.notified_at AND b.born_on = s.born_on)
), lagged AS (
    SELECT *, lag(born_on) OVER w AS prev, row_number() OVER w AS rn
    FROM interleaved
    WINDOW w AS (PARTITION BY person_id ORDER BY t, origin, tie, born_on)
), kept AS (
    SELECT l.* FROM lagged AS l
    WHERE l.is_batch AND (l.rn = 1 OR l.born_on <> l.prev)
      AND NOT EXISTS (SELECT 1 FROM stored AS s
                      WHERE s.person_id = l.person_id AND s.notified_at = l.t AND s.born_on = l.born_on)
), top AS (SELECT person_id, max(seq) AS top FROM stored GROUP BY person_id)
SELECT k.person_id,
       coalesce(top.top, 0) + row_number() OVER (PARTITION BY k.person_id ORDER BY k.t, k.origin, k.tie, k.born_on) AS seq,
       k.born_on, k.t AS notified_at
FROM kept AS k LEFT JOIN top USING (person_id)
