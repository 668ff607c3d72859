-- Instants where an old-image address row is sequenced after a row that only the new image gave.
WITH feed AS (SELECT * FROM change_feed),
images AS (
    SELECT message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_street_code AS street_code, old_house_no AS house_no, old_house_letter AS house_letter,
           old_house_suffix AS house_suffix, old_country AS country, old_postcode AS postcode,
           old_relation_date AS relation_date FROM feed
    UNION ALL
    SELECT message_time, 1, new_admin_no, new_citizen_no, new_street_code, new_house_no, new_house_letter,
           new_house_suffix, new_country, new_postcode, new_relation_date FROM feed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END AS postcode4,
           substr(postcode, 5, 2) AS postcode2,
           CASE WHEN relation_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(relation_date AS VARCHAR), '%Y%m%d') END AS valid_at
    FROM images
), sides AS (
    SELECT c.person_id, i.t, i.street_code, i.house_no, i.house_letter, i.house_suffix, i.country, i.postcode4,
           i.postcode2, i.valid_at, bool_or(i.image = 0) AS from_old, bool_or(i.image = 1) AS from_new
    FROM typed AS i JOIN crosswalk AS c ON c.person_id IS NOT NULL AND (c.code = i.admin_no OR c.code = i.citizen_no)
    WHERE i.t IS NOT NULL AND (i.relation_date IS NULL OR i.valid_at IS NOT NULL)
      AND (i.postcode IS NULL OR i.postcode4 IS NOT NULL)
    GROUP BY ALL
), tagged AS (
    SELECT h.person_id, h.notified_at, h.seq, s.from_old, s.from_new
    FROM {{load_address_history}} AS h
    JOIN sides AS s
      ON h.person_id = s.person_id AND h.notified_at = s.t
     AND h.street_code IS NOT DISTINCT FROM s.street_code AND h.house_no IS NOT DISTINCT FROM s.house_no
     AND h.house_letter IS NOT DISTINCT FROM s.house_letter AND h.house_suffix IS NOT DISTINCT FROM s.house_suffix
     AND h.country IS NOT DISTINCT FROM s.country AND h.postcode4 IS NOT DISTINCT FROM s.postcode4
     AND h.postcode2 IS NOT DISTINCT FROM s.postcode2 AND h.valid_at IS NOT DISTINCT FROM s.valid_at
)
SELECT * FROM (
    SELECT person_id, notified_at, max(seq) FILTER (WHERE from_old) AS old_seq,
           min(seq) FILTER (WHERE from_new AND NOT from_old) AS new_seq
    FROM tagged GROUP BY person_id, notified_at
) WHERE old_seq > new_seq
