-- Every distinct non-empty address per person and message time.
WITH feed AS (
    SELECT row_number() OVER () AS rid, * FROM change_feed
), images AS (
    SELECT rid, message_ref, message_time, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no,
           old_street_code AS street_code, old_house_no AS house_no, old_house_letter AS house_letter,
           old_house_suffix AS house_suffix, old_country AS country, old_postcode AS postcode,
           old_relation_date AS relation_date
    FROM feed
    UNION ALL
    SELECT rid, message_ref, message_time, 1, new_admin_no, new_citizen_no, new_street_code, new_house_no,
           new_house_letter, new_house_suffix, new_country, new_postcode, new_relation_date
    FROM feed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t,
           CASE WHEN relation_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(relation_date AS VARCHAR), '%Y%m%d') END AS valid_at,
           CASE WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END
               AS postcode4,
           substr(postcode, 5, 2) AS postcode2
    FROM images
    WHERE street_code IS NOT NULL OR house_no IS NOT NULL OR house_letter IS NOT NULL OR house_suffix IS NOT NULL
       OR country IS NOT NULL OR postcode IS NOT NULL
), linked AS (
    SELECT DISTINCT i.rid, i.image, i.message_ref, i.t, i.street_code, i.house_no, i.house_letter, i.house_suffix,
           i.country, i.postcode, i.postcode4, i.postcode2, i.valid_at, c.person_id
    FROM typed AS i
    JOIN crosswalk AS c ON c.code = i.admin_no OR c.code = i.citizen_no
    WHERE i.t IS NOT NULL AND (i.relation_date IS NULL OR i.valid_at IS NOT NULL)
      AND (i.postcode IS NULL OR i.postcode4 IS NOT NULL) AND c.person_id IS NOT NULL
), firsts AS (
    SELECT DISTINCT ON (person_id, street_code, house_no, house_letter, house_suffix, country, postcode, valid_at, t)
           *
    FROM linked
    ORDER BY person_id, street_code, house_no, house_letter, house_suffix, country, postcode, valid_at, t,
             image, message_ref
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id
                          ORDER BY valid_at NULLS LAST, t, image, message_ref, street_code NULLS FIRST,
                                   house_no NULLS FIRST, house_letter NULLS FIRST, house_suffix NULLS FIRST,
                                   country NULLS FIRST, postcode NULLS FIRST) AS seq,
       CAST(NULL AS BIGINT) AS register_id, street_code, CAST(NULL AS BIGINT) AS municipality, country, house_no,
       house_letter, house_suffix, postcode4, postcode2, valid_at, t AS notified_at
FROM firsts
