-- One address per linked person and year; the lowest address (nulls last) wins; empty addresses stay.
WITH rows AS (
    SELECT *, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
           CASE WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END AS postcode4,
           substr(postcode, 5, 2) AS postcode2,
           CASE WHEN relation_date = 0 THEN NULL
                WHEN relation_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(relation_date AS VARCHAR), '%Y%m%d') END AS valid_at,
           (relation_date IS NOT NULL AND relation_date <> 0
            AND (relation_date NOT BETWEEN 10000101 AND 99991231
                 OR try_strptime(CAST(relation_date AS VARCHAR), '%Y%m%d') IS NULL)) AS bad_date
    FROM snapshots
), linked AS (
    SELECT DISTINCT ON (c.person_id, r.notified_at)
           c.person_id, r.notified_at, r.street_code, r.house_no, r.house_letter, r.house_suffix,
           r.postcode4, r.postcode2, r.valid_at
    FROM rows AS r JOIN crosswalk AS c ON (c.code = r.admin_no OR c.code = r.citizen_no) AND c.person_id IS NOT NULL
    WHERE NOT r.bad_date AND (r.postcode IS NULL OR r.postcode4 IS NOT NULL)
    ORDER BY c.person_id, r.notified_at, r.street_code NULLS LAST, r.house_no NULLS LAST, r.postcode4 NULLS LAST,
             r.postcode2 NULLS LAST, r.house_letter NULLS LAST, r.house_suffix NULLS LAST, r.valid_at NULLS LAST
)
SELECT person_id, notified_at, row_number() OVER (PARTITION BY person_id ORDER BY notified_at) AS seq,
       street_code, house_no, house_letter, house_suffix, CAST(NULL AS BIGINT) AS country, postcode4, postcode2, valid_at
FROM linked
