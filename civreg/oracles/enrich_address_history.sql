-- Each feed-built address-history row looked up in the register as of its own validity date.
WITH hist AS (SELECT * FROM {{load_address_history}} AS h),
raw AS (
    SELECT person_id, seq, house_no, house_letter, house_suffix, street_code,
           CASE WHEN postcode4 IS NULL OR postcode2 IS NULL THEN NULL ELSE lpad(CAST(postcode4 AS VARCHAR), 4, '0') || postcode2 END
               AS postcode,
           coalesce(valid_at, notified_at) AS as_of
    FROM hist
), probes AS (
    SELECT person_id, seq, as_of, house_no,
           CASE WHEN postcode IS NULL THEN 0
                WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END AS p4,
           CASE WHEN postcode IS NULL THEN '-' ELSE substr(postcode, 5, 2) END AS p2,
           coalesce(lower(house_letter), '-') AS lk,
           coalesce(lower(trim(house_suffix)), '-') AS sk,
           coalesce(street_code, 0) AS st
    FROM raw
    WHERE (postcode IS NOT NULL OR street_code IS NOT NULL)
      AND (postcode IS NULL OR regexp_matches(postcode, '^[0-9]{4}'))
), versions AS (
    SELECT DISTINCT n.number_id, n.valid_at, n.status, s.street_code, n.postcode, n.house_no,
           coalesce(lower(n.house_letter), '-') AS lk,
           coalesce(lower(n.house_suffix), '-') AS sk,
           CASE WHEN n.postcode IS NULL THEN 0
                WHEN regexp_matches(n.postcode, '^[0-9]{4}') THEN CAST(substr(n.postcode, 1, 4) AS INTEGER) END AS p4,
           CASE WHEN n.postcode IS NULL THEN '-' ELSE substr(n.postcode, 5, 2) END AS p2,
           coalesce(CAST(s.street_code AS BIGINT), 0) AS st
    FROM address_numbers AS n
    LEFT JOIN (SELECT street_id, min(street_code) AS street_code FROM streets GROUP BY street_id) AS s USING (street_id)
), matched AS (
    SELECT p.person_id, p.seq, p.as_of, v.number_id, v.valid_at, v.street_code, v.postcode
    FROM probes AS p
    JOIN versions AS v
      ON p.house_no = v.house_no AND p.lk = v.lk AND p.sk = v.sk
     AND ((p.p4 = v.p4 AND p.p2 = v.p2) OR p.st = v.st)
    WHERE v.valid_at <= p.as_of AND v.status IS NOT NULL AND v.status <> 17
), chosen AS (
    SELECT DISTINCT ON (person_id, seq) *
    FROM matched
    ORDER BY person_id, seq, date_sub('day', valid_at, as_of), valid_at DESC, number_id, street_code NULLS FIRST, postcode NULLS FIRST
), cycles AS (
    SELECT object_id, cycle_no, neighbourhood_id, begin_at AS valid_at FROM dwelling_cycles
    UNION ALL
    SELECT object_id, cycle_no, neighbourhood_id, valid_from FROM berth_cycles
    UNION ALL
    SELECT object_id, cycle_no, neighbourhood_id, CAST(start_date AS TIMESTAMP) FROM pitch_cycles
), current_nbh AS (
    SELECT neighbourhood_id, min(district_code || code) AS neighbourhood_code
    FROM neighbourhoods WHERE valid_to IS NULL GROUP BY neighbourhood_id
), usable AS (
    SELECT c.*, n.neighbourhood_code
    FROM cycles AS c LEFT JOIN current_nbh AS n USING (neighbourhood_id)
    WHERE c.neighbourhood_id IS NULL OR n.neighbourhood_code IS NOT NULL
), picked AS (
    SELECT DISTINCT ON (ch.person_id, ch.seq)
           ch.person_id, ch.seq, ch.number_id, u.object_id, u.neighbourhood_id, u.neighbourhood_code,
           CAST(ch.street_code AS INTEGER) AS street_code, ch.postcode
    FROM chosen AS ch
    JOIN (SELECT DISTINCT object_id, number_id FROM object_links) AS l USING (number_id)
    JOIN usable AS u ON u.object_id = l.object_id AND u.valid_at <= ch.as_of
    ORDER BY ch.person_id, ch.seq, u.object_id, date_sub('day', u.valid_at, ch.as_of), u.cycle_no DESC,
             u.neighbourhood_id NULLS FIRST
)
SELECT h.person_id, h.seq, p.number_id, p.object_id, p.neighbourhood_id, p.neighbourhood_code
FROM hist AS h LEFT JOIN picked AS p ON p.person_id = h.person_id AND p.seq = h.seq
