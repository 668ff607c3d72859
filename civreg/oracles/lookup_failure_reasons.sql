-- For probes without a lookup result, the first stage at which they fail.
WITH probes AS (
    SELECT probe_id, as_of, house_no, postcode, street_code,
           CASE WHEN postcode IS NULL THEN 0
                WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END AS p4,
           CASE WHEN postcode IS NULL THEN '-' ELSE substr(postcode, 5, 2) END AS p2,
           coalesce(lower(house_letter), '-') AS lk, coalesce(lower(trim(house_suffix)), '-') AS sk,
           coalesce(street_code, 0) AS st
    FROM address_probes
), versions AS (
    SELECT DISTINCT n.number_id, n.valid_at, n.status, n.house_no,
           coalesce(lower(n.house_letter), '-') AS lk, coalesce(lower(n.house_suffix), '-') AS sk,
           CASE WHEN n.postcode IS NULL THEN 0
                WHEN regexp_matches(n.postcode, '^[0-9]{4}') THEN CAST(substr(n.postcode, 1, 4) AS INTEGER) END AS p4,
           CASE WHEN n.postcode IS NULL THEN '-' ELSE substr(n.postcode, 5, 2) END AS p2,
           coalesce(CAST(s.street_code AS BIGINT), 0) AS st
    FROM address_numbers AS n
    LEFT JOIN (SELECT street_id, min(street_code) AS street_code FROM streets GROUP BY street_id) AS s USING (street_id)
), matches AS (
    SELECT p.probe_id, p.as_of, v.number_id, v.valid_at, v.status
    FROM probes AS p JOIN versions AS v
      ON p.house_no = v.house_no AND p.lk = v.lk AND p.sk = v.sk AND ((p.p4 = v.p4 AND p.p2 = v.p2) OR p.st = v.st)
    WHERE (p.postcode IS NOT NULL OR p.street_code IS NOT NULL) AND p.p4 IS NOT NULL
), stages AS (
    SELECT probe_id, bool_or(valid_at <= as_of) AS started,
           bool_or(valid_at <= as_of AND status IS NOT NULL AND status <> 17) AS in_use
    FROM matches GROUP BY probe_id
), chosen AS (
    SELECT DISTINCT ON (probe_id) probe_id, number_id
    FROM matches WHERE valid_at <= as_of AND status IS NOT NULL AND status <> 17
    ORDER BY probe_id, date_sub('day', valid_at, as_of), valid_at DESC, number_id
), found AS (SELECT probe_id FROM {{lookup_addresses}} AS l)
SELECT p.probe_id,
       CASE WHEN p.postcode IS NULL AND p.street_code IS NULL THEN 'no_key'
            WHEN p.p4 IS NULL THEN 'bad_postcode'
            WHEN st.probe_id IS NULL THEN 'no_number'
            WHEN NOT st.started THEN 'not_yet'
            WHEN NOT st.in_use THEN 'withdrawn'
            WHEN NOT EXISTS (SELECT 1 FROM object_links AS o WHERE o.number_id = c.number_id) THEN 'no_object'
            ELSE 'no_cycle' END AS reason
FROM probes AS p
LEFT JOIN stages AS st USING (probe_id)
LEFT JOIN chosen AS c USING (probe_id)
WHERE p.probe_id NOT IN (SELECT probe_id FROM found)
