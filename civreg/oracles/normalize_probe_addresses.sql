-- Match keys of each address probe.
SELECT probe_id,
       CASE WHEN postcode IS NULL THEN 0
            WHEN regexp_matches(postcode, '^[0-9]{4}') THEN CAST(substr(postcode, 1, 4) AS INTEGER) END AS postcode4,
       CASE WHEN postcode IS NULL THEN '-' ELSE substr(postcode, 5, 2) END AS postcode2,
       coalesce(lower(house_letter), '-') AS letter_key,
       coalesce(lower(trim(house_suffix)), '-') AS suffix_key,
       coalesce(street_code, 0) AS street_key,
       (postcode IS NOT NULL OR street_code IS NOT NULL)
           AND (postcode IS NULL OR regexp_matches(postcode, '^[0-9]{4}')) AS usable
FROM address_probes
