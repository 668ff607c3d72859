-- Active persons per address as known on 2016-01-01.
WITH known AS (
    SELECT DISTINCT ON (person_id) *
    FROM {{load_address_history}} AS h
    WHERE notified_at <= TIMESTAMP '2016-01-01 00:00:00'
    ORDER BY person_id, notified_at DESC, seq DESC
)
SELECT street_code, house_no, house_letter, house_suffix, postcode4, postcode2, count(DISTINCT person_id) AS persons
FROM known
WHERE person_id IN (SELECT person_id FROM {{active_persons}} AS a)
  AND (house_no IS NOT NULL OR postcode4 IS NOT NULL)
GROUP BY ALL
