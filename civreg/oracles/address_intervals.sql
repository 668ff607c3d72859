-- Half-open address intervals from the latest notice per validity date.
WITH winners AS (
    SELECT DISTINCT ON (person_id, valid_at) *
    FROM {{load_address_history}} AS h
    WHERE valid_at IS NOT NULL
    ORDER BY person_id, valid_at, notified_at DESC, seq DESC
)
SELECT person_id, valid_at AS valid_from, lead(valid_at) OVER (PARTITION BY person_id ORDER BY valid_at) AS valid_to,
       country, street_code, house_no, house_letter, house_suffix, postcode4, postcode2
FROM winners
