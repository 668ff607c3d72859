-- Half-open registration intervals from the latest notice per registration date.
WITH winners AS (
    SELECT DISTINCT ON (person_id, registered_on) person_id, registered_on, municipality
    FROM {{load_registration_history}} AS h
    WHERE registered_on IS NOT NULL
    ORDER BY person_id, registered_on, notified_at DESC, seq DESC
)
SELECT person_id, registered_on AS valid_from,
       lead(registered_on) OVER (PARTITION BY person_id ORDER BY registered_on) AS valid_to, municipality
FROM winners
