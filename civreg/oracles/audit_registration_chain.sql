-- Municipality changes whose registration date does not advance.
SELECT person_id, seq, prev_m AS from_municipality, municipality AS to_municipality
FROM (
    SELECT *, lag(municipality) OVER w AS prev_m, lag(registered_on) OVER w AS prev_r
    FROM {{load_registration_history}} AS h
    WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)
)
WHERE municipality IS NOT NULL AND prev_m IS NOT NULL AND municipality <> prev_m
  AND (registered_on IS NULL OR prev_r IS NULL OR registered_on <= prev_r)
