-- Changes between two known municipalities in registration-history order.
SELECT person_id, seq, prev AS from_municipality, municipality AS to_municipality, registered_on AS moved_on,
       notified_at
FROM (
    SELECT *, lag(municipality) OVER (PARTITION BY person_id ORDER BY notified_at, seq) AS prev
    FROM {{load_registration_history}} AS h
)
WHERE prev IS NOT NULL AND municipality IS NOT NULL AND prev <> municipality
