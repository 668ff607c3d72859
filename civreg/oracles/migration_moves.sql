-- Settlement rows whose (country, direction) differs from the previous row's, nulls equal.
SELECT person_id, seq, country, direction, settled_on, prev_country AS previous_country,
       prev_direction AS previous_direction, notified_at
FROM (
    SELECT *,
           lag(country) OVER w AS prev_country, lag(direction) OVER w AS prev_direction,
           row_number() OVER w AS rn
    FROM {{load_settlement_history}} AS h
    WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)
)
WHERE rn = 1 OR country IS DISTINCT FROM prev_country OR direction IS DISTINCT FROM prev_direction
