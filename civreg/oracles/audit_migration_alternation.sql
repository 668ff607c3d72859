-- A new move in the same direction as the previous one.
SELECT person_id, seq, direction
FROM (
    SELECT *, lag(direction) OVER w AS prev_d, lag(settled_on) OVER w AS prev_s
    FROM {{load_settlement_history}} AS h
    WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)
)
WHERE direction = prev_d AND settled_on > prev_s
