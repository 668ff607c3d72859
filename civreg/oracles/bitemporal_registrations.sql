-- All intervals believed at each moment of a person's history, and the unbroken runs of moments with the same interval.
WITH h AS (
    SELECT person_id, registered_on, municipality, notified_at, seq
    FROM {{load_registration_history}} AS r WHERE registered_on IS NOT NULL
), moments AS (
    SELECT person_id, notified_at AS k, row_number() OVER w AS i, lead(notified_at) OVER w AS next_k
    FROM (SELECT DISTINCT person_id, notified_at FROM h) AS d
    WINDOW w AS (PARTITION BY person_id ORDER BY notified_at)
), winners AS (
    SELECT DISTINCT ON (m.person_id, m.i, h.registered_on) m.person_id, m.i, m.k, m.next_k, h.registered_on, h.municipality
    FROM moments AS m JOIN h ON h.person_id = m.person_id AND h.notified_at <= m.k
    ORDER BY m.person_id, m.i, h.registered_on, h.notified_at DESC, h.seq DESC
), believed AS (
    SELECT *, lead(registered_on) OVER (PARTITION BY person_id, i ORDER BY registered_on) AS valid_to FROM winners
), runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY person_id, registered_on, valid_to, municipality ORDER BY i) AS run
    FROM believed
)
SELECT person_id, registered_on AS valid_from, valid_to, municipality, min(k) AS known_from, arg_max_null(next_k, i) AS known_to
FROM runs
GROUP BY person_id, registered_on, valid_to, municipality, run
