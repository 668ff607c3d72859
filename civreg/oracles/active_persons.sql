-- Persons neither dead nor deleted on 2016-01-01 as known then.
WITH deaths AS (
    SELECT DISTINCT ON (person_id) person_id, died_on
    FROM {{load_death_history}} AS h
    WHERE notified_at <= TIMESTAMP '2016-01-01 00:00:00'
    ORDER BY person_id, notified_at DESC, seq DESC
), deleted AS (
    SELECT DISTINCT ON (person_id) person_id, status
    FROM deletions
    WHERE person_id IS NOT NULL AND notified_at <= TIMESTAMP '2016-01-01 00:00:00'
    ORDER BY person_id, notified_at DESC, seq DESC
)
SELECT DISTINCT c.person_id
FROM crosswalk AS c
WHERE c.person_id IS NOT NULL
  AND c.person_id NOT IN (SELECT person_id FROM deaths WHERE died_on <= TIMESTAMP '2016-01-01 00:00:00')
  AND c.person_id NOT IN (SELECT person_id FROM deleted WHERE status)
