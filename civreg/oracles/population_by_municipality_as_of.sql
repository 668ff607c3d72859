-- Active persons per municipality of registration as known on 2016-01-01.
WITH known AS (
    SELECT DISTINCT ON (person_id) person_id, municipality
    FROM {{load_registration_history}} AS h
    WHERE notified_at <= TIMESTAMP '2016-01-01 00:00:00'
    ORDER BY person_id, notified_at DESC, seq DESC
)
SELECT k.municipality, count(DISTINCT a.person_id) AS persons
FROM {{active_persons}} AS a LEFT JOIN known AS k USING (person_id)
GROUP BY k.municipality
