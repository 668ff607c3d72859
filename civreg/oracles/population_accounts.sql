-- Persons per municipality on each 1 January, and the causes by which they joined or left within the year.
WITH b AS (SELECT CAST(y AS INTEGER) AS y, make_timestamp(y, 1, 1, 0, 0, 0) AS jan1 FROM range(2010, 2018) AS r(y)),
birth AS (SELECT DISTINCT ON (y, person_id) y, person_id, born_on FROM {{load_birth_history}} AS h JOIN b ON notified_at <= jan1
          ORDER BY y, person_id, notified_at DESC, seq DESC),
reg AS (SELECT DISTINCT ON (y, person_id) y, person_id, municipality FROM {{load_registration_history}} AS h JOIN b ON notified_at <= jan1
        ORDER BY y, person_id, notified_at DESC, seq DESC),
settled AS (SELECT DISTINCT ON (y, person_id) y, person_id, direction, settled_on FROM {{load_settlement_history}} AS h
            JOIN b ON notified_at <= jan1 ORDER BY y, person_id, notified_at DESC, seq DESC),
death AS (SELECT DISTINCT ON (y, person_id) y, person_id, died_on FROM {{load_death_history}} AS h JOIN b ON notified_at <= jan1
          ORDER BY y, person_id, notified_at DESC, seq DESC),
deleted AS (SELECT DISTINCT ON (y, person_id) y, person_id, status FROM deletions JOIN b ON notified_at <= jan1
            WHERE person_id IS NOT NULL ORDER BY y, person_id, notified_at DESC, seq DESC),
state AS (
    SELECT p.y, p.jan1, p.person_id, born_on, settled_on, died_on, direction,
           CASE WHEN died_on <= p.jan1 OR status OR direction = 0 THEN NULL ELSE municipality END AS home
    FROM (SELECT DISTINCT person_id, y, jan1 FROM crosswalk, b WHERE person_id IS NOT NULL) AS p
    LEFT JOIN birth USING (y, person_id) LEFT JOIN reg USING (y, person_id) LEFT JOIN settled USING (y, person_id)
    LEFT JOIN death USING (y, person_id) LEFT JOIN deleted USING (y, person_id)
), turns AS (
    SELECT s.y AS year, s.home AS h0, e.home AS h1,
           CASE WHEN s.home IS NOT NULL THEN 'moves_in' WHEN e.born_on >= s.jan1 THEN 'births'
                WHEN e.settled_on >= s.jan1 THEN 'immigrations' ELSE 'other_in' END AS joined,
           CASE WHEN e.home IS NOT NULL THEN 'moves_out' WHEN e.died_on <= e.jan1 THEN 'deaths'
                WHEN e.direction = 0 THEN 'emigrations' ELSE 'other_out' END AS gone
    FROM state AS s JOIN state AS e ON e.person_id = s.person_id AND e.y = s.y + 1
), entries AS (
    SELECT year, h0 AS municipality, 'at_start' AS entry FROM turns
    UNION ALL SELECT year, h1, 'at_end' FROM turns
    UNION ALL SELECT year, h1, joined FROM turns WHERE h0 IS DISTINCT FROM h1
    UNION ALL SELECT year, h0, gone FROM turns WHERE h0 IS DISTINCT FROM h1
)
SELECT year, municipality,
       count(*) FILTER (entry = 'at_start') AS at_start,
       count(*) FILTER (entry = 'births') AS births,
       count(*) FILTER (entry = 'immigrations') AS immigrations,
       count(*) FILTER (entry = 'moves_in') AS moves_in,
       count(*) FILTER (entry = 'other_in') AS other_in,
       count(*) FILTER (entry = 'deaths') AS deaths,
       count(*) FILTER (entry = 'emigrations') AS emigrations,
       count(*) FILTER (entry = 'moves_out') AS moves_out,
       count(*) FILTER (entry = 'other_out') AS other_out,
       count(*) FILTER (entry = 'at_end') AS at_end
FROM entries WHERE municipality IS NOT NULL
GROUP BY year, municipality
