-- Persons connected through shared (type, code), labelled by the smallest person id of their group.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT type_id, code, person_id FROM crosswalk WHERE person_id IS NOT NULL
), shared AS (
    SELECT type_id, code FROM holdings GROUP BY type_id, code HAVING count(*) >= 2
), edges AS (
    SELECT DISTINCT a.person_id AS p, b.person_id AS q
    FROM holdings AS a JOIN holdings AS b USING (type_id, code)
    JOIN shared USING (type_id, code)
), reach(p, q) AS (
    SELECT p, q FROM edges
    UNION
    SELECT r.p, e.q FROM reach AS r JOIN edges AS e ON e.p = r.q
), clusters AS (
    SELECT p AS person_id, min(q) AS cluster_id FROM reach GROUP BY p
)
SELECT person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
