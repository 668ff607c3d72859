-- Identifiers held by two or more persons.
SELECT type_id, code, count(*) AS persons, list_sort(list(person_id)) AS person_ids
FROM (SELECT DISTINCT type_id, code, person_id FROM crosswalk WHERE person_id IS NOT NULL)
GROUP BY type_id, code
HAVING count(*) >= 2
