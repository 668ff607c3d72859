-- Row keys occurring more than once.
SELECT 'crosswalk' AS table_name, person_id, seq, count(*) AS copies FROM crosswalk GROUP BY person_id, seq HAVING count(*) >= 2
UNION ALL
SELECT 'deletions', person_id, seq, count(*) FROM deletions GROUP BY person_id, seq HAVING count(*) >= 2
