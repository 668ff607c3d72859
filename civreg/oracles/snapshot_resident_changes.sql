-- Persons joining or leaving the resident snapshot between consecutive years.
WITH present AS (
    SELECT DISTINCT c.person_id, s.snapshot_year AS year
    FROM snapshots AS s JOIN crosswalk AS c ON c.person_id IS NOT NULL AND (c.code = s.admin_no OR c.code = s.citizen_no)
), years AS (
    SELECT DISTINCT snapshot_year AS year FROM snapshots
    WHERE snapshot_year - 1 IN (SELECT snapshot_year FROM snapshots)
)
SELECT p.person_id, p.year, 'joined' AS change
FROM present AS p JOIN years USING (year)
WHERE NOT EXISTS (SELECT 1 FROM present AS q WHERE q.person_id = p.person_id AND q.year = p.year - 1)
UNION ALL
SELECT p.person_id, p.year + 1, 'left'
FROM present AS p JOIN years AS y ON y.year = p.year + 1
WHERE NOT EXISTS (SELECT 1 FROM present AS q WHERE q.person_id = p.person_id AND q.year = p.year + 1)
