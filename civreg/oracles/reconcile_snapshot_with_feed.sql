-- Snapshot residence versus the feed-built registration on 1 January of each snapshot year.
WITH years AS (SELECT DISTINCT snapshot_year AS year FROM snapshots),
hist AS (SELECT * FROM {{load_registration_history}} AS h),
state AS (
    SELECT DISTINCT ON (h.person_id, y.year) h.person_id, y.year, h.municipality AS feed_municipality
    FROM hist AS h JOIN years AS y ON h.notified_at < make_timestamp(y.year, 1, 1, 0, 0, 0)
    ORDER BY h.person_id, y.year, h.notified_at DESC, h.seq DESC
), present AS (
    SELECT DISTINCT c.person_id, s.snapshot_year AS year
    FROM snapshots AS s JOIN crosswalk AS c ON c.person_id IS NOT NULL AND (c.code = s.admin_no OR c.code = s.citizen_no)
)
SELECT coalesce(p.person_id, s.person_id) AS person_id, CAST(coalesce(p.year, s.year) AS INTEGER) AS year,
       p.person_id IS NOT NULL AS in_snapshot, s.feed_municipality
FROM present AS p FULL OUTER JOIN state AS s ON p.person_id = s.person_id AND p.year = s.year
WHERE (p.person_id IS NOT NULL AND (s.feed_municipality IS NULL OR s.feed_municipality <> 363))
   OR (p.person_id IS NULL AND s.feed_municipality = 363)
