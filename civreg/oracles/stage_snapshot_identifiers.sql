-- Snapshot residents shaped like feed additions.
SELECT DISTINCT CAST(NULL AS BIGINT) AS message_ref, 'T' AS kind, make_timestamp(snapshot_year, 1, 1, 0, 0, 0) AS notified_at,
       admin_no, citizen_no, 0 AS image
FROM snapshots
WHERE admin_no IS NOT NULL OR citizen_no IS NOT NULL
