-- Distinct identifier pairs per message with the lowest image giving them.
SELECT message_ref, kind, message_time, admin_no, citizen_no, min(image) AS image
FROM (
    SELECT message_ref, kind, message_time, old_admin_no AS admin_no, old_citizen_no AS citizen_no, 0 AS image
    FROM change_feed
    UNION ALL
    SELECT message_ref, kind, message_time, new_admin_no, new_citizen_no, 1 FROM change_feed
) AS images
WHERE admin_no IS NOT NULL OR citizen_no IS NOT NULL
GROUP BY ALL
