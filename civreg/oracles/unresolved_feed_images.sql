-- Images with an identifier that link to no stored person.
WITH images AS (
    SELECT message_ref, image, admin_no, citizen_no, min(kind) AS kind, min(message_time) AS message_time
    FROM (
        SELECT message_ref, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no, kind, message_time
        FROM change_feed
        UNION ALL
        SELECT message_ref, 1, new_admin_no, new_citizen_no, kind, message_time FROM change_feed
    )
    WHERE admin_no IS NOT NULL OR citizen_no IS NOT NULL
    GROUP BY message_ref, image, admin_no, citizen_no
)
SELECT * FROM images AS i
WHERE NOT EXISTS (
    SELECT 1 FROM crosswalk AS c
    WHERE c.person_id IS NOT NULL AND (c.code = i.admin_no OR c.code = i.citizen_no)
)
