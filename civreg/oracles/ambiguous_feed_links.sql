-- Images linking to two or more distinct persons.
WITH images AS (
    SELECT DISTINCT message_ref, image, admin_no, citizen_no
    FROM (
        SELECT message_ref, 0 AS image, old_admin_no AS admin_no, old_citizen_no AS citizen_no FROM change_feed
        UNION ALL
        SELECT message_ref, 1, new_admin_no, new_citizen_no FROM change_feed
    )
    WHERE admin_no IS NOT NULL OR citizen_no IS NOT NULL
)
SELECT i.message_ref, i.image, i.admin_no, i.citizen_no, count(DISTINCT c.person_id) AS persons,
       list_sort(list(DISTINCT c.person_id)) AS person_ids
FROM images AS i
JOIN crosswalk AS c ON c.person_id IS NOT NULL AND (c.code = i.admin_no OR c.code = i.citizen_no)
GROUP BY i.message_ref, i.image, i.admin_no, i.citizen_no
HAVING count(DISTINCT c.person_id) >= 2
