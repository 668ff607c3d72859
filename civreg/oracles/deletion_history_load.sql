-- Deletion notices that change a person's status, in the order in which they were sent, after the stored rows.
WITH typed AS (
    SELECT DISTINCT notice_ref, admin_no, citizen_no, action = 'D' AS status,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS notified_at,
           CASE WHEN valid_date BETWEEN 10000101 AND 99991231
                THEN try_strptime(CAST(valid_date AS VARCHAR), '%Y%m%d') END AS valid_at
    FROM deletion_notices WHERE action IN ('D', 'R')
), notices AS (
    SELECT DISTINCT n.notice_ref, c.person_id, n.status, n.notified_at, n.valid_at
    FROM typed AS n JOIN crosswalk AS c ON c.code = n.admin_no OR c.code = n.citizen_no
    WHERE n.notified_at IS NOT NULL AND n.valid_at IS NOT NULL
), lined_up AS (
    SELECT person_id, notified_at, 1 AS origin, notice_ref AS place, status, valid_at FROM notices
    UNION ALL
    SELECT person_id, notified_at, 0, seq, status, valid_at FROM deletions AS d
    WHERE NOT EXISTS (SELECT 1 FROM notices AS n WHERE (n.person_id, n.notified_at, n.status, n.valid_at)
                      = (d.person_id, d.notified_at, d.status, d.valid_at))
), compared AS (
    SELECT *, lag(status) OVER (PARTITION BY person_id ORDER BY notified_at, origin, place, valid_at, status) AS before
    FROM lined_up
), kept AS (
    SELECT * FROM compared AS k
    WHERE origin = 1 AND CASE WHEN before IS NULL THEN status ELSE status <> before END
      AND NOT EXISTS (SELECT 1 FROM deletions AS d WHERE (k.person_id, k.notified_at, k.status, k.valid_at)
                      = (d.person_id, d.notified_at, d.status, d.valid_at))
)
SELECT person_id,
       coalesce((SELECT max(seq) FROM deletions AS d WHERE d.person_id = k.person_id), 0)
       + row_number() OVER (PARTITION BY person_id ORDER BY notified_at, place, valid_at, status) AS seq,
       status, valid_at, notified_at
FROM kept AS k
