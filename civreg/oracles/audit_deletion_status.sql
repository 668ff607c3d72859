-- Deletion-history rule violations per row.
WITH rows AS (
    SELECT DISTINCT ON (person_id, seq) person_id, seq, status, valid_at
    FROM deletions WHERE person_id IS NOT NULL
    ORDER BY person_id, seq
), lagged AS (
    SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn,
           max(valid_at) OVER (PARTITION BY person_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_before
    FROM rows
    WINDOW w AS (PARTITION BY person_id ORDER BY seq)
)
SELECT 'first_false' AS rule, person_id, seq FROM lagged WHERE rn = 1 AND status = false
UNION ALL SELECT 'repeated_status', person_id, seq FROM lagged WHERE status = prev_status
UNION ALL SELECT 'missing_valid_at', person_id, seq FROM lagged WHERE valid_at IS NULL
UNION ALL SELECT 'decreasing_valid_at', person_id, seq FROM lagged WHERE valid_at < max_before
