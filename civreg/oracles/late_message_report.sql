-- Per month: messages, how many arrived after newer ones, and the greatest lateness in days.
WITH msgs AS (
    SELECT DISTINCT message_ref,
           try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') AS t
    FROM change_feed
    WHERE regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
), valid AS (SELECT * FROM msgs WHERE t IS NOT NULL),
scanned AS (
    SELECT *, max(t) OVER (ORDER BY message_ref RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM valid
), late AS (
    SELECT date_trunc('month', t)::DATE AS month, greatest(coalesce(date_sub('day', t, newest_before), 0), 0) AS late
    FROM scanned
)
SELECT month, count(*) AS messages, count(*) FILTER (WHERE late > 1) AS late_1d,
       count(*) FILTER (WHERE late > 30) AS late_30d, max(late) AS max_late_days
FROM late GROUP BY month
