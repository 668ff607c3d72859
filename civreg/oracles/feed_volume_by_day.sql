-- Distinct messages per message day and kind.
SELECT CAST(t AS DATE) AS day, kind, count(DISTINCT message_ref) AS messages
FROM (
    SELECT message_ref, kind,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t
    FROM change_feed
)
WHERE t IS NOT NULL
GROUP BY ALL
