-- Every feed row with a decodable message time, plus that time.
SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END
               AS notified_at
    FROM change_feed
) WHERE notified_at IS NOT NULL
