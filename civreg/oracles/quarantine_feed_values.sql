-- Feed values the loads cannot use, one row per distinct (message_ref, column, value).
WITH checks AS (
    SELECT message_ref, 'message_time' AS column_name, message_time AS value,
           NOT coalesce(regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                        AND try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g')
                            IS NOT NULL, false) AS bad
    FROM change_feed
    UNION ALL
    SELECT message_ref, 'kind', kind, NOT coalesce(kind IN ('T', 'W', 'C'), false) FROM change_feed
    UNION ALL
    SELECT message_ref, name, CAST(v AS VARCHAR),
           v IS NOT NULL AND (v NOT BETWEEN 10000101 AND 99991231 OR try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL)
    FROM (UNPIVOT (SELECT message_ref, old_birth_date, new_birth_date, old_registered_date, new_registered_date,
                          old_settled_date, new_settled_date, old_relation_date, new_relation_date,
                          old_death_date, new_death_date FROM change_feed)
          ON COLUMNS(* EXCLUDE (message_ref)) INTO NAME name VALUE v)
    UNION ALL
    SELECT message_ref, name, v, v IS NOT NULL AND v NOT IN ('M', 'V', 'O')
    FROM (UNPIVOT (SELECT message_ref, old_sex, new_sex FROM change_feed)
          ON COLUMNS(* EXCLUDE (message_ref)) INTO NAME name VALUE v)
    UNION ALL
    SELECT message_ref, name, v, v IS NOT NULL AND NOT regexp_matches(v, '^[0-9]{4}')
    FROM (UNPIVOT (SELECT message_ref, old_postcode, new_postcode FROM change_feed)
          ON COLUMNS(* EXCLUDE (message_ref)) INTO NAME name VALUE v)
)
SELECT DISTINCT message_ref, column_name, value FROM checks WHERE bad
