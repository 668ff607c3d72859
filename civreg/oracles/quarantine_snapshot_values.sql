-- Snapshot values that cannot be decoded.
WITH checks AS (
    SELECT snapshot_year, admin_no, citizen_no, 'birth_date' AS column_name, CAST(birth_date AS VARCHAR) AS value,
           birth_date IS NULL OR birth_date NOT BETWEEN 10000101 AND 99991231
           OR try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d') IS NULL AS bad
    FROM snapshots
    UNION ALL
    SELECT snapshot_year, admin_no, citizen_no, name, CAST(v AS VARCHAR),
           v IS NOT NULL AND v <> 0
           AND (v NOT BETWEEN 10000101 AND 99991231 OR try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL)
    FROM (UNPIVOT (SELECT snapshot_year, admin_no, citizen_no, registered_date, settled_date, relation_date
                   FROM snapshots)
          ON registered_date, settled_date, relation_date INTO NAME name VALUE v)
    UNION ALL
    SELECT snapshot_year, admin_no, citizen_no, 'sex', sex, NOT coalesce(sex IN ('M', 'V', 'O'), false) FROM snapshots
    UNION ALL
    SELECT snapshot_year, admin_no, citizen_no, 'postcode', postcode,
           postcode IS NOT NULL AND NOT regexp_matches(postcode, '^[0-9]{4}')
    FROM snapshots
)
SELECT DISTINCT snapshot_year, admin_no, citizen_no, column_name, value FROM checks WHERE bad
