-- Null or dangling person references and unknown identifier types.
SELECT DISTINCT * FROM (
    SELECT 'dangling_person' AS rule, 'deletions' AS table_name, person_id, seq, CAST(person_id AS VARCHAR) AS detail
    FROM deletions
    WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM crosswalk WHERE person_id IS NOT NULL)
    UNION ALL
    SELECT 'unknown_type', 'crosswalk', person_id, seq, CAST(type_id AS VARCHAR)
    FROM crosswalk WHERE NOT coalesce(type_id IN (1, 2, 3), false)
    UNION ALL
    SELECT 'null_person', 'crosswalk', person_id, seq, NULL FROM crosswalk WHERE person_id IS NULL
    UNION ALL
    SELECT 'null_person', 'deletions', person_id, seq, NULL FROM deletions WHERE person_id IS NULL
)
