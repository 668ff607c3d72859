-- What a stream of late messages adds is what one merge of all of them adds.
SELECT 'birth' AS history, person_id, seq, born_on, NULL::INTEGER AS type_id, notified_at FROM {{merge_late_birth_messages}} AS b
UNION ALL
SELECT 'sex', person_id, seq, NULL, type_id, notified_at FROM {{merge_late_sex_messages}} AS s
