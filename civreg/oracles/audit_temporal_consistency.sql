-- History rows whose dates contradict each other.
WITH h AS (
    SELECT 'birth' AS history, person_id, seq, born_on AS d, valid_at, notified_at FROM {{load_birth_history}} AS b
    UNION ALL SELECT 'sex', person_id, seq, NULL, valid_at, notified_at FROM {{load_sex_history}} AS s
    UNION ALL SELECT 'registration', person_id, seq, registered_on, valid_at, notified_at
              FROM {{load_registration_history}} AS r
    UNION ALL SELECT 'settlement', person_id, seq, settled_on, valid_at, notified_at
              FROM {{load_settlement_history}} AS t
    UNION ALL SELECT 'death', person_id, seq, died_on, valid_at, notified_at FROM {{load_death_history}} AS x
    UNION ALL SELECT 'address', person_id, seq, NULL, valid_at, notified_at FROM {{load_address_history}} AS a
)
SELECT 'valid_after_notified' AS rule, history, person_id, seq FROM h WHERE valid_at > notified_at
UNION ALL SELECT 'payload_after_valid', history, person_id, seq FROM h WHERE d > valid_at
UNION ALL SELECT 'payload_after_notified', history, person_id, seq FROM h WHERE d > notified_at
