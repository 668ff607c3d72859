-- Mandatory history fields that are null.
SELECT 'birth' AS history, person_id, seq, 'notified_at' AS column_name FROM {{load_birth_history}} AS b WHERE notified_at IS NULL
UNION ALL SELECT 'birth', person_id, seq, 'born_on' FROM {{load_birth_history}} AS b WHERE born_on IS NULL
UNION ALL SELECT 'sex', person_id, seq, 'notified_at' FROM {{load_sex_history}} AS s WHERE notified_at IS NULL
UNION ALL SELECT 'sex', person_id, seq, 'type_id' FROM {{load_sex_history}} AS s WHERE type_id IS NULL
UNION ALL SELECT 'registration', person_id, seq, 'notified_at' FROM {{load_registration_history}} AS r
          WHERE notified_at IS NULL
UNION ALL SELECT 'settlement', person_id, seq, 'notified_at' FROM {{load_settlement_history}} AS t
          WHERE notified_at IS NULL
UNION ALL SELECT 'settlement', person_id, seq, 'country' FROM {{load_settlement_history}} AS t WHERE country IS NULL
UNION ALL SELECT 'settlement', person_id, seq, 'settled_on' FROM {{load_settlement_history}} AS t
          WHERE settled_on IS NULL
UNION ALL SELECT 'death', person_id, seq, 'notified_at' FROM {{load_death_history}} AS d WHERE notified_at IS NULL
UNION ALL SELECT 'death', person_id, seq, 'valid_at' FROM {{load_death_history}} AS d WHERE valid_at IS NULL
UNION ALL SELECT 'address', person_id, seq, 'notified_at' FROM {{load_address_history}} AS a WHERE notified_at IS NULL
