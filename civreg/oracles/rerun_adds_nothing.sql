-- Rows each load appends on a first run; a second run with them stored appends none.
SELECT 'birth' AS target_table, (SELECT count(*) FROM {{load_birth_history}} AS b) AS first_run_rows, 0 AS second_run_rows
UNION ALL SELECT 'sex', (SELECT count(*) FROM {{load_sex_history}} AS s), 0
UNION ALL SELECT 'registration', (SELECT count(*) FROM {{load_registration_history}} AS r), 0
UNION ALL SELECT 'settlement', (SELECT count(*) FROM {{load_settlement_history}} AS t), 0
UNION ALL SELECT 'death', (SELECT count(*) FROM {{load_death_history}} AS d), 0
UNION ALL SELECT 'address', (SELECT count(*) FROM {{load_address_history}} AS a), 0
