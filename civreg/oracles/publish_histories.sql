-- Every history row with the reason for which it is withheld from publication, if any.
WITH h AS (
    SELECT 'birth' AS history, person_id, seq, notified_at, CAST(row(born_on) AS VARCHAR) AS payload FROM {{load_birth_history}} AS birth
    UNION ALL
    SELECT 'sex' AS history, person_id, seq, notified_at, CAST(row(type_id) AS VARCHAR) AS payload FROM {{load_sex_history}} AS sex
    UNION ALL
    SELECT 'registration' AS history, person_id, seq, notified_at, CAST(row(municipality, registered_on) AS VARCHAR) AS payload FROM {{load_registration_history}} AS registration
    UNION ALL
    SELECT 'settlement' AS history, person_id, seq, notified_at, CAST(row(country, direction, settled_on) AS VARCHAR) AS payload FROM {{load_settlement_history}} AS settlement
    UNION ALL
    SELECT 'death' AS history, person_id, seq, notified_at, CAST(row(died_on) AS VARCHAR) AS payload FROM {{load_death_history}} AS death
    UNION ALL
    SELECT 'address' AS history, person_id, seq, notified_at, CAST(row(street_code, municipality, country, house_no, house_letter, house_suffix, postcode4, postcode2, valid_at) AS VARCHAR) AS payload FROM {{load_address_history}} AS address
), incomplete AS (
    SELECT DISTINCT history, person_id, seq FROM {{audit_required_fields}} AS r WHERE history <> 'death' OR column_name <> 'valid_at'
    UNION
    SELECT 'address', person_id, seq FROM {{audit_address_completeness}} AS c
), inconsistent AS (
    SELECT DISTINCT history, person_id, seq FROM {{audit_temporal_consistency}} AS t
), judged AS (
    SELECT h.*, CASE WHEN i.seq IS NOT NULL THEN 'incomplete' WHEN t.seq IS NOT NULL THEN 'inconsistent' END AS fault
    FROM h LEFT JOIN incomplete AS i USING (history, person_id, seq) LEFT JOIN inconsistent AS t USING (history, person_id, seq)
), sound AS (
    SELECT history, person_id, seq, payload = lag(payload) OVER (PARTITION BY history, person_id ORDER BY notified_at, seq) AS same
    FROM judged WHERE fault IS NULL
)
SELECT j.history, j.person_id, j.seq, CASE WHEN s.same THEN 'repeat' ELSE j.fault END AS withheld
FROM judged AS j LEFT JOIN sound AS s USING (history, person_id, seq)
