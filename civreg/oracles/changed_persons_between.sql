-- Persons whose state as known changed between 2014-01-01 and 2015-01-01, with the changed columns.
WITH dates AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2014-01-01 00:00:00'), (2, TIMESTAMP '2015-01-01 00:00:00')) AS v(k, moment)
)
, b AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.born_on
    FROM {{load_birth_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, s AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.type_id AS sex_type_id
    FROM {{load_sex_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, r AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.municipality, h.registered_on
    FROM {{load_registration_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, t AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.country, h.direction, h.settled_on
    FROM {{load_settlement_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, x AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.died_on
    FROM {{load_death_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, a AS (
    SELECT DISTINCT ON (h.person_id, d.k) h.person_id, d.k, h.street_code, h.house_no, h.house_letter, h.house_suffix, h.postcode4, h.postcode2, h.valid_at AS address_valid_at
    FROM {{load_address_history}} AS h JOIN dates AS d ON h.notified_at <= d.moment
    ORDER BY h.person_id, d.k, h.notified_at DESC, h.seq DESC
)
, persons AS (
    SELECT person_id FROM b UNION SELECT person_id FROM s UNION SELECT person_id FROM r UNION SELECT person_id FROM t UNION SELECT person_id FROM x UNION SELECT person_id FROM a
)
, state AS (
    SELECT p.person_id, d.k, b.born_on, s.sex_type_id, r.municipality, r.registered_on, t.country, t.direction, t.settled_on, x.died_on, a.street_code, a.house_no, a.house_letter, a.house_suffix, a.postcode4, a.postcode2, a.address_valid_at
    FROM persons AS p CROSS JOIN dates AS d
    LEFT JOIN b ON b.person_id = p.person_id AND b.k = d.k
    LEFT JOIN s ON s.person_id = p.person_id AND s.k = d.k
    LEFT JOIN r ON r.person_id = p.person_id AND r.k = d.k
    LEFT JOIN t ON t.person_id = p.person_id AND t.k = d.k
    LEFT JOIN x ON x.person_id = p.person_id AND x.k = d.k
    LEFT JOIN a ON a.person_id = p.person_id AND a.k = d.k
)
, diff AS (
    SELECT s1.person_id, list_sort(list_filter([
        CASE WHEN s1.address_valid_at IS DISTINCT FROM s2.address_valid_at THEN 'address_valid_at' END,
        CASE WHEN s1.born_on IS DISTINCT FROM s2.born_on THEN 'born_on' END,
        CASE WHEN s1.country IS DISTINCT FROM s2.country THEN 'country' END,
        CASE WHEN s1.died_on IS DISTINCT FROM s2.died_on THEN 'died_on' END,
        CASE WHEN s1.direction IS DISTINCT FROM s2.direction THEN 'direction' END,
        CASE WHEN s1.house_letter IS DISTINCT FROM s2.house_letter THEN 'house_letter' END,
        CASE WHEN s1.house_no IS DISTINCT FROM s2.house_no THEN 'house_no' END,
        CASE WHEN s1.house_suffix IS DISTINCT FROM s2.house_suffix THEN 'house_suffix' END,
        CASE WHEN s1.municipality IS DISTINCT FROM s2.municipality THEN 'municipality' END,
        CASE WHEN s1.postcode2 IS DISTINCT FROM s2.postcode2 THEN 'postcode2' END,
        CASE WHEN s1.postcode4 IS DISTINCT FROM s2.postcode4 THEN 'postcode4' END,
        CASE WHEN s1.registered_on IS DISTINCT FROM s2.registered_on THEN 'registered_on' END,
        CASE WHEN s1.settled_on IS DISTINCT FROM s2.settled_on THEN 'settled_on' END,
        CASE WHEN s1.sex_type_id IS DISTINCT FROM s2.sex_type_id THEN 'sex_type_id' END,
        CASE WHEN s1.street_code IS DISTINCT FROM s2.street_code THEN 'street_code' END
    ], lambda x: x IS NOT NULL)) AS changed_columns
    FROM (SELECT * FROM state WHERE k = 1) AS s1 JOIN (SELECT * FROM state WHERE k = 2) AS s2 USING (person_id)
)
SELECT person_id, changed_columns FROM diff WHERE len(changed_columns) > 0
