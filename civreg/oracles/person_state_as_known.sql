-- Each person's six attributes as known on 2014-01-01; null payloads of the last row count.
WITH k AS (SELECT TIMESTAMP '2014-01-01 00:00:00' AS at),
b AS (SELECT DISTINCT ON (person_id) person_id, born_on FROM {{load_birth_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
s AS (SELECT DISTINCT ON (person_id) person_id, type_id AS sex_type_id FROM {{load_sex_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
r AS (SELECT DISTINCT ON (person_id) person_id, municipality, registered_on FROM {{load_registration_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
t AS (SELECT DISTINCT ON (person_id) person_id, country, direction, settled_on FROM {{load_settlement_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
d AS (SELECT DISTINCT ON (person_id) person_id, died_on FROM {{load_death_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
a AS (SELECT DISTINCT ON (person_id) person_id, street_code, house_no, house_letter, house_suffix, postcode4, postcode2,
             valid_at AS address_valid_at
      FROM {{load_address_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
persons AS (
    SELECT person_id FROM b UNION SELECT person_id FROM s UNION SELECT person_id FROM r
    UNION SELECT person_id FROM t UNION SELECT person_id FROM d UNION SELECT person_id FROM a
)
SELECT p.person_id, b.born_on, s.sex_type_id, r.municipality, r.registered_on, t.country, t.direction, t.settled_on,
       d.died_on, a.street_code, a.house_no, a.house_letter, a.house_suffix, a.postcode4, a.postcode2, a.address_valid_at
FROM persons AS p
LEFT JOIN b USING (person_id) LEFT JOIN s USING (person_id) LEFT JOIN r USING (person_id)
LEFT JOIN t USING (person_id) LEFT JOIN d USING (person_id) LEFT JOIN a USING (person_id)
