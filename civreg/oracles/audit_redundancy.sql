-- Rows repeating the previous row's payload for the same person, nulls equal.
WITH b AS (SELECT *, lag(born_on) OVER w AS p1, lag(seq) OVER w AS ps FROM {{load_birth_history}} AS x
           WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)),
s AS (SELECT *, lag(type_id) OVER w AS p1, lag(seq) OVER w AS ps FROM {{load_sex_history}} AS x
      WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)),
r AS (SELECT *, lag(municipality) OVER w AS p1, lag(registered_on) OVER w AS p2, lag(seq) OVER w AS ps
      FROM {{load_registration_history}} AS x WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)),
t AS (SELECT *, lag(country) OVER w AS p1, lag(direction) OVER w AS p2, lag(settled_on) OVER w AS p3,
             lag(seq) OVER w AS ps
      FROM {{load_settlement_history}} AS x WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)),
d AS (SELECT *, lag(died_on) OVER w AS p1, lag(seq) OVER w AS ps FROM {{load_death_history}} AS x
      WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq)),
a AS (SELECT *, lag(street_code) OVER w AS p1, lag(country) OVER w AS p2, lag(house_no) OVER w AS p3,
             lag(house_letter) OVER w AS p4, lag(house_suffix) OVER w AS p5, lag(postcode4) OVER w AS p6,
             lag(postcode2) OVER w AS p7, lag(valid_at) OVER w AS p8, lag(seq) OVER w AS ps
      FROM {{load_address_history}} AS x WINDOW w AS (PARTITION BY person_id ORDER BY notified_at, seq))
SELECT 'birth' AS history, person_id, seq, ps AS previous_seq FROM b
WHERE ps IS NOT NULL AND born_on IS NOT DISTINCT FROM p1
UNION ALL SELECT 'sex', person_id, seq, ps FROM s WHERE ps IS NOT NULL AND type_id IS NOT DISTINCT FROM p1
UNION ALL SELECT 'registration', person_id, seq, ps FROM r
          WHERE ps IS NOT NULL AND municipality IS NOT DISTINCT FROM p1 AND registered_on IS NOT DISTINCT FROM p2
UNION ALL SELECT 'settlement', person_id, seq, ps FROM t
          WHERE ps IS NOT NULL AND country IS NOT DISTINCT FROM p1 AND direction IS NOT DISTINCT FROM p2
            AND settled_on IS NOT DISTINCT FROM p3
UNION ALL SELECT 'death', person_id, seq, ps FROM d WHERE ps IS NOT NULL AND died_on IS NOT DISTINCT FROM p1
UNION ALL SELECT 'address', person_id, seq, ps FROM a
          WHERE ps IS NOT NULL AND street_code IS NOT DISTINCT FROM p1 AND country IS NOT DISTINCT FROM p2
            AND house_no IS NOT DISTINCT FROM p3 AND house_letter IS NOT DISTINCT FROM p4
            AND house_suffix IS NOT DISTINCT FROM p5 AND postcode4 IS NOT DISTINCT FROM p6
            AND postcode2 IS NOT DISTINCT FROM p7 AND valid_at IS NOT DISTINCT FROM p8
