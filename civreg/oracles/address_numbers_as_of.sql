-- Address numbers in use on 2016-01-01 with the version then in force.
WITH versions AS (
    SELECT DISTINCT number_id, street_id, postcode, house_no, house_letter, house_suffix, valid_at, status
    FROM address_numbers WHERE valid_at <= TIMESTAMP '2016-01-01 00:00:00'
), in_force AS (
    SELECT DISTINCT ON (number_id) *
    FROM versions
    ORDER BY number_id, valid_at DESC, status DESC NULLS LAST, postcode NULLS LAST, house_letter NULLS LAST,
             house_suffix NULLS LAST, street_id, house_no
)
SELECT f.number_id, f.street_id, s.street_code, f.postcode, f.house_no, f.house_letter, f.house_suffix,
       f.valid_at, f.status
FROM in_force AS f
LEFT JOIN (SELECT street_id, min(street_code) AS street_code FROM streets GROUP BY street_id) AS s USING (street_id)
WHERE f.status IN (10, 13)
