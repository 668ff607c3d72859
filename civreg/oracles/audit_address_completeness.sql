-- Address rows lacking a house number, or both postcode and street, or both postcode and municipality.
WITH h AS (SELECT * FROM {{load_address_history}} AS a)
SELECT 'no_house_no' AS rule, person_id, seq FROM h WHERE house_no IS NULL
UNION ALL
SELECT 'no_postcode_or_street', person_id, seq FROM h
WHERE (postcode4 IS NULL OR postcode2 IS NULL) AND street_code IS NULL
UNION ALL
SELECT 'no_postcode_or_municipality', person_id, seq FROM h
WHERE (postcode4 IS NULL OR postcode2 IS NULL) AND municipality IS NULL
