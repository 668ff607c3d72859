-- Both images of every message, unprefixed.
SELECT message_ref, kind, message_time, 0 AS image,
       old_admin_no AS admin_no, old_citizen_no AS citizen_no, old_birth_date AS birth_date, old_sex AS sex,
       old_municipality AS municipality, old_registered_date AS registered_date,
       old_immigration_country AS immigration_country, old_emigration_country AS emigration_country,
       old_settled_date AS settled_date, old_relation_date AS relation_date, old_death_date AS death_date,
       old_street_code AS street_code, old_house_no AS house_no, old_house_letter AS house_letter,
       old_house_suffix AS house_suffix, old_country AS country, old_postcode AS postcode
FROM change_feed
UNION ALL
SELECT message_ref, kind, message_time, 1,
       new_admin_no, new_citizen_no, new_birth_date, new_sex, new_municipality, new_registered_date,
       new_immigration_country, new_emigration_country, new_settled_date, new_relation_date, new_death_date,
       new_street_code, new_house_no, new_house_letter, new_house_suffix, new_country, new_postcode
FROM change_feed
