-- Old values that no message at the place before gives as new value.
WITH messages AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT *, CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
               THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS sent
        FROM change_feed)
    WHERE sent IS NOT NULL
), old_values AS (
    SELECT id, unnest([
           {'name': 'citizen_no', 'value': CAST(old_citizen_no AS VARCHAR)},
           {'name': 'birth_date', 'value': CAST(old_birth_date AS VARCHAR)},
           {'name': 'sex', 'value': CAST(old_sex AS VARCHAR)},
           {'name': 'municipality', 'value': CAST(old_municipality AS VARCHAR)},
           {'name': 'registered_date', 'value': CAST(old_registered_date AS VARCHAR)},
           {'name': 'immigration_country', 'value': CAST(old_immigration_country AS VARCHAR)},
           {'name': 'emigration_country', 'value': CAST(old_emigration_country AS VARCHAR)},
           {'name': 'settled_date', 'value': CAST(old_settled_date AS VARCHAR)},
           {'name': 'relation_date', 'value': CAST(old_relation_date AS VARCHAR)},
           {'name': 'death_date', 'value': CAST(old_death_date AS VARCHAR)},
           {'name': 'street_code', 'value': CAST(old_street_code AS VARCHAR)},
           {'name': 'house_no', 'value': CAST(old_house_no AS VARCHAR)},
           {'name': 'house_letter', 'value': CAST(old_house_letter AS VARCHAR)},
           {'name': 'house_suffix', 'value': CAST(old_house_suffix AS VARCHAR)},
           {'name': 'country', 'value': CAST(old_country AS VARCHAR)},
           {'name': 'postcode', 'value': CAST(old_postcode AS VARCHAR)}], recursive := true)
    FROM messages
), new_values AS (
    SELECT id, unnest([
           {'name': 'citizen_no', 'value': CAST(new_citizen_no AS VARCHAR)},
           {'name': 'birth_date', 'value': CAST(new_birth_date AS VARCHAR)},
           {'name': 'sex', 'value': CAST(new_sex AS VARCHAR)},
           {'name': 'municipality', 'value': CAST(new_municipality AS VARCHAR)},
           {'name': 'registered_date', 'value': CAST(new_registered_date AS VARCHAR)},
           {'name': 'immigration_country', 'value': CAST(new_immigration_country AS VARCHAR)},
           {'name': 'emigration_country', 'value': CAST(new_emigration_country AS VARCHAR)},
           {'name': 'settled_date', 'value': CAST(new_settled_date AS VARCHAR)},
           {'name': 'relation_date', 'value': CAST(new_relation_date AS VARCHAR)},
           {'name': 'death_date', 'value': CAST(new_death_date AS VARCHAR)},
           {'name': 'street_code', 'value': CAST(new_street_code AS VARCHAR)},
           {'name': 'house_no', 'value': CAST(new_house_no AS VARCHAR)},
           {'name': 'house_letter', 'value': CAST(new_house_letter AS VARCHAR)},
           {'name': 'house_suffix', 'value': CAST(new_house_suffix AS VARCHAR)},
           {'name': 'country', 'value': CAST(new_country AS VARCHAR)},
           {'name': 'postcode', 'value': CAST(new_postcode AS VARCHAR)}], recursive := true)
    FROM messages
), before AS (
    SELECT m.id, p.id AS previous, m.old_admin_no AS admin_no, m.message_ref, p.message_ref AS previous_ref,
           rank() OVER (PARTITION BY m.id ORDER BY p.sent DESC, p.message_ref DESC) AS place
    FROM messages AS m JOIN messages AS p ON p.new_admin_no = m.old_admin_no
     AND (p.sent < m.sent OR p.sent = m.sent AND p.message_ref < m.message_ref)
)
SELECT DISTINCT admin_no, message_ref, previous_ref, name AS column_name, value AS old_value
FROM (
    SELECT b.id, b.admin_no, b.message_ref, b.previous_ref, o.name, o.value,
           bool_or(coalesce(lower(replace(o.value, ' ', '')) = lower(replace(n.value, ' ', '')), false)) AS agrees
    FROM before AS b JOIN old_values AS o ON o.id = b.id JOIN new_values AS n ON n.id = b.previous AND n.name = o.name
    WHERE b.place = 1 AND o.value IS NOT NULL
    GROUP BY ALL)
WHERE NOT agrees
