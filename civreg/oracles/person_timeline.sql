-- Every history row of a person in (notified_at, history, seq) order, with a payload summary.
WITH rows AS (
    SELECT person_id, 'birth' AS history, seq, notified_at,
           concat_ws(' ', 'birth', 'born_on=' || coalesce(CAST(born_on AS VARCHAR), 'null')) AS summary
    FROM {{load_birth_history}} AS b
    UNION ALL
    SELECT person_id, 'sex', seq, notified_at,
           concat_ws(' ', 'sex', 'type_id=' || coalesce(CAST(type_id AS VARCHAR), 'null'))
    FROM {{load_sex_history}} AS s
    UNION ALL
    SELECT person_id, 'registration', seq, notified_at,
           concat_ws(' ', 'registration', 'municipality=' || coalesce(CAST(municipality AS VARCHAR), 'null'),
                     'registered_on=' || coalesce(CAST(registered_on AS VARCHAR), 'null'))
    FROM {{load_registration_history}} AS r
    UNION ALL
    SELECT person_id, 'settlement', seq, notified_at,
           concat_ws(' ', 'settlement', 'country=' || coalesce(CAST(country AS VARCHAR), 'null'),
                     'direction=' || coalesce(CAST(direction AS VARCHAR), 'null'),
                     'settled_on=' || coalesce(CAST(settled_on AS VARCHAR), 'null'))
    FROM {{load_settlement_history}} AS t
    UNION ALL
    SELECT person_id, 'death', seq, notified_at,
           concat_ws(' ', 'death', 'died_on=' || coalesce(CAST(died_on AS VARCHAR), 'null'))
    FROM {{load_death_history}} AS d
    UNION ALL
    SELECT person_id, 'address', seq, notified_at,
           concat_ws(' ', 'address', 'street_code=' || coalesce(CAST(street_code AS VARCHAR), 'null'),
                     'house_no=' || coalesce(CAST(house_no AS VARCHAR), 'null'),
                     'house_letter=' || coalesce(house_letter, 'null'),
                     'house_suffix=' || coalesce(house_suffix, 'null'),
                     'postcode4=' || coalesce(CAST(postcode4 AS VARCHAR), 'null'),
                     'postcode2=' || coalesce(postcode2, 'null'),
                     'valid_at=' || coalesce(CAST(valid_at AS VARCHAR), 'null'))
    FROM {{load_address_history}} AS a
)
SELECT person_id, history, seq, notified_at,
       row_number() OVER (PARTITION BY person_id ORDER BY notified_at, history, seq) AS position, summary
FROM rows
