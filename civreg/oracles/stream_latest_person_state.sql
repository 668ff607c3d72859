-- Each linked person's new-image values from the message with the greatest (time, message_ref).
WITH msgs AS (
    SELECT *,
           CASE WHEN regexp_full_match(rpad(substr(message_time, 1, 16), 16, '0'), '[0-9]{16}')
                THEN try_strptime(rpad(substr(message_time, 1, 16), 16, '0') || '0', '%Y%m%d%H%M%S%g') END AS t
    FROM change_feed WHERE kind IN ('T', 'W', 'C')
), linked AS (
    SELECT DISTINCT c.person_id, m.t, m.message_ref, m.new_municipality, m.new_street_code, m.new_house_no,
           m.new_house_letter, m.new_house_suffix, m.new_postcode
    FROM msgs AS m JOIN crosswalk AS c ON c.person_id IS NOT NULL
     AND (c.code = m.new_admin_no OR c.code = m.new_citizen_no)
    WHERE m.t IS NOT NULL
)
SELECT DISTINCT ON (person_id) person_id, t AS notified_at, message_ref, new_municipality AS municipality,
       new_street_code AS street_code, new_house_no AS house_no, new_house_letter AS house_letter,
       new_house_suffix AS house_suffix, new_postcode AS postcode
FROM linked
ORDER BY person_id, t DESC, message_ref DESC, municipality DESC NULLS LAST, street_code DESC NULLS LAST,
         house_no DESC NULLS LAST, house_letter DESC NULLS LAST, house_suffix DESC NULLS LAST,
         postcode DESC NULLS LAST
