-- The codes of identifier types and sexes, and all others that the data hold, with their uses.
WITH codes(code_table, type_id, abbreviation, label) AS (
    VALUES ('identifier_type', 1, 'BSN', 'Burgerservice nummer'), ('identifier_type', 2, 'AN', 'A nummer'),
           ('identifier_type', 3, 'SV', 'Sleutelverzendend'), ('sex', 1, 'M', 'Man'), ('sex', 2, 'V', 'Vrouw'),
           ('sex', 3, 'O', 'Onbekend')
), uses AS (
    SELECT 'identifier_type' AS code_table, CAST(type_id AS VARCHAR) AS code, count(*) AS uses
    FROM crosswalk WHERE type_id IS NOT NULL GROUP BY type_id
    UNION ALL
    SELECT 'sex', sex, count(*)
    FROM (SELECT old_sex AS sex FROM change_feed UNION ALL SELECT new_sex FROM change_feed UNION ALL SELECT sex FROM snapshots)
    WHERE sex IS NOT NULL GROUP BY sex
)
SELECT coalesce(c.code_table, u.code_table) AS code_table,
       coalesce(c.type_id, CASE WHEN u.code_table = 'identifier_type' THEN CAST(u.code AS INTEGER) END) AS type_id,
       coalesce(c.abbreviation, CASE WHEN u.code_table = 'sex' THEN u.code END) AS abbreviation, c.label,
       CASE WHEN c.code_table IS NOT NULL THEN TIMESTAMP '1900-01-01' END AS valid_from, NULL::TIMESTAMP AS valid_to,
       coalesce(u.uses, 0) AS uses
FROM codes AS c FULL JOIN uses AS u
  ON u.code_table = c.code_table AND u.code = CASE c.code_table WHEN 'sex' THEN c.abbreviation ELSE CAST(c.type_id AS VARCHAR) END
