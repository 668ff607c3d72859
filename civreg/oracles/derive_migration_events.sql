-- Settlement country, raw date and direction per image.
WITH f AS (
    SELECT message_ref,
           coalesce(old_immigration_country, old_emigration_country) AS oc,
           coalesce(new_immigration_country, new_emigration_country) AS nc,
           old_emigration_country AS oe, new_emigration_country AS ne,
           old_relation_date AS orl, new_relation_date AS nrl, old_settled_date AS os, new_settled_date AS ns
    FROM change_feed
)
SELECT message_ref, 0 AS image, oc AS country, CASE WHEN oc = oe THEN orl ELSE os END AS settled_date,
       CASE WHEN nc = ne THEN 0 ELSE 1 END AS direction
FROM f
UNION ALL
SELECT message_ref, 1, nc, CASE WHEN nc = ne THEN nrl ELSE ns END, CASE WHEN nc = ne THEN 0 ELSE 1 END
FROM f
