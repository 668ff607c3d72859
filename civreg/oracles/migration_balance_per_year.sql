-- Immigrations, emigrations and balance per year and country.
SELECT CAST(year(settled_on) AS INTEGER) AS year, country,
       count(*) FILTER (WHERE direction = 1) AS immigrations,
       count(*) FILTER (WHERE direction = 0) AS emigrations,
       count(*) FILTER (WHERE direction = 1) - count(*) FILTER (WHERE direction = 0) AS balance
FROM {{migration_moves}} AS m
WHERE settled_on IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
