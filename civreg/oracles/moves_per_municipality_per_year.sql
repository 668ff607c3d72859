-- Moves into and out of each municipality per year of the move date.
WITH moves AS (SELECT * FROM {{municipal_moves}} AS m WHERE moved_on IS NOT NULL)
SELECT municipality, CAST(year AS INTEGER) AS year, sum(i) AS moves_in, sum(o) AS moves_out
FROM (
    SELECT to_municipality AS municipality, year(moved_on) AS year, 1 AS i, 0 AS o FROM moves
    UNION ALL
    SELECT from_municipality, year(moved_on), 0, 1 FROM moves
)
GROUP BY municipality, year
