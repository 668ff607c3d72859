-- Births and deaths per year from each person's final birth and death dates.
WITH b AS (
    SELECT DISTINCT ON (person_id) person_id, born_on FROM {{load_birth_history}} AS h
    ORDER BY person_id, notified_at DESC, seq DESC
), d AS (
    SELECT DISTINCT ON (person_id) person_id, died_on FROM {{load_death_history}} AS h
    ORDER BY person_id, notified_at DESC, seq DESC
), years AS (
    SELECT year(born_on) AS year, 1 AS births, 0 AS deaths FROM b WHERE born_on IS NOT NULL
    UNION ALL
    SELECT year(died_on), 0, 1 FROM d WHERE died_on IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, sum(births) AS births, sum(deaths) AS deaths FROM years GROUP BY year
