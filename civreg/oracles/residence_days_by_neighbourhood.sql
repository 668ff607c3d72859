-- Days that persons lived in each neighbourhood per calendar year, up to 2017 and their death.
WITH winners AS (
    SELECT DISTINCT ON (person_id, valid_at) person_id, seq, valid_at
    FROM {{load_address_history}} AS h
    WHERE valid_at IS NOT NULL
    ORDER BY person_id, valid_at, notified_at DESC, seq DESC
), deaths AS (
    SELECT DISTINCT ON (person_id) person_id, died_on
    FROM {{load_death_history}} AS d
    ORDER BY person_id, notified_at DESC, seq DESC
), stays AS (
    SELECT w.person_id, w.seq, w.valid_at AS starts,
           least(lead(w.valid_at) OVER (PARTITION BY w.person_id ORDER BY w.valid_at), d.died_on, TIMESTAMP '2017-01-01') AS ends
    FROM winners AS w LEFT JOIN deaths AS d USING (person_id)
), years AS (
    SELECT CAST(y AS INTEGER) AS year, make_timestamp(y, 1, 1, 0, 0, 0) AS first, make_timestamp(y + 1, 1, 1, 0, 0, 0) AS next
    FROM range(1000, 2017) AS r(y)
)
SELECT y.year, e.neighbourhood_id, max(e.neighbourhood_code) AS neighbourhood_code,
       CAST(sum(date_diff('day', greatest(s.starts, y.first), least(s.ends, y.next))) AS BIGINT) AS days,
       count(DISTINCT s.person_id) AS persons
FROM stays AS s
JOIN years AS y ON s.starts < y.next AND s.ends > y.first
JOIN {{enrich_address_history}} AS e ON e.person_id = s.person_id AND e.seq = s.seq
WHERE s.starts < s.ends
GROUP BY y.year, e.neighbourhood_id
