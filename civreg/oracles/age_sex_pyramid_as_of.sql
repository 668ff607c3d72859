-- Active persons on 2016-01-01 by five-year age band and sex as known then.
WITH k AS (SELECT TIMESTAMP '2016-01-01 00:00:00' AS at),
b AS (SELECT DISTINCT ON (person_id) person_id, born_on FROM {{load_birth_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
s AS (SELECT DISTINCT ON (person_id) person_id, type_id FROM {{load_sex_history}} AS h, k
      WHERE notified_at <= k.at ORDER BY person_id, notified_at DESC, seq DESC),
rows AS (
    SELECT a.person_id, s.type_id AS sex_type_id,
           CASE WHEN b.born_on IS NULL OR b.born_on > k.at THEN NULL
                ELSE least(CAST(floor(date_sub('year', b.born_on, k.at) / 5) * 5 AS INTEGER), 95) END AS age_band
    FROM {{active_persons}} AS a CROSS JOIN k
    LEFT JOIN b USING (person_id) LEFT JOIN s USING (person_id)
)
SELECT age_band, sex_type_id, count(DISTINCT person_id) AS persons FROM rows GROUP BY ALL
