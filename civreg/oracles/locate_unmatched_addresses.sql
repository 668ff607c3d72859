-- Every probe without a lookup result against all numbers of its postcode, else of its street.
WITH unmatched AS (
    SELECT probe_id, as_of, house_no, street_code, upper(regexp_replace(postcode, '\s', '', 'g')) AS postcode
    FROM address_probes WHERE probe_id NOT IN (SELECT probe_id FROM {{lookup_addresses}} AS l)
), current_nbh AS (
    SELECT neighbourhood_id, min(district_code || code) AS neighbourhood_code
    FROM neighbourhoods WHERE valid_to IS NULL GROUP BY neighbourhood_id
), cycles AS (
    SELECT c.*, n.neighbourhood_code
    FROM {{unify_object_cycles}} AS c LEFT JOIN current_nbh AS n USING (neighbourhood_id)
    WHERE c.neighbourhood_id IS NULL OR n.neighbourhood_code IS NOT NULL
), in_force AS (
    SELECT DISTINCT ON (u.as_of, n.number_id) u.as_of, n.*
    FROM (SELECT DISTINCT as_of FROM unmatched) AS u JOIN address_numbers AS n ON n.valid_at <= u.as_of
    ORDER BY u.as_of, n.number_id, n.valid_at DESC, n.status DESC NULLS LAST, n.postcode NULLS LAST,
             n.house_letter NULLS LAST, n.house_suffix NULLS LAST, n.street_id, n.house_no
), candidates AS (
    SELECT f.as_of, f.number_id, f.house_no, s.street_code, upper(regexp_replace(f.postcode, '\s', '', 'g')) AS postcode
    FROM in_force AS f
    LEFT JOIN (SELECT street_id, min(street_code) AS street_code FROM streets GROUP BY street_id) AS s USING (street_id)
    WHERE f.status IN (10, 13) AND EXISTS (
        SELECT 1 FROM object_links AS l JOIN cycles AS c USING (object_id)
        WHERE l.number_id = f.number_id AND c.valid_at <= f.as_of)
), matched AS (
    SELECT u.probe_id, u.as_of, 'postcode' AS matched_by, c.number_id, c.house_no, abs(c.house_no - u.house_no) AS gap
    FROM unmatched AS u JOIN candidates AS c ON c.as_of = u.as_of AND c.postcode = u.postcode
    UNION ALL
    SELECT u.probe_id, u.as_of, 'street', c.number_id, c.house_no, abs(c.house_no - u.house_no)
    FROM unmatched AS u JOIN candidates AS c ON c.as_of = u.as_of AND c.street_code = u.street_code
), nearest AS (
    SELECT DISTINCT ON (probe_id) * FROM matched ORDER BY probe_id, matched_by, gap, house_no, number_id
)
SELECT DISTINCT ON (n.probe_id) n.probe_id, n.matched_by, n.number_id, n.gap, c.object_id, c.neighbourhood_id,
       c.neighbourhood_code
FROM nearest AS n
JOIN (SELECT DISTINCT object_id, number_id FROM object_links) AS l USING (number_id)
JOIN cycles AS c ON c.object_id = l.object_id AND c.valid_at <= n.as_of
ORDER BY n.probe_id, c.object_id, date_sub('day', c.valid_at, n.as_of), c.cycle_no DESC, c.neighbourhood_id NULLS FIRST
