-- Structural faults of the address register, per rule and number or object.
WITH copies AS (
    SELECT number_id, street_id, postcode, house_no, house_letter, house_suffix, valid_at, status, count(*) AS n
    FROM address_numbers GROUP BY ALL
), cycles AS (
    SELECT object_id, neighbourhood_id FROM dwelling_cycles
    UNION ALL SELECT object_id, neighbourhood_id FROM berth_cycles
    UNION ALL SELECT object_id, neighbourhood_id FROM pitch_cycles
), current_nbh AS (SELECT DISTINCT neighbourhood_id FROM neighbourhoods WHERE valid_to IS NULL)
SELECT 'repeated_version' AS rule, number_id AS id, sum(n) AS cases FROM copies WHERE n >= 2 GROUP BY number_id
UNION ALL
SELECT 'conflicting_version', number_id, sum(d) FROM (
    SELECT number_id, valid_at, count(*) AS d FROM copies GROUP BY number_id, valid_at HAVING count(*) >= 2
) GROUP BY number_id
UNION ALL
SELECT 'null_status', number_id, count(*) FROM address_numbers WHERE status IS NULL GROUP BY number_id
UNION ALL
SELECT 'unknown_street', number_id, count(*) FROM address_numbers
WHERE street_id IS NULL OR street_id NOT IN (SELECT street_id FROM streets WHERE street_id IS NOT NULL)
GROUP BY number_id
UNION ALL
SELECT 'no_object', number_id, count(*) FROM address_numbers
WHERE number_id IS NULL OR number_id NOT IN (SELECT number_id FROM object_links WHERE number_id IS NOT NULL)
GROUP BY number_id
UNION ALL
SELECT 'no_cycle', object_id, count(*) FROM object_links
WHERE object_id IS NULL OR object_id NOT IN (SELECT object_id FROM cycles WHERE object_id IS NOT NULL)
GROUP BY object_id
UNION ALL
SELECT 'retired_neighbourhood', object_id, count(*) FROM cycles
WHERE neighbourhood_id IS NOT NULL AND neighbourhood_id NOT IN (SELECT neighbourhood_id FROM current_nbh)
GROUP BY object_id
