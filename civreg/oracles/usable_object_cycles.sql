-- Object versions without a neighbourhood or in a current one.
WITH cycles AS (
    SELECT 'dwelling' AS object_kind, object_id, cycle_no, neighbourhood_id, begin_at AS valid_at FROM dwelling_cycles
    UNION ALL
    SELECT 'berth', object_id, cycle_no, neighbourhood_id, valid_from FROM berth_cycles
    UNION ALL
    SELECT 'pitch', object_id, cycle_no, neighbourhood_id, CAST(start_date AS TIMESTAMP) FROM pitch_cycles
), current_nbh AS (
    SELECT neighbourhood_id, min(district_code || code) AS neighbourhood_code
    FROM neighbourhoods WHERE valid_to IS NULL GROUP BY neighbourhood_id
)
SELECT c.object_kind, c.object_id, c.cycle_no, c.neighbourhood_id, n.neighbourhood_code, c.valid_at
FROM cycles AS c LEFT JOIN current_nbh AS n USING (neighbourhood_id)
WHERE c.neighbourhood_id IS NULL OR n.neighbourhood_code IS NOT NULL
