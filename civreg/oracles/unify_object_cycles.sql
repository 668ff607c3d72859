-- The three object cycle tables as one table of object versions.
SELECT 'dwelling' AS object_kind, object_id, cycle_no, neighbourhood_id, begin_at AS valid_at FROM dwelling_cycles
UNION ALL
SELECT 'berth', object_id, cycle_no, neighbourhood_id, valid_from FROM berth_cycles
UNION ALL
SELECT 'pitch', object_id, cycle_no, neighbourhood_id, CAST(start_date AS TIMESTAMP) FROM pitch_cycles
