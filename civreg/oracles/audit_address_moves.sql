-- Municipal moves with no address starting on the move day.
SELECT m.person_id, m.seq, m.moved_on
FROM {{municipal_moves}} AS m
WHERE m.moved_on IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM {{load_address_history}} AS a
      WHERE a.person_id = m.person_id AND CAST(a.valid_at AS DATE) = CAST(m.moved_on AS DATE))
