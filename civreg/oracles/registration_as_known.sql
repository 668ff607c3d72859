-- Each person's last registration row notified by 2014-01-01, in (notified_at, seq) order.
SELECT DISTINCT ON (person_id) person_id, municipality, registered_on, notified_at, seq
FROM {{load_registration_history}} AS h
WHERE notified_at <= TIMESTAMP '2014-01-01 00:00:00'
ORDER BY person_id, notified_at DESC, seq DESC
