-- The running quarantine after all input: the same rows as the batch check.
SELECT * FROM {{quarantine_feed_values}} AS q
