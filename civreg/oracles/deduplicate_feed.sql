-- One copy of every distinct message row.
SELECT DISTINCT * FROM change_feed
