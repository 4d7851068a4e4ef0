-- Claims whose last arrival is within five minutes before the latest arrival.
WITH n AS (SELECT max(_updated_at) - INTERVAL 5 MINUTE AS cutoff FROM claims)
SELECT n.cutoff, (SELECT count(*) FROM claims WHERE _updated_at > n.cutoff) AS recent_rows FROM n
