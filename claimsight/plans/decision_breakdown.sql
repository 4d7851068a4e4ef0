-- uses: underwriting_slice
WITH s AS (
  SELECT CAST(coalesce(sum(approved), 0) AS BIGINT) AS a, CAST(coalesce(sum(declined), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(referred), 0) AS BIGINT) AS r, CAST(coalesce(sum(counter_offers), 0) AS BIGINT) AS c
  FROM underwriting_slice
)
SELECT 1 AS position, 'Approved' AS decision, a AS decision_count FROM s
UNION ALL SELECT 2, 'Declined', d FROM s
UNION ALL SELECT 3, 'Referred', r FROM s
UNION ALL SELECT 4, 'Counter-Offer', c FROM s
ORDER BY position
