-- uses: claims_slice
WITH s AS (
  SELECT CAST(coalesce(sum(open_claims), 0) AS BIGINT) AS o,
         CAST(coalesce(sum(under_review_claims), 0) AS BIGINT) AS u,
         CAST(coalesce(sum(approved_claims), 0) AS BIGINT) AS a,
         CAST(coalesce(sum(settled_claims), 0) AS BIGINT) AS s,
         CAST(coalesce(sum(denied_claims), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(closed_claims), 0) AS BIGINT) AS c
  FROM claims_slice
)
SELECT 1 AS position, 'Open' AS status, o AS claim_count FROM s
UNION ALL SELECT 2, 'Under Review', u FROM s
UNION ALL SELECT 3, 'Approved', a FROM s
UNION ALL SELECT 4, 'Settled', s FROM s
UNION ALL SELECT 5, 'Denied', d FROM s
UNION ALL SELECT 6, 'Closed', c FROM s
ORDER BY position
