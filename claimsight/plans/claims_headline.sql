-- uses: claims_slice
WITH s AS (
  SELECT CAST(coalesce(sum(total_claims), 0) AS BIGINT) AS total_claims,
         coalesce(sum(total_approved), 0) AS appr, coalesce(sum(fraud_flags), 0) AS fraud,
         coalesce(sum(settled_claims), 0) AS settled,
         CAST(coalesce(sum(high_priority_claims), 0) AS BIGINT) AS high_priority
  FROM claims_slice
)
SELECT total_claims,
       CASE WHEN total_claims > 0 THEN CAST(appr AS DOUBLE) / total_claims ELSE 0.0 END AS avg_claim,
       CASE WHEN total_claims > 0 THEN 100.0 * fraud / total_claims ELSE 0.0 END AS fraud_rate,
       CASE WHEN total_claims > 0 THEN 100.0 * settled / total_claims ELSE 0.0 END AS settlement_rate,
       high_priority
FROM s
