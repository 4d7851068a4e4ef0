-- Clamped policy risk scores with tiers and review eligibility.
WITH c AS (
  SELECT policy_id, risk_score,
         CAST(CASE WHEN risk_score IS NULL THEN NULL
                   WHEN risk_score < 1 THEN 1 WHEN risk_score > 100 THEN 100
                   ELSE risk_score END AS DECIMAL(5,2)) AS clamped_score
  FROM policies
), t AS (
  SELECT *, CASE WHEN clamped_score IS NULL THEN NULL WHEN clamped_score < 25 THEN 'LOW'
                 WHEN clamped_score < 50 THEN 'MEDIUM' WHEN clamped_score < 75 THEN 'HIGH'
                 ELSE 'VERY_HIGH' END AS risk_tier
  FROM c
)
SELECT *, CASE WHEN risk_tier IS NULL THEN NULL ELSE risk_tier IN ('HIGH', 'VERY_HIGH') END AS review_eligible
FROM t
