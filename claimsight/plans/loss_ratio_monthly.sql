-- Monthly loss ratio by product from live claims and their live policies' premium.
WITH g AS (
  SELECT CAST(date_trunc('month', cl.reported_date) AS DATE) AS month, p.product_type,
         count(*) AS total_claims,
         CAST(sum(cl.approved_amount) AS DECIMAL(38,2)) AS incurred_losses,
         CAST(sum(p.premium_amount) AS DECIMAL(38,2)) AS earned_premium,
         CAST(sum(cl.approved_amount) AS DOUBLE) / count(cl.approved_amount) AS avg_claim_amount,
         sum(cl.estimated_amount) AS est
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  WHERE cl._deleted IS NOT TRUE
  GROUP BY 1, 2
)
SELECT month, product_type, total_claims, incurred_losses, earned_premium,
       CASE WHEN earned_premium > 0 THEN
         sign(incurred_losses) * ((abs(CAST(incurred_losses * 100 AS HUGEINT)) * 20000
                                   + CAST(earned_premium * 100 AS HUGEINT))
                                  // (2 * CAST(earned_premium * 100 AS HUGEINT))) / 100.0
       ELSE 0.0 END AS loss_ratio_pct,
       avg_claim_amount,
       CASE WHEN est > 0 THEN
         sign(incurred_losses) * ((abs(CAST(incurred_losses * 100 AS HUGEINT)) * 20000
                                   + CAST(est * 100 AS HUGEINT))
                                  // (2 * CAST(est * 100 AS HUGEINT))) / 100.0
       ELSE 0.0 END AS estimated_vs_approved
FROM g
