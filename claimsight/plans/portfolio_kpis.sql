-- One-row portfolio headline over strictly live policies and claims.
WITH p AS (
  SELECT count(*) FILTER (WHERE status = 'ACTIVE') AS active_policies,
         sum(premium_amount) AS prem, count(DISTINCT customer_id) AS total_customers
  FROM policies WHERE _deleted = false
), c AS (
  SELECT count(*) FILTER (WHERE status IN ('OPEN', 'UNDER_REVIEW')) AS open_claims,
         CAST(sum(approved_amount) AS DECIMAL(38,2)) AS total_incurred
  FROM claims WHERE _deleted = false
)
SELECT active_policies, CAST(round(prem, 0) AS DECIMAL(38,0)) AS total_premium, open_claims,
       CASE WHEN prem > 0 THEN
         sign(total_incurred) * ((abs(CAST(total_incurred * 100 AS HUGEINT)) * 2000
                                  + CAST(prem * 100 AS HUGEINT))
                                 // (2 * CAST(prem * 100 AS HUGEINT))) / 10.0
       END AS loss_ratio,
       total_customers, total_incurred
FROM p, c
