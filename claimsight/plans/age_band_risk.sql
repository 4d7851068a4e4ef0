-- uses: customer_risk
WITH b AS (
  SELECT *, CASE WHEN customer_age > 17 AND customer_age <= 25 THEN '18-25'
                 WHEN customer_age > 25 AND customer_age <= 35 THEN '26-35'
                 WHEN customer_age > 35 AND customer_age <= 45 THEN '36-45'
                 WHEN customer_age > 45 AND customer_age <= 55 THEN '46-55'
                 WHEN customer_age > 55 AND customer_age <= 65 THEN '56-65'
                 WHEN customer_age > 65 AND customer_age <= 100 THEN '65+' END AS age_band
  FROM customer_risk
), g AS (
  SELECT age_band, count(*) AS customers,
         sum(avg_risk_score) / count(avg_risk_score) AS avg_risk,
         CAST(coalesce(sum(total_claims), 0) AS BIGINT) AS claim_count,
         CAST(sum(total_premium) AS DOUBLE) / count(total_premium) AS avg_premium
  FROM b WHERE age_band IS NOT NULL GROUP BY age_band
)
SELECT *, round_even(CAST(claim_count AS DOUBLE) / customers, 2) AS claim_rate
FROM g ORDER BY age_band
