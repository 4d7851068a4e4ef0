-- uses: customer_risk
WITH b AS (
  SELECT *, CASE WHEN credit_score > 299 AND credit_score <= 500 THEN '300-500'
                 WHEN credit_score > 500 AND credit_score <= 600 THEN '501-600'
                 WHEN credit_score > 600 AND credit_score <= 700 THEN '601-700'
                 WHEN credit_score > 700 AND credit_score <= 800 THEN '701-800'
                 WHEN credit_score > 800 AND credit_score <= 851 THEN '801-850' END AS credit_band
  FROM customer_risk WHERE total_claims > 0
), g AS (
  SELECT credit_band, sum(loss_ratio) / count(loss_ratio) AS avg_loss_ratio,
         count(*) AS customer_count,
         CAST(sum(total_premium) AS DOUBLE) / count(total_premium) AS avg_premium
  FROM b WHERE credit_band IS NOT NULL GROUP BY credit_band
)
SELECT *, avg_loss_ratio > 50 AS highlighted FROM g ORDER BY credit_band
