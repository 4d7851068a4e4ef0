-- uses: loss_ratio_monthly
WITH g AS (
  SELECT product_type, CAST(sum(coalesce(incurred_losses, 0)) AS DECIMAL(38,2)) AS incurred,
         CAST(sum(earned_premium) AS DECIMAL(38,2)) AS premium
  FROM loss_ratio_monthly GROUP BY product_type
), r AS (
  SELECT *, CASE WHEN premium <> 0 THEN
              round_even(CAST(incurred * 100 AS DOUBLE) / CAST(premium AS DOUBLE), 1) END AS loss_ratio
  FROM g
)
SELECT *, loss_ratio > 50 AS highlighted FROM r ORDER BY loss_ratio DESC NULLS LAST, product_type
