-- Written premium by effective month against incurred losses by reported month.
WITH w AS (
  SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month, sum(premium_amount) AS wp
  FROM policies WHERE _deleted = false GROUP BY 1
), i AS (
  SELECT CAST(date_trunc('month', reported_date) AS DATE) AS month, sum(approved_amount) AS il
  FROM claims WHERE _deleted = false GROUP BY 1
)
SELECT coalesce(w.month, i.month) AS month,
       CAST(coalesce(wp, 0) AS DECIMAL(38,2)) AS written_premium,
       CAST(coalesce(il, 0) AS DECIMAL(38,2)) AS incurred_losses
FROM w FULL OUTER JOIN i ON w.month = i.month
ORDER BY 1
