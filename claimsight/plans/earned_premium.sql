-- Premium earned per month and product, from every single day that a policy covers.
WITH terms AS (
  SELECT policy_id, product_type, premium_amount, effective_date AS first_day,
         greatest(date_diff('day', effective_date, expiration_date), 1) AS days
  FROM policies WHERE _deleted IS NOT TRUE
), covered AS (
  SELECT policy_id, product_type, premium_amount, days, unnest(range(days)) AS nth, first_day
  FROM terms
), months AS (
  SELECT policy_id, product_type, premium_amount, days,
         CAST(date_trunc('month', first_day + CAST(nth AS INTEGER)) AS DATE) AS month,
         count(*) AS covered_days, max(nth) + 1 AS through
  FROM covered GROUP BY ALL
), exact AS (
  SELECT *, CAST((2 * CAST(premium_amount * 100 AS BIGINT) * through + days) // (2 * days) AS BIGINT) AS so_far
  FROM months
)
SELECT month, product_type, count(*) AS policies, CAST(sum(covered_days) AS BIGINT) AS covered_days,
       CAST(CAST(sum(so_far - before) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(38, 2)) AS earned_premium,
       CAST(CAST(sum(CAST(premium_amount * 100 AS BIGINT) - so_far) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(38, 2)) AS unearned_premium
FROM (SELECT *, lag(so_far, 1, 0) OVER (PARTITION BY policy_id ORDER BY month) AS before FROM exact)
GROUP BY month, product_type
