-- Expected final cost per product and incident month, as of the end of November 2026.
WITH known AS (
  SELECT claim_id, product_type, CAST(date_trunc('month', incident_date) AS DATE) AS m
  FROM claims c JOIN policies p USING (policy_id)
  WHERE c._deleted IS NOT TRUE AND p._deleted IS NOT TRUE AND incident_date < DATE '2026-12-01'
), paid AS (
  SELECT product_type, m, greatest(date_diff('month', m, payment_date), 0) AS a, amount
  FROM known JOIN claim_payments USING (claim_id)
  WHERE _deleted IS NOT TRUE AND payment_date < DATE '2026-12-01'
), grid AS (
  SELECT product_type, m, claims, unnest(range(date_diff('month', m, DATE '2026-11-01') + 1)) AS a
  FROM (SELECT product_type, m, count(*) AS claims FROM known GROUP BY ALL)
), c AS (
  SELECT g.product_type, g.m, g.a, any_value(claims) AS claims, coalesce(sum(amount), 0) AS total
  FROM grid g LEFT JOIN paid p ON p.product_type = g.product_type AND p.m = g.m AND p.a <= g.a GROUP BY ALL
), f AS (
  SELECT x.product_type, x.a, CASE WHEN sum(x.total) > 0 THEN CAST(sum(y.total) AS DOUBLE) / CAST(sum(x.total) AS DOUBLE) ELSE 1 END AS growth
  FROM c x JOIN c y ON x.product_type = y.product_type AND x.m = y.m AND y.a = x.a + 1 GROUP BY ALL
), latest AS (
  SELECT * FROM c QUALIFY a = max(a) OVER (PARTITION BY product_type, m)
)
SELECT product_type, incident_month, claims, paid_to_date, factor, CAST(paid_to_date AS DOUBLE) * factor AS ultimate
FROM (
  SELECT product_type, m AS incident_month, claims, CAST(total AS DECIMAL(38, 2)) AS paid_to_date,
         coalesce((SELECT product(growth) FROM f WHERE f.product_type = l.product_type AND f.a >= l.a), 1) AS factor
  FROM latest l)
