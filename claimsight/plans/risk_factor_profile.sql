-- Strictly live factors joined to strictly live policies, by type, value and product.
WITH g AS (
  SELECT rf.factor_type, rf.factor_value, p.product_type, count(*) AS factor_count,
         sum(rf.impact_score) AS s, count(rf.impact_score) AS n, max(rf.impact_score) AS max_impact
  FROM risk_factors rf
  JOIN policies p ON p.policy_id = rf.policy_id AND p._deleted = false
  WHERE rf._deleted = false
  GROUP BY 1, 2, 3
)
SELECT factor_type, factor_value, product_type, factor_count,
       sign(s) * ((abs(CAST(s * 100 AS HUGEINT)) * 2 + n) // (2 * n)) / 100.0 AS avg_impact,
       max_impact
FROM g ORDER BY factor_count DESC, factor_type, factor_value, product_type
