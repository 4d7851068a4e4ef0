-- uses: risk_factor_profile
SELECT product_type, factor_type, sum(factor_count) AS factor_count,
       sum(avg_impact) / count(avg_impact) AS avg_impact
FROM risk_factor_profile GROUP BY product_type, factor_type
