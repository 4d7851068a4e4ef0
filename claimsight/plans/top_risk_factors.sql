-- uses: risk_factor_profile
SELECT factor_type, sum(factor_count) AS total, sum(avg_impact) / count(avg_impact) AS avg_impact
FROM risk_factor_profile GROUP BY factor_type ORDER BY total DESC, factor_type LIMIT 10
