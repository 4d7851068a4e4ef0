-- Strictly live policies by product, largest premium first.
SELECT product_type, count(*) AS policy_count,
       CAST(round(sum(premium_amount), 0) AS DECIMAL(38,0)) AS total_premium,
       CAST(round(sum(coverage_amount), 0) AS DECIMAL(38,0)) AS total_coverage
FROM policies WHERE _deleted = false
GROUP BY product_type ORDER BY total_premium DESC, product_type
