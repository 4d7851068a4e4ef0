-- uses: underwriting_slice
SELECT month, product_type, sum(approved) AS approved, sum(total_decisions) AS total,
       round_even(100.0 * sum(approved) / sum(total_decisions), 1) AS approval_rate
FROM underwriting_slice GROUP BY month, product_type ORDER BY month, product_type
