-- uses: kpi_underwriting, kpi_claims, risk_factor_profile
SELECT (SELECT list(DISTINCT product_type ORDER BY product_type) FROM kpi_underwriting WHERE product_type IS NOT NULL) AS products,
       (SELECT list(DISTINCT claim_type ORDER BY claim_type) FROM kpi_claims WHERE claim_type IS NOT NULL) AS claim_types,
       (SELECT list(DISTINCT product_type ORDER BY product_type) FROM kpi_claims WHERE product_type IS NOT NULL) AS claim_products,
       (SELECT list(DISTINCT product_type ORDER BY product_type) FROM risk_factor_profile WHERE product_type IS NOT NULL) AS factor_products,
       (SELECT min(month) FROM kpi_underwriting) AS first_month,
       (SELECT max(month) FROM kpi_underwriting) AS last_month
