-- uses: underwriting_detail, risk_factor_summary, claims_detail, claim_payments_summary, customer_360, kpi_underwriting, kpi_claims, loss_ratio_monthly, fraud_summary, geographic_summary, underwriter_performance, adjuster_performance
SELECT 'underwriting_detail' AS view, 'curated' AS layer, count(*) AS row_count FROM underwriting_detail
UNION ALL SELECT 'risk_factor_summary', 'curated', count(*) FROM risk_factor_summary
UNION ALL SELECT 'claims_detail', 'curated', count(*) FROM claims_detail
UNION ALL SELECT 'claim_payments_summary', 'curated', count(*) FROM claim_payments_summary
UNION ALL SELECT 'customer_360', 'curated', count(*) FROM customer_360
UNION ALL SELECT 'kpi_underwriting', 'analytics', count(*) FROM kpi_underwriting
UNION ALL SELECT 'kpi_claims', 'analytics', count(*) FROM kpi_claims
UNION ALL SELECT 'loss_ratio_monthly', 'analytics', count(*) FROM loss_ratio_monthly
UNION ALL SELECT 'fraud_summary', 'analytics', count(*) FROM fraud_summary
UNION ALL SELECT 'geographic_summary', 'analytics', count(*) FROM geographic_summary
UNION ALL SELECT 'underwriter_performance', 'analytics', count(*) FROM underwriter_performance
UNION ALL SELECT 'adjuster_performance', 'analytics', count(*) FROM adjuster_performance
