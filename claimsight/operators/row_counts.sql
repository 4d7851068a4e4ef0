-- All rows of each landed table, tombstones included.
SELECT 'customers' AS tbl, count(*) AS cnt FROM customers
UNION ALL SELECT 'underwriters', count(*) FROM underwriters
UNION ALL SELECT 'adjusters', count(*) FROM adjusters
UNION ALL SELECT 'policies', count(*) FROM policies
UNION ALL SELECT 'underwriting_decisions', count(*) FROM underwriting_decisions
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'claim_payments', count(*) FROM claim_payments
UNION ALL SELECT 'risk_factors', count(*) FROM risk_factors
