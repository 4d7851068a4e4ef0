-- Soft-deleted rows of each landed table.
SELECT 'customers' AS tbl, count(*) FILTER (WHERE _deleted) AS deleted_rows FROM customers
UNION ALL SELECT 'underwriters', count(*) FILTER (WHERE _deleted) FROM underwriters
UNION ALL SELECT 'adjusters', count(*) FILTER (WHERE _deleted) FROM adjusters
UNION ALL SELECT 'policies', count(*) FILTER (WHERE _deleted) FROM policies
UNION ALL SELECT 'underwriting_decisions', count(*) FILTER (WHERE _deleted) FROM underwriting_decisions
UNION ALL SELECT 'claims', count(*) FILTER (WHERE _deleted) FROM claims
UNION ALL SELECT 'claim_payments', count(*) FILTER (WHERE _deleted) FROM claim_payments
UNION ALL SELECT 'risk_factors', count(*) FILTER (WHERE _deleted) FROM risk_factors
