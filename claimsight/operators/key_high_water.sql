-- Largest primary key of each non-staff table, tombstones included.
SELECT 'customer_id' AS key_name, max(customer_id) AS max_id FROM customers
UNION ALL SELECT 'policy_id', max(policy_id) FROM policies
UNION ALL SELECT 'claim_id', max(claim_id) FROM claims
UNION ALL SELECT 'payment_id', max(payment_id) FROM claim_payments
UNION ALL SELECT 'factor_id', max(factor_id) FROM risk_factors
UNION ALL SELECT 'decision_id', max(decision_id) FROM underwriting_decisions
