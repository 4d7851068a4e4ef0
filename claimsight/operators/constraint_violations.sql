-- Violations of the source constraints among live rows of each landed table.
SELECT tbl, rule, col, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'customers' AS tbl, 'primary_key' AS rule, 'customer_id' AS col, count(*) FILTER (WHERE customer_id IS NULL) + count(customer_id) - count(DISTINCT customer_id) AS violations FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'not_null', 'ssn_hash', count(*) FILTER (WHERE ssn_hash IS NULL) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'enum', 'gender', count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'O')) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'city', count(*) FILTER (WHERE length(city) > 100) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'occupation', count(*) FILTER (WHERE length(occupation) > 100) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'email', count(*) FILTER (WHERE length(email) > 255) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'address_line1', count(*) FILTER (WHERE length(address_line1) > 255) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'ssn_hash', count(*) FILTER (WHERE length(ssn_hash) > 64) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'zip_code', count(*) FILTER (WHERE length(zip_code) > 10) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'customers', 'length', 'state', count(*) FILTER (WHERE length(state) > 2) FROM (SELECT * FROM customers WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters' AS tbl, 'primary_key' AS rule, 'underwriter_id' AS col, count(*) FILTER (WHERE underwriter_id IS NULL) + count(underwriter_id) - count(DISTINCT underwriter_id) AS violations FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters' AS tbl, 'unique' AS rule, 'employee_id' AS col, count(employee_id) - count(DISTINCT employee_id) AS violations FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'not_null', 'underwriter_id', count(*) FILTER (WHERE underwriter_id IS NULL) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'not_null', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'not_null', 'specialization', count(*) FILTER (WHERE specialization IS NULL) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'enum', 'specialization', count(*) FILTER (WHERE specialization IS NOT NULL AND specialization NOT IN ('AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL', 'GENERAL')) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'length', 'first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'length', 'last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriters', 'length', 'employee_id', count(*) FILTER (WHERE length(employee_id) > 20) FROM (SELECT * FROM underwriters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters' AS tbl, 'primary_key' AS rule, 'adjuster_id' AS col, count(*) FILTER (WHERE adjuster_id IS NULL) + count(adjuster_id) - count(DISTINCT adjuster_id) AS violations FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters' AS tbl, 'unique' AS rule, 'employee_id' AS col, count(employee_id) - count(DISTINCT employee_id) AS violations FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'not_null', 'adjuster_id', count(*) FILTER (WHERE adjuster_id IS NULL) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'not_null', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'not_null', 'specialization', count(*) FILTER (WHERE specialization IS NULL) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'enum', 'specialization', count(*) FILTER (WHERE specialization IS NOT NULL AND specialization NOT IN ('AUTO', 'PROPERTY', 'LIABILITY', 'MEDICAL')) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'length', 'first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'length', 'last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'length', 'employee_id', count(*) FILTER (WHERE length(employee_id) > 20) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'adjusters', 'length', 'region', count(*) FILTER (WHERE length(region) > 50) FROM (SELECT * FROM adjusters WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies' AS tbl, 'primary_key' AS rule, 'policy_id' AS col, count(*) FILTER (WHERE policy_id IS NULL) + count(policy_id) - count(DISTINCT policy_id) AS violations FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies' AS tbl, 'unique' AS rule, 'policy_number' AS col, count(policy_number) - count(DISTINCT policy_number) AS violations FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'policy_number', count(*) FILTER (WHERE policy_number IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'product_type', count(*) FILTER (WHERE product_type IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'coverage_amount', count(*) FILTER (WHERE coverage_amount IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'premium_amount', count(*) FILTER (WHERE premium_amount IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'deductible', count(*) FILTER (WHERE deductible IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'effective_date', count(*) FILTER (WHERE effective_date IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'expiration_date', count(*) FILTER (WHERE expiration_date IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'not_null', 'underwriting_status', count(*) FILTER (WHERE underwriting_status IS NULL) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'enum', 'product_type', count(*) FILTER (WHERE product_type IS NOT NULL AND product_type NOT IN ('AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL')) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'enum', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('ACTIVE', 'EXPIRED', 'CANCELLED', 'SUSPENDED')) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'enum', 'underwriting_status', count(*) FILTER (WHERE underwriting_status IS NOT NULL AND underwriting_status NOT IN ('APPROVED', 'DECLINED', 'REFERRED', 'PENDING')) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'length', 'policy_number', count(*) FILTER (WHERE length(policy_number) > 20) FROM (SELECT * FROM policies WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions' AS tbl, 'primary_key' AS rule, 'decision_id' AS col, count(*) FILTER (WHERE decision_id IS NULL) + count(decision_id) - count(DISTINCT decision_id) AS violations FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'decision_id', count(*) FILTER (WHERE decision_id IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'underwriter_id', count(*) FILTER (WHERE underwriter_id IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'decision', count(*) FILTER (WHERE decision IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'risk_category', count(*) FILTER (WHERE risk_category IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'not_null', 'decision_date', count(*) FILTER (WHERE decision_date IS NULL) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'enum', 'decision', count(*) FILTER (WHERE decision IS NOT NULL AND decision NOT IN ('APPROVED', 'DECLINED', 'REFERRED', 'COUNTER_OFFER')) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'underwriting_decisions', 'enum', 'risk_category', count(*) FILTER (WHERE risk_category IS NOT NULL AND risk_category NOT IN ('LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH')) FROM (SELECT * FROM underwriting_decisions WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims' AS tbl, 'primary_key' AS rule, 'claim_id' AS col, count(*) FILTER (WHERE claim_id IS NULL) + count(claim_id) - count(DISTINCT claim_id) AS violations FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims' AS tbl, 'unique' AS rule, 'claim_number' AS col, count(claim_number) - count(DISTINCT claim_number) AS violations FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'claim_number', count(*) FILTER (WHERE claim_number IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'incident_date', count(*) FILTER (WHERE incident_date IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'reported_date', count(*) FILTER (WHERE reported_date IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'claim_type', count(*) FILTER (WHERE claim_type IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'not_null', 'priority', count(*) FILTER (WHERE priority IS NULL) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'enum', 'claim_type', count(*) FILTER (WHERE claim_type IS NOT NULL AND claim_type NOT IN ('COLLISION', 'THEFT', 'FIRE', 'WATER', 'LIABILITY', 'MEDICAL', 'PROPERTY')) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'enum', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OPEN', 'UNDER_REVIEW', 'APPROVED', 'DENIED', 'SETTLED', 'CLOSED')) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'enum', 'priority', count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('LOW', 'MEDIUM', 'HIGH', 'URGENT')) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claims', 'length', 'claim_number', count(*) FILTER (WHERE length(claim_number) > 20) FROM (SELECT * FROM claims WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments' AS tbl, 'primary_key' AS rule, 'payment_id' AS col, count(*) FILTER (WHERE payment_id IS NULL) + count(payment_id) - count(DISTINCT payment_id) AS violations FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'payment_date', count(*) FILTER (WHERE payment_date IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'not_null', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'enum', 'payment_type', count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('PARTIAL', 'FINAL', 'SUPPLEMENT')) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'enum', 'payment_method', count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('CHECK', 'ACH', 'WIRE')) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'claim_payments', 'length', 'payee_name', count(*) FILTER (WHERE length(payee_name) > 255) FROM (SELECT * FROM claim_payments WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors' AS tbl, 'primary_key' AS rule, 'factor_id' AS col, count(*) FILTER (WHERE factor_id IS NULL) + count(factor_id) - count(DISTINCT factor_id) AS violations FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'not_null', 'factor_id', count(*) FILTER (WHERE factor_id IS NULL) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'not_null', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'not_null', 'factor_type', count(*) FILTER (WHERE factor_type IS NULL) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'not_null', 'factor_value', count(*) FILTER (WHERE factor_value IS NULL) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'not_null', 'impact_score', count(*) FILTER (WHERE impact_score IS NULL) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'length', 'factor_value', count(*) FILTER (WHERE length(factor_value) > 255) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'length', 'factor_type', count(*) FILTER (WHERE length(factor_type) > 50) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'risk_factors', 'length', 'source', count(*) FILTER (WHERE length(source) > 50) FROM (SELECT * FROM risk_factors WHERE _deleted IS NOT TRUE)
  UNION ALL SELECT 'policies', 'foreign_key', 'customer_id', count(*) FROM policies x WHERE x._deleted IS NOT TRUE AND x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p._deleted IS NOT TRUE AND p.customer_id = x.customer_id)
  UNION ALL SELECT 'claims', 'foreign_key', 'customer_id', count(*) FROM claims x WHERE x._deleted IS NOT TRUE AND x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p._deleted IS NOT TRUE AND p.customer_id = x.customer_id)
  UNION ALL SELECT 'underwriting_decisions', 'foreign_key', 'policy_id', count(*) FROM underwriting_decisions x WHERE x._deleted IS NOT TRUE AND x.policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p._deleted IS NOT TRUE AND p.policy_id = x.policy_id)
  UNION ALL SELECT 'claims', 'foreign_key', 'policy_id', count(*) FROM claims x WHERE x._deleted IS NOT TRUE AND x.policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p._deleted IS NOT TRUE AND p.policy_id = x.policy_id)
  UNION ALL SELECT 'risk_factors', 'foreign_key', 'policy_id', count(*) FROM risk_factors x WHERE x._deleted IS NOT TRUE AND x.policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p._deleted IS NOT TRUE AND p.policy_id = x.policy_id)
  UNION ALL SELECT 'underwriting_decisions', 'foreign_key', 'underwriter_id', count(*) FROM underwriting_decisions x WHERE x._deleted IS NOT TRUE AND x.underwriter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM underwriters p WHERE p._deleted IS NOT TRUE AND p.underwriter_id = x.underwriter_id)
  UNION ALL SELECT 'claims', 'foreign_key', 'adjuster_id', count(*) FROM claims x WHERE x._deleted IS NOT TRUE AND x.adjuster_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM adjusters p WHERE p._deleted IS NOT TRUE AND p.adjuster_id = x.adjuster_id)
  UNION ALL SELECT 'claim_payments', 'foreign_key', 'claim_id', count(*) FROM claim_payments x WHERE x._deleted IS NOT TRUE AND x.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims p WHERE p._deleted IS NOT TRUE AND p.claim_id = x.claim_id)
  UNION ALL SELECT 'underwriting_decisions', 'fanout', 'policy_id', count(*) FROM (SELECT policy_id FROM underwriting_decisions WHERE _deleted IS NOT TRUE GROUP BY policy_id HAVING count(*) > 1)
) WHERE violations > 0
