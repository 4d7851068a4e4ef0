-- Change events that cannot be applied, with the first reason that applies.
WITH ev AS (
  SELECT DISTINCT ON (_seq) * FROM change_events ORDER BY _seq, received_at
), r AS (
  SELECT *,
    CASE WHEN source_table IS NULL OR source_table NOT IN ('customers', 'policies', 'underwriting_decisions', 'claims', 'claim_payments', 'risk_factors') THEN 'unknown_table'
         WHEN _op IS NULL OR _op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
         WHEN row_image IS NULL OR NOT json_valid(row_image) OR json_type(row_image) <> 'OBJECT' THEN 'malformed_json'
         WHEN TRY_CAST(json_extract_string(row_image, '$.' || CASE source_table
                WHEN 'customers' THEN 'customer_id' WHEN 'policies' THEN 'policy_id'
                WHEN 'underwriting_decisions' THEN 'decision_id' WHEN 'claims' THEN 'claim_id'
                WHEN 'claim_payments' THEN 'payment_id' ELSE 'factor_id' END) AS BIGINT)
              IS DISTINCT FROM row_key THEN 'key_mismatch'
    END AS reason
  FROM ev
), known AS (
  SELECT 'customers' AS t, customer_id AS k FROM customers
  UNION ALL SELECT 'policies', policy_id FROM policies
  UNION ALL SELECT 'underwriting_decisions', decision_id FROM underwriting_decisions
  UNION ALL SELECT 'claims', claim_id FROM claims
  UNION ALL SELECT 'claim_payments', payment_id FROM claim_payments
  UNION ALL SELECT 'risk_factors', factor_id FROM risk_factors
  UNION ALL SELECT source_table, row_key FROM r WHERE reason IS NULL AND _op = 'I'
), f AS (
  SELECT r.*,
    CASE WHEN reason IS NULL AND _op IN ('U', 'D')
              AND NOT EXISTS (SELECT 1 FROM known WHERE known.t = r.source_table AND known.k = r.row_key)
         THEN 'orphan' ELSE reason END AS final_reason
  FROM r
)
SELECT _seq, source_table, row_key, _op, final_reason AS reason FROM f WHERE final_reason IS NOT NULL
