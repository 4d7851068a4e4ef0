-- uses: underwriting_detail
SELECT policy_id, policy_number, product_type, customer_name, customer_state, coverage_amount,
       premium_amount, policy_risk_score, risk_category, decision, credit_score, annual_income
FROM underwriting_detail WHERE policy_risk_score > 80
ORDER BY policy_risk_score DESC, policy_id ASC, decision ASC NULLS LAST, risk_category ASC
LIMIT 100
