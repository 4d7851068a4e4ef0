-- Each live policy with its live holder, every decision of the policy and its underwriter.
SELECT p.policy_id, p.policy_number, p.product_type, p.coverage_amount, p.premium_amount,
       p.deductible, p.effective_date, p.expiration_date, p.status AS policy_status,
       p.underwriting_status, p.risk_score AS policy_risk_score, p.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, c.state AS customer_state,
       c.credit_score, c.annual_income, c.occupation,
       CAST(2026 - year(c.date_of_birth) AS INTEGER) AS customer_age, c.date_of_birth,
       d.decision, d.risk_category, d.risk_score AS decision_risk_score,
       d.premium_adjustment_pct, d.conditions, d.decision_date, d.review_flag,
       u.first_name || ' ' || u.last_name AS underwriter_name,
       u.specialization AS uw_specialization, u.experience_years AS uw_experience
FROM policies p
JOIN customers c ON c.customer_id = p.customer_id AND c._deleted IS NOT TRUE
LEFT JOIN underwriting_decisions d ON d.policy_id = p.policy_id
LEFT JOIN underwriters u ON u.underwriter_id = d.underwriter_id
WHERE p._deleted IS NOT TRUE
