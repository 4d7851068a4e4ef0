-- uses: customer_360
SELECT customer_id, customer_name, credit_score, total_policies, total_premium, total_claims,
       total_approved, loss_ratio, avg_risk_score, occupation, annual_income, state, customer_age
FROM customer_360 WHERE total_policies > 0
