-- Monthly counts and amounts of fraud-flagged curated claims by product and claim type.
WITH paid AS (
  SELECT claim_id, sum(amount) AS s FROM claim_payments WHERE _deleted IS NOT TRUE GROUP BY claim_id
)
SELECT CAST(date_trunc('month', cl.reported_date) AS DATE) AS month, p.product_type, cl.claim_type,
       count(*) AS fraud_claim_count,
       CAST(sum(cl.estimated_amount) AS DECIMAL(38,2)) AS fraud_estimated_amount,
       CAST(sum(cl.approved_amount) AS DECIMAL(38,2)) AS fraud_approved_amount,
       CAST(sum(coalesce(paid.s, 0)) AS DECIMAL(38,2)) AS fraud_paid_amount,
       CAST(sum(cl.estimated_amount) AS DOUBLE) / count(cl.estimated_amount) AS avg_fraud_claim_amount,
       count(*) FILTER (WHERE cl.status = 'OPEN') AS fraud_open_count,
       count(*) FILTER (WHERE cl.status = 'DENIED') AS fraud_denied_count
FROM claims cl
JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
JOIN customers c ON c.customer_id = cl.customer_id AND c._deleted IS NOT TRUE
LEFT JOIN paid ON paid.claim_id = cl.claim_id
WHERE cl._deleted IS NOT TRUE AND cl.fraud_flag = 1
GROUP BY 1, 2, 3
