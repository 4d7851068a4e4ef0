-- Monthly claims KPIs by claim type and product over the curated claim rows.
WITH paid AS (
  SELECT claim_id, sum(amount) AS s FROM claim_payments WHERE _deleted IS NOT TRUE GROUP BY claim_id
), cd AS (
  SELECT cl.reported_date, cl.claim_type, p.product_type, cl.estimated_amount,
         cl.approved_amount, CAST(coalesce(paid.s, 0) AS DECIMAL(38,2)) AS total_paid,
         CAST(cl.reported_date - cl.incident_date AS INTEGER) AS days_to_report,
         cl.status, cl.fraud_flag, cl.priority
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  JOIN customers c ON c.customer_id = cl.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN paid ON paid.claim_id = cl.claim_id
  WHERE cl._deleted IS NOT TRUE
)
SELECT CAST(date_trunc('month', reported_date) AS DATE) AS month, claim_type, product_type,
       count(*) AS total_claims,
       CAST(sum(estimated_amount) AS DECIMAL(38,2)) AS total_estimated,
       CAST(sum(approved_amount) AS DECIMAL(38,2)) AS total_approved,
       CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_paid,
       CAST(sum(days_to_report) AS DOUBLE) / count(days_to_report) AS avg_days_to_report,
       count(*) FILTER (WHERE status = 'OPEN') AS open_claims,
       count(*) FILTER (WHERE status = 'UNDER_REVIEW') AS under_review_claims,
       count(*) FILTER (WHERE status = 'APPROVED') AS approved_claims,
       count(*) FILTER (WHERE status = 'SETTLED') AS settled_claims,
       count(*) FILTER (WHERE status = 'DENIED') AS denied_claims,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_claims,
       count(*) FILTER (WHERE fraud_flag = 1) AS fraud_flags,
       count(*) FILTER (WHERE priority IN ('HIGH', 'URGENT')) AS high_priority_claims,
       round(100.0 * (sum(CAST(total_paid AS DOUBLE) / CAST(approved_amount AS DOUBLE))
                          FILTER (WHERE approved_amount > 0)
                      / count(*) FILTER (WHERE approved_amount > 0)), 2) AS avg_payout_pct
FROM cd
GROUP BY 1, 2, 3
