-- Every live claim with a live policy and live claimant, its adjuster and payment totals.
WITH paid AS (
  SELECT claim_id, sum(amount) AS s, count(*) AS n
  FROM claim_payments WHERE _deleted IS NOT TRUE GROUP BY claim_id
), base AS (
  SELECT cl.claim_id, cl.claim_number, cl.incident_date, cl.reported_date,
         CAST(cl.reported_date - cl.incident_date AS INTEGER) AS days_to_report,
         cl.claim_type, cl.description, cl.estimated_amount, cl.approved_amount,
         cl.status AS claim_status, cl.priority, cl.fraud_flag, p.policy_number, p.policy_id,
         p.product_type, p.coverage_amount, p.deductible, p.premium_amount, cl.customer_id,
         c.first_name || ' ' || c.last_name AS customer_name, c.state AS customer_state,
         c.city AS customer_city, a.first_name || ' ' || a.last_name AS adjuster_name,
         a.region AS adjuster_region,
         CAST(coalesce(paid.s, 0) AS DECIMAL(38,2)) AS total_paid,
         CAST(coalesce(paid.n, 0) AS BIGINT) AS payment_count
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  JOIN customers c ON c.customer_id = cl.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN adjusters a ON a.adjuster_id = cl.adjuster_id
  LEFT JOIN paid ON paid.claim_id = cl.claim_id
  WHERE cl._deleted IS NOT TRUE
)
SELECT *,
       CASE WHEN approved_amount > 0 THEN
         sign(total_paid) * ((abs(CAST(total_paid * 100 AS HUGEINT)) * 20000
                              + CAST(approved_amount * 100 AS HUGEINT))
                             // (2 * CAST(approved_amount * 100 AS HUGEINT))) / 100.0
       ELSE 0.0 END AS payout_pct
FROM base
