-- Policy and claim totals by customer state; states matched on plain equality.
WITH ud AS (
  SELECT c.state AS customer_state, p.status AS policy_status, p.premium_amount,
         p.coverage_amount, p.risk_score AS policy_risk_score
  FROM policies p
  JOIN customers c ON c.customer_id = p.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN underwriting_decisions d ON d.policy_id = p.policy_id
  WHERE p._deleted IS NOT TRUE
), paid AS (
  SELECT claim_id, sum(amount) AS s FROM claim_payments WHERE _deleted IS NOT TRUE GROUP BY claim_id
), cd AS (
  SELECT c.state AS customer_state, cl.estimated_amount, cl.approved_amount,
         coalesce(paid.s, 0) AS total_paid, cl.fraud_flag
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  JOIN customers c ON c.customer_id = cl.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN paid ON paid.claim_id = cl.claim_id
  WHERE cl._deleted IS NOT TRUE
), pol AS (
  SELECT customer_state AS state, count(*) AS total_policies,
         count(*) FILTER (WHERE policy_status = 'ACTIVE') AS active_policies,
         sum(premium_amount) AS total_premium, sum(coverage_amount) AS total_coverage,
         CAST(sum(policy_risk_score) AS DOUBLE) / count(policy_risk_score) AS avg_risk_score
  FROM ud GROUP BY 1
), clm AS (
  SELECT customer_state AS state, count(*) AS total_claims,
         sum(estimated_amount) AS total_estimated, sum(approved_amount) AS total_approved,
         sum(total_paid) AS total_paid, count(*) FILTER (WHERE fraud_flag = 1) AS fraud_count
  FROM cd GROUP BY 1
), j AS (
  SELECT coalesce(pol.state, clm.state) AS state,
         CAST(coalesce(total_policies, 0) AS BIGINT) AS total_policies,
         CAST(coalesce(active_policies, 0) AS BIGINT) AS active_policies,
         CAST(coalesce(total_premium, 0) AS DECIMAL(38,2)) AS total_premium,
         CAST(coalesce(total_coverage, 0) AS DECIMAL(38,2)) AS total_coverage,
         avg_risk_score,
         CAST(coalesce(total_claims, 0) AS BIGINT) AS total_claims,
         CAST(coalesce(total_estimated, 0) AS DECIMAL(38,2)) AS total_estimated,
         CAST(coalesce(total_approved, 0) AS DECIMAL(38,2)) AS total_approved,
         CAST(coalesce(total_paid, 0) AS DECIMAL(38,2)) AS total_paid,
         CAST(coalesce(fraud_count, 0) AS BIGINT) AS fraud_count
  FROM pol FULL OUTER JOIN clm ON pol.state = clm.state
)
SELECT *,
       CASE WHEN total_premium > 0 THEN
         sign(total_approved) * ((abs(CAST(total_approved * 100 AS HUGEINT)) * 20000
                                  + CAST(total_premium * 100 AS HUGEINT))
                                 // (2 * CAST(total_premium * 100 AS HUGEINT))) / 100.0
       ELSE 0.0 END AS loss_ratio_pct
FROM j
