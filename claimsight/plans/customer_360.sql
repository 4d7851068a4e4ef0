-- One row per live customer with aggregates of their live policies and claims.
WITH pol AS (
  SELECT customer_id, count(*) AS total_policies,
         count(*) FILTER (WHERE status = 'ACTIVE') AS active_policies,
         sum(premium_amount) AS total_premium, sum(coverage_amount) AS total_coverage,
         CAST(sum(risk_score) AS DOUBLE) / count(risk_score) AS avg_risk_score,
         min(effective_date) AS first_policy_date, max(effective_date) AS latest_policy_date
  FROM policies WHERE _deleted IS NOT TRUE GROUP BY customer_id
), clm AS (
  SELECT customer_id, count(*) AS total_claims,
         count(*) FILTER (WHERE status = 'OPEN') AS open_claims,
         count(*) FILTER (WHERE fraud_flag = 1) AS fraud_flags,
         sum(estimated_amount) AS total_estimated, sum(approved_amount) AS total_approved
  FROM claims WHERE _deleted IS NOT TRUE GROUP BY customer_id
), base AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.date_of_birth,
         CAST(2026 - year(c.date_of_birth) AS INTEGER) AS customer_age, c.gender, c.email,
         c.phone, c.city, c.state, c.zip_code, c.credit_score, c.occupation, c.annual_income,
         CAST(coalesce(pol.total_policies, 0) AS BIGINT) AS total_policies,
         CAST(coalesce(pol.active_policies, 0) AS BIGINT) AS active_policies,
         CAST(coalesce(pol.total_premium, 0) AS DECIMAL(38,2)) AS total_premium,
         CAST(coalesce(pol.total_coverage, 0) AS DECIMAL(38,2)) AS total_coverage,
         pol.avg_risk_score, pol.first_policy_date, pol.latest_policy_date,
         CAST(coalesce(clm.total_claims, 0) AS BIGINT) AS total_claims,
         CAST(coalesce(clm.open_claims, 0) AS BIGINT) AS open_claims,
         CAST(coalesce(clm.fraud_flags, 0) AS BIGINT) AS fraud_flags,
         CAST(coalesce(clm.total_estimated, 0) AS DECIMAL(38,2)) AS total_estimated,
         CAST(coalesce(clm.total_approved, 0) AS DECIMAL(38,2)) AS total_approved
  FROM customers c
  LEFT JOIN pol ON pol.customer_id = c.customer_id
  LEFT JOIN clm ON clm.customer_id = c.customer_id
  WHERE c._deleted IS NOT TRUE
)
SELECT *,
       CASE WHEN total_premium > 0 THEN
         sign(total_approved) * ((abs(CAST(total_approved * 100 AS HUGEINT)) * 20000
                                  + CAST(total_premium * 100 AS HUGEINT))
                                 // (2 * CAST(total_premium * 100 AS HUGEINT))) / 100.0
       ELSE 0.0 END AS loss_ratio,
       CAST(DATE '2026-12-01' - first_policy_date AS INTEGER) AS customer_tenure_days
FROM base
