-- Monthly underwriting KPIs by product over decision rows with a decision date.
WITH ud AS (
  SELECT p.product_type, p.coverage_amount, p.premium_amount, c.credit_score,
         d.decision, d.risk_score AS decision_risk_score, d.decision_date, d.review_flag
  FROM policies p
  JOIN customers c ON c.customer_id = p.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN underwriting_decisions d ON d.policy_id = p.policy_id
  WHERE p._deleted IS NOT TRUE
), g AS (
  SELECT CAST(date_trunc('month', decision_date AT TIME ZONE 'UTC') AS DATE) AS month,
         product_type,
         count(*) AS total_decisions,
         count(*) FILTER (WHERE decision = 'APPROVED') AS approved,
         count(*) FILTER (WHERE decision = 'DECLINED') AS declined,
         count(*) FILTER (WHERE decision = 'REFERRED') AS referred,
         count(*) FILTER (WHERE decision = 'COUNTER_OFFER') AS counter_offers,
         CAST(sum(decision_risk_score) AS DOUBLE) / count(decision_risk_score) AS avg_risk_score,
         CAST(sum(coverage_amount) AS DOUBLE) / count(coverage_amount) AS avg_coverage,
         CAST(sum(premium_amount) AS DOUBLE) / count(premium_amount) AS avg_premium,
         CAST(sum(premium_amount) AS DECIMAL(38,2)) AS total_premium,
         CAST(sum(coverage_amount) AS DECIMAL(38,2)) AS total_coverage,
         CAST(sum(credit_score) AS DOUBLE) / count(credit_score) AS avg_credit_score,
         count(*) FILTER (WHERE review_flag = 1) AS review_flag_count
  FROM ud WHERE decision_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, product_type, total_decisions, approved, declined, referred, counter_offers,
       ((approved * 20000 + total_decisions) // (2 * total_decisions)) / 100.0 AS approval_rate,
       avg_risk_score, avg_coverage, avg_premium, total_premium, total_coverage,
       avg_credit_score, review_flag_count
FROM g
