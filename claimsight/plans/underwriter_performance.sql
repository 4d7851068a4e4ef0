-- Decision counts, rates, risk and premium written per underwriter name, specialty, experience.
WITH ud AS (
  SELECT p.coverage_amount, p.premium_amount, d.decision, d.risk_category,
         d.risk_score AS decision_risk_score, d.premium_adjustment_pct, d.review_flag,
         u.first_name || ' ' || u.last_name AS underwriter_name,
         u.specialization AS uw_specialization, u.experience_years AS uw_experience
  FROM policies p
  JOIN customers c ON c.customer_id = p.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN underwriting_decisions d ON d.policy_id = p.policy_id
  LEFT JOIN underwriters u ON u.underwriter_id = d.underwriter_id
  WHERE p._deleted IS NOT TRUE
), g AS (
  SELECT underwriter_name, uw_specialization, uw_experience,
         count(*) AS total_decisions,
         count(*) FILTER (WHERE decision = 'APPROVED') AS approved_count,
         count(*) FILTER (WHERE decision = 'DECLINED') AS declined_count,
         count(*) FILTER (WHERE decision = 'REFERRED') AS referred_count,
         CAST(sum(decision_risk_score) AS DOUBLE) / count(decision_risk_score) AS avg_risk_score,
         CAST(sum(coverage_amount) AS DOUBLE) / count(coverage_amount) AS avg_coverage_amount,
         CAST(coalesce(sum(premium_amount) FILTER (WHERE decision = 'APPROVED'), 0) AS DECIMAL(38,2)) AS total_premium_written,
         CAST(coalesce(sum(coverage_amount) FILTER (WHERE decision = 'APPROVED'), 0) AS DECIMAL(38,2)) AS total_coverage_written,
         CAST(sum(premium_adjustment_pct) AS DOUBLE) / count(premium_adjustment_pct) AS avg_premium_adjustment,
         count(*) FILTER (WHERE review_flag = 1) AS reviews,
         count(*) FILTER (WHERE risk_category IN ('HIGH', 'VERY_HIGH')) AS high_risk_decisions
  FROM ud WHERE underwriter_name IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT underwriter_name, uw_specialization, uw_experience, total_decisions, approved_count,
       declined_count, referred_count,
       ((approved_count * 20000 + total_decisions) // (2 * total_decisions)) / 100.0 AS approval_rate,
       avg_risk_score, avg_coverage_amount, total_premium_written, total_coverage_written,
       avg_premium_adjustment,
       ((reviews * 20000 + total_decisions) // (2 * total_decisions)) / 100.0 AS review_flag_rate,
       high_risk_decisions
FROM g
