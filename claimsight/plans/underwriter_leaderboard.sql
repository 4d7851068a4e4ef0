-- uses: underwriter_performance
SELECT underwriter_name, uw_specialization, uw_experience, total_decisions, approved_count,
       declined_count, approval_rate, round(avg_risk_score, 1) AS avg_risk_score,
       CAST(round(total_premium_written, 0) AS DECIMAL(38,0)) AS total_premium_written,
       round(review_flag_rate, 1) AS review_flag_rate, high_risk_decisions
FROM underwriter_performance ORDER BY total_decisions DESC, underwriter_name
