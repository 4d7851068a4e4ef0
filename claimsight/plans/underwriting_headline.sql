-- uses: underwriting_slice
SELECT CAST(coalesce(sum(total_decisions), 0) AS BIGINT) AS total_decisions,
       CASE WHEN coalesce(sum(total_decisions), 0) > 0
            THEN 100.0 * sum(approved) / sum(total_decisions) ELSE 0.0 END AS approval_pct,
       sum(avg_risk_score) / count(avg_risk_score) AS avg_risk_score,
       CAST(coalesce(sum(review_flag_count), 0) AS BIGINT) AS reviews_flagged
FROM underwriting_slice
