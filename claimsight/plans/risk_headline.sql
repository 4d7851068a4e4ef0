-- uses: customer_risk
SELECT count(*) AS customers,
       CAST(sum(credit_score) AS DOUBLE) / count(credit_score) AS avg_credit_score,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_claims > 0) / count(*)
            ELSE 0.0 END AS claim_frequency_pct,
       count(*) FILTER (WHERE avg_risk_score > 70) AS high_risk_customers
FROM customer_risk
