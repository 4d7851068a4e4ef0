-- uses: adjuster_performance
SELECT adjuster_name, adjuster_region, total_claims, open_claims, settled_claims, denied_claims,
       settlement_rate, CAST(round(total_approved, 0) AS DECIMAL(38,0)) AS total_approved,
       CAST(round(total_paid, 0) AS DECIMAL(38,0)) AS total_paid,
       round(avg_claim_amount, 0) AS avg_claim_amount,
       round(avg_days_to_report, 1) AS avg_days_to_report, fraud_flags, high_priority_claims
FROM adjuster_performance ORDER BY total_claims DESC, adjuster_name
