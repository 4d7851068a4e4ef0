-- uses: fraud_summary
SELECT product_type, claim_type, sum(fraud_claim_count) AS fraud_claims
FROM fraud_summary GROUP BY product_type, claim_type
