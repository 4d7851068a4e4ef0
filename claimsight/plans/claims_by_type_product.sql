-- uses: claims_slice
SELECT claim_type, product_type, sum(total_claims) AS total_claims
FROM claims_slice GROUP BY claim_type, product_type
