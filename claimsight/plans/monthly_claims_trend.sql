-- uses: claims_slice
SELECT month, sum(total_claims) AS total_claims FROM claims_slice GROUP BY month ORDER BY month
