-- uses: geographic_summary
SELECT state, total_policies, total_premium, total_claims, total_approved, loss_ratio_pct,
       loss_ratio_pct > 40 AS highlighted
FROM geographic_summary
ORDER BY loss_ratio_pct DESC, state ASC NULLS LAST, total_policies DESC
LIMIT 15
