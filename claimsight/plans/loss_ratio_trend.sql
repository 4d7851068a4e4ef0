-- uses: loss_ratio_monthly
SELECT month, product_type, total_claims, incurred_losses, earned_premium, loss_ratio_pct
FROM loss_ratio_monthly ORDER BY month, product_type
