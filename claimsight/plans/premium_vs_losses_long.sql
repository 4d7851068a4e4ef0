-- uses: premium_vs_losses
SELECT month, metric, amount FROM (
  SELECT month, 'written_premium' AS metric, written_premium AS amount FROM premium_vs_losses
  UNION ALL
  SELECT month, 'incurred_losses' AS metric, incurred_losses AS amount FROM premium_vs_losses
) ORDER BY month, metric
