-- Claim assessment against the live policy with a settlement factor of 0.8.
WITH j AS (
  SELECT cl.claim_id, cl.policy_id, p.status IN ('ACTIVE', 'EXPIRED') AS eligible,
         CAST(CASE WHEN cl.estimated_amount IS NULL THEN NULL
                   ELSE least(cl.estimated_amount, p.coverage_amount) END AS DECIMAL(14,2)) AS capped_estimate,
         cl.status
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  WHERE cl._deleted IS NOT TRUE
)
SELECT claim_id, policy_id, eligible, capped_estimate,
       CAST(CASE WHEN NOT eligible THEN NULL
                 WHEN status IN ('APPROVED', 'SETTLED', 'CLOSED') THEN round(capped_estimate * 0.8, 2)
                 WHEN status = 'DENIED' THEN 0 END AS DECIMAL(14,2)) AS assessed_approved
FROM j
