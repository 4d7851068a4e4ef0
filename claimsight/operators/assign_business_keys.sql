-- Business keys from ids and dates, compared with the stored keys.
WITH k AS (
  SELECT 'policy' AS kind, policy_id AS id,
         'POL-' || CAST(year(effective_date) AS VARCHAR) || '-' || lpad(CAST(policy_id AS VARCHAR), CAST(greatest(5, length(CAST(policy_id AS VARCHAR))) AS INTEGER), '0') AS business_key,
         policy_number AS stored FROM policies
  UNION ALL
  SELECT 'claim', claim_id,
         'CLM-' || CAST(year(reported_date) AS VARCHAR) || '-' || lpad(CAST(claim_id AS VARCHAR), CAST(greatest(5, length(CAST(claim_id AS VARCHAR))) AS INTEGER), '0'),
         claim_number FROM claims
  UNION ALL
  SELECT 'underwriter', underwriter_id,
         'UW-' || lpad(CAST(underwriter_id AS VARCHAR), CAST(greatest(4, length(CAST(underwriter_id AS VARCHAR))) AS INTEGER), '0'),
         employee_id FROM underwriters
  UNION ALL
  SELECT 'adjuster', adjuster_id,
         'ADJ-' || lpad(CAST(adjuster_id AS VARCHAR), CAST(greatest(4, length(CAST(adjuster_id AS VARCHAR))) AS INTEGER), '0'),
         employee_id FROM adjusters
)
SELECT kind, id, business_key, business_key = stored AS matches_stored FROM k
