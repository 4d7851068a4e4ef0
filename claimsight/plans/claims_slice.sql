-- uses: kpi_claims
SELECT * FROM kpi_claims
WHERE claim_type IN ('COLLISION', 'THEFT', 'FIRE', 'WATER', 'LIABILITY', 'MEDICAL', 'PROPERTY')
  AND product_type IN ('AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL')
