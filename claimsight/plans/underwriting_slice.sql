-- uses: kpi_underwriting
SELECT * EXCLUDE (avg_coverage) FROM kpi_underwriting
WHERE product_type IN ('AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL')
