-- uses: underwriting_detail
SELECT decision, risk_category, count(*) AS cnt
FROM underwriting_detail WHERE decision IS NOT NULL
GROUP BY decision, risk_category ORDER BY risk_category, decision
