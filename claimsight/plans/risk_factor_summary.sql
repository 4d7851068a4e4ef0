-- Per policy: live factor counts, mean and largest impact, ordered factor list.
SELECT policy_id,
       count(*) AS total_factors,
       count(*) FILTER (WHERE impact_score > 0) AS negative_factors,
       count(*) FILTER (WHERE impact_score <= 0) AS positive_factors,
       CAST(sum(impact_score) AS DOUBLE) / count(impact_score) AS avg_impact,
       max(impact_score) AS max_impact,
       string_agg(factor_type || ': ' || factor_value, '; '
                  ORDER BY abs(impact_score) DESC, factor_id ASC) AS factor_details
FROM risk_factors
WHERE _deleted IS NOT TRUE
GROUP BY policy_id
