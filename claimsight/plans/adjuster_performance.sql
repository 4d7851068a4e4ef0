-- Claim counts, settlement rate, totals, delay, fraud and payout per adjuster name and region.
WITH paid AS (
  SELECT claim_id, sum(amount) AS s FROM claim_payments WHERE _deleted IS NOT TRUE GROUP BY claim_id
), cd AS (
  SELECT cl.estimated_amount, cl.approved_amount, cl.status, cl.priority, cl.fraud_flag,
         CAST(cl.reported_date - cl.incident_date AS INTEGER) AS days_to_report,
         CAST(coalesce(paid.s, 0) AS DECIMAL(38,2)) AS total_paid,
         a.first_name || ' ' || a.last_name AS adjuster_name, a.region AS adjuster_region
  FROM claims cl
  JOIN policies p ON p.policy_id = cl.policy_id AND p._deleted IS NOT TRUE
  JOIN customers c ON c.customer_id = cl.customer_id AND c._deleted IS NOT TRUE
  LEFT JOIN adjusters a ON a.adjuster_id = cl.adjuster_id
  LEFT JOIN paid ON paid.claim_id = cl.claim_id
  WHERE cl._deleted IS NOT TRUE
), cdp AS (
  SELECT *,
         CASE WHEN approved_amount > 0 THEN
           sign(total_paid) * ((abs(CAST(total_paid * 100 AS HUGEINT)) * 20000
                                + CAST(approved_amount * 100 AS HUGEINT))
                               // (2 * CAST(approved_amount * 100 AS HUGEINT))) / 100.0
         ELSE 0.0 END AS payout_pct
  FROM cd
), g AS (
  SELECT adjuster_name, adjuster_region, count(*) AS total_claims,
         count(*) FILTER (WHERE status = 'OPEN') AS open_claims,
         count(*) FILTER (WHERE status = 'SETTLED') AS settled_claims,
         count(*) FILTER (WHERE status = 'DENIED') AS denied_claims,
         count(*) FILTER (WHERE status IN ('SETTLED', 'CLOSED')) AS settled_or_closed,
         CAST(sum(estimated_amount) AS DECIMAL(38,2)) AS total_estimated,
         CAST(sum(approved_amount) AS DECIMAL(38,2)) AS total_approved,
         CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_paid,
         CAST(sum(estimated_amount) AS DOUBLE) / count(estimated_amount) AS avg_claim_amount,
         CAST(sum(days_to_report) AS DOUBLE) / count(days_to_report) AS avg_days_to_report,
         count(*) FILTER (WHERE fraud_flag = 1) AS fraud_flags,
         count(*) FILTER (WHERE priority IN ('HIGH', 'URGENT')) AS high_priority_claims,
         round(sum(payout_pct) / count(payout_pct), 2) AS avg_payout_pct
  FROM cdp WHERE adjuster_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT adjuster_name, adjuster_region, total_claims, open_claims, settled_claims, denied_claims,
       ((settled_or_closed * 20000 + total_claims) // (2 * total_claims)) / 100.0 AS settlement_rate,
       total_estimated, total_approved, total_paid, avg_claim_amount, avg_days_to_report,
       fraud_flags, high_priority_claims, avg_payout_pct
FROM g
