-- Per live claim with live payments: totals, dates, counts by type and sums by method.
SELECT cl.claim_id, cl.claim_number, cl.status AS claim_status,
       CAST(sum(cp.amount) AS DECIMAL(38,2)) AS total_paid, count(*) AS payment_count,
       min(cp.payment_date) AS first_payment_date, max(cp.payment_date) AS last_payment_date,
       CAST(max(cp.payment_date) - min(cp.payment_date) AS INTEGER) AS days_between_first_last,
       count(*) FILTER (WHERE cp.payment_type = 'PARTIAL') AS partial_payments,
       count(*) FILTER (WHERE cp.payment_type = 'FINAL') AS final_payments,
       count(*) FILTER (WHERE cp.payment_type = 'SUPPLEMENT') AS supplement_payments,
       CAST(coalesce(sum(cp.amount) FILTER (WHERE cp.payment_method = 'CHECK'), 0) AS DECIMAL(38,2)) AS check_amount,
       CAST(coalesce(sum(cp.amount) FILTER (WHERE cp.payment_method = 'ACH'), 0) AS DECIMAL(38,2)) AS ach_amount,
       CAST(coalesce(sum(cp.amount) FILTER (WHERE cp.payment_method = 'WIRE'), 0) AS DECIMAL(38,2)) AS wire_amount
FROM claim_payments cp
JOIN claims cl ON cl.claim_id = cp.claim_id AND cl._deleted IS NOT TRUE
WHERE cp._deleted IS NOT TRUE
GROUP BY cl.claim_id, cl.claim_number, cl.status
