-- Share of claims still unpaid after so many days; unpaid claims wait until 2026-12-01.
WITH waits AS (
  SELECT claim_type, p.paid_on IS NOT NULL AS is_paid,
         greatest(date_diff('day', reported_date, coalesce(p.paid_on, DATE '2026-12-01')), 0) AS days
  FROM claims c LEFT JOIN (
    SELECT claim_id, min(payment_date) AS paid_on FROM claim_payments
    WHERE _deleted IS NOT TRUE AND payment_date < DATE '2026-12-01' GROUP BY claim_id) p USING (claim_id)
  WHERE c._deleted IS NOT TRUE AND reported_date < DATE '2026-12-01' AND status <> 'DENIED'
), ends AS (
  SELECT claim_type, days, count(*) AS paid FROM waits WHERE is_paid GROUP BY ALL
), rows AS (
  SELECT e.claim_type, CAST(e.days AS INTEGER) AS days, count(*) AS waiting, any_value(e.paid) AS paid
  FROM ends e JOIN waits w ON w.claim_type = e.claim_type AND w.days >= e.days GROUP BY ALL
)
SELECT claim_type, days, waiting, paid,
       product(1 - paid / waiting) OVER (PARTITION BY claim_type ORDER BY days) AS unpaid_share
FROM rows
